"""Column expressions that never raise on invalid data, regardless of the session's ANSI mode."""
