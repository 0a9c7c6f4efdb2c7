"""Data-quality reports on dropped rows, nulled values, duplicates and gaps in validation."""
