"""Structured Streaming jobs for the datamart and its monitors, safe to restart at any point.

Late data is always accepted, so no job uses a watermark. Row-level state is stored in tables
alongside the output, where joins can prune it by month and split skewed keys. The state store
holds only small per-loan and per-cohort aggregates.
"""
