"""Data profiling for raw feeds: shape, types, missing values, statistics, frequent values and validity."""
