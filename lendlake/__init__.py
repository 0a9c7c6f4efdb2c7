"""Feature stores, loan labels and credit analytics from monthly lending snapshots, on Spark."""

__version__ = "0.1.0"
