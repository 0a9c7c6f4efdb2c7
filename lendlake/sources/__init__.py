"""Feed readers and table storage partitioned by month."""
