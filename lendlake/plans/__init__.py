"""The datamart: bronze, silver and gold layers, their backfills and late corrections."""
