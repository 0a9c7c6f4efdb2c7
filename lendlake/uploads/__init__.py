"""Header-based parsing and validation of CSV files uploaded by branches."""
