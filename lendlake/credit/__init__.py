"""Credit-risk analyses of the silver loan panel."""
