"""Pre-load data quality checks for source data that the star schema would drop or misreport."""
