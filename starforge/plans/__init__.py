"""The ETL refresh pipeline, with stages coordinated through the data lake and run ledger."""
