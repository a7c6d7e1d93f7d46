"""Monitoring for the refresh pipeline, based on its logs and run ledger."""
