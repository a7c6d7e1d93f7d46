"""Order history: retained raw snapshots and change data capture (CDC) for the fact table."""
