"""Business reports. Amounts in different currencies are never added together."""
