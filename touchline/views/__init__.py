"""The twelve analytical views that dashboards and SQL users read."""
