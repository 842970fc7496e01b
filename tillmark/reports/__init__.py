"""Read-only reports on sales and load health."""
