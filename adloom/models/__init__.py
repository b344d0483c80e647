"""Statistical models of spend, clicks, views and data quality, fitted from distributed aggregates."""
