"""Batch reports on sales, orders, customers, traffic and data quality. Days and weeks are UTC."""
