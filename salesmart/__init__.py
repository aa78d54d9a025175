"""Sales analytics on Spark: from an order database to a warehouse, dashboards and live tables."""
