"""Migrate the order database to the warehouse: extract, stage, load and publish."""
