"""Datasets for the sales dashboard: slicers, cards, charts, pages and precomputed aggregates."""
