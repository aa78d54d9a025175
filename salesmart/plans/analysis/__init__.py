"""In-depth reports on trends, products, customers and shipping."""
