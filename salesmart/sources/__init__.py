"""I/O for source systems, CSV staging, the warehouse and scratch space."""
