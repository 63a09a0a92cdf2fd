"""Readers and writers for data directories, the landing zone, the warehouse and databases."""
