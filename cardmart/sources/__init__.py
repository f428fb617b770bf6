"""Data sources and sinks: CSV feeds, the warehouse, scratch storage and databases."""
