"""Data sources and sinks: input tables, the warehouse, the cache and the run log."""
