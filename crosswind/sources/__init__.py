"""Data sources and sinks: input tables, topics, the data lake and keyed tables."""
