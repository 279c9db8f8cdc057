"""Data sources and sinks: tables, topics and the schema registry."""
