"""Data sources and sinks: tables, topics, the result log and stored price tables."""
