"""Data quality checks for the topic, events, lookup tables and warehouse."""
