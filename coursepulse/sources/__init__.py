"""Data sources and sinks: topics, the platform database, folders and tables."""
