"""Ingestion of webhook posts, topics and the platform database into the raw layer."""
