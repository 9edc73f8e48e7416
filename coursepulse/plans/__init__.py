"""Batch jobs for ingestion, the warehouse, reports, audits and machine learning models."""
