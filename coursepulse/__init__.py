"""Batch and streaming analytics for a learning platform that takes card payments for courses."""
