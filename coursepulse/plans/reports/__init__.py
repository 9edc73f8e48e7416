"""Reports on learning activity and revenue."""
