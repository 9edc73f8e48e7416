"""Warehouse loads from the raw layer through staging into the star schema."""
