"""Data quality audits for record delivery, the warehouse and payments."""
