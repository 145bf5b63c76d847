"""Data quality checks for feeds and deliveries, and reports on the records that validation rules reject."""
