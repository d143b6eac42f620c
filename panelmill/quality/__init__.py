"""Data quality checks for the raw accounts and the effects of cleaning them."""
