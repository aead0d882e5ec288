"""Data tests, and audits of how cleaning and key assignment affect the data."""
