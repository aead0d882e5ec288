"""The star schema: five dimension tables and three fact tables."""
