"""Warehouse-wide jobs: the layered build and the refresh from CSV extracts."""
