"""Read extracts and source tables, and store results."""
