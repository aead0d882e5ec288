"""A PySpark data warehouse for a hotel group, from raw extracts to a tested star schema."""
