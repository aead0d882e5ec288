"""Column functions for cleaning text, numbers and dates without raising on invalid values."""
