"""Machine learning models trained on the staged data."""
