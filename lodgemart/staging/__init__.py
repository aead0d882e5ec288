"""The staging layer: cleans, casts and renames raw columns. Bad values are kept, not dropped."""
