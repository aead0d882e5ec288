"""Text corpus preparation for LLM training. No other package in the library depends on this."""
