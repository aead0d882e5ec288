"""Incremental jobs that apply change batches to stored tables instead of rebuilding them."""
