"""Apply inserts, updates and deletes to stored tables incrementally, without a full rebuild."""
