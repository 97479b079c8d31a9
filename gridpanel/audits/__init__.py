"""Data quality audits for source feeds and their downstream outputs."""
