"""Query the summary table in SQL or natural language."""
