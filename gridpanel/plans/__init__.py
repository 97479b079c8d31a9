"""The batch jobs that build the raw, cleaned and summary tables."""
