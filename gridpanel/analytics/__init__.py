"""Price, generation and weather analytics over the summary, panel and daily weather tables."""
