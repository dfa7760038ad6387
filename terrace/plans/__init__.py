"""Dataset jobs (bronze, silver, gold, refresh, incremental loads) and analyst queries."""
