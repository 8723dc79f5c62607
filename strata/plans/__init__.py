"""The warehouse: silver, gold, checks, loads, reports, merges, models and named jobs."""
