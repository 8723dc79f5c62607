"""strata: a layered sales warehouse built from Spark DataFrame operators.

Raw CRM and ERP extracts land in typed *bronze* tables, are cleaned and
conformed into *silver* tables, and are published as a *gold* star schema
(customers, products, sales).  Quality checks, reports, incremental feed
merges and streaming jobs are composed from the same operators.

Sub-packages:

- ``sources``: table schemas, readers for source folders, delivered CSV feeds
  and line-level feed parsing, scratch storage and layer publishing.
- ``functions``: ``Column -> Column`` cleansing rules (codes, keys, dates,
  amounts).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (history windows,
  lookups, gapless keys, rank counts, quality checks, connected components).
- ``plans``: the warehouse itself (silver, gold, checks, loads, reports,
  incremental merges, models) and ``jobs``, one entry per named job.
- ``streaming``: Structured Streaming jobs over delivered feed lines.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
