"""Ride-hailing analytics on Spark: trip reports, target scorecards, curation and loading.

Subpackages:

- ``functions``: column expressions (exact rounding, text folding).
- ``operators``: reusable DataFrame operators (additive facts, rankings, shares,
  target comparison, curation, merges, data-quality rules).
- ``sources``: typed reads of the tables, text loaders for dumps and CSV exports,
  catalog and snapshot-table sinks.
- ``plans``: the reports and jobs, each a function of DataFrames plus a ``*_job``
  that runs it from a folder of tables.
- ``streaming``: Structured Streaming ingestion and continuously updated reports.
"""
