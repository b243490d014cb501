"""gridlake: electricity-grid ETL and analytics on Spark DataFrames.

Raw hourly generation-mix and cross-border-flow documents land in Bronze,
are flattened into typed, deduplicated hourly Silver tables and aggregated
into daily Gold tables.  Every transform takes and returns DataFrames and is
built from Spark's own expressions, so one zone for a day and every zone for
years run through the same plan.
"""

__version__ = "0.1.0"
