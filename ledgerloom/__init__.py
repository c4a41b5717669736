"""ledgerloom: personal-finance ledgers and hourly work as Spark DataFrame jobs.

Every operator is a pure ``DataFrame -> DataFrame`` function that answers for all
users at once.  Jobs in :mod:`ledgerloom.plans.jobs` wire operators to tables
read from a folder of Parquet files.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
