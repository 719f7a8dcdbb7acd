"""lakeops: Spark jobs for a retail sales lakehouse and for database-fleet operations analytics.

Sales: raw shop CSV, web JSON lines and fleet XML feeds are landed as bronze tables, cleaned into a
silver sales table and summarised into gold marts and business reports.

Operations: health counters, statement logs, transactions, backups, replication polls and alerts of
a fleet of databases are turned into graded metrics, dashboards, backup-chain reports and rule-based
alerts, in batch or as Structured Streaming jobs.

Every operator is a function from DataFrames to a DataFrame; Catalyst plans the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
