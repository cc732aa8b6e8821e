"""Reports for dashboards and recurring analyses.

Each report is a DataFrame transformation, followed by a query that runs it on an export directory.
Unpartitioned windows are used only on series already aggregated to one row per day, month,
segment or percentile.
"""
