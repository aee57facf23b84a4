"""ordermill: a daily shop-order pipeline and its sales reports, as Spark DataFrame jobs.

Orders land as date-partitioned Parquet, are loaded into staging incrementally
or by backfill, extend a star schema of customers, products, dates and order
facts, pass quality checks, and feed daily sales, customer and product reports.

Layout:
- `functions`: column expressions (order dates, cents, text forms).
- `sources`: the data folder, the order lake, the warehouse tables, work folders.
- `operators`: star-schema loaders, reports, checks, audits, sketches, models.
- `plans`: composite runs (daily, backfill, recovery) and the dashboard.
- `streaming`: Structured Streaming ingestion and aggregation of the lake.
- `jobs`: one entry point per job, reading the tables from a data folder.
"""
