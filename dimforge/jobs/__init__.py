"""Runnable jobs: each takes a Spark session and the folder holding the input tables, and returns a DataFrame.

Input tables are Parquet files named ``<table>.parquet`` in that folder:
``sale_records`` (staged export rows), ``sale_messages`` (the feed),
``export_lines`` (raw CSV files as lines), ``product_members`` and
``store_members`` (dimension members stored earlier), and ``feed_loads`` (loads
of the feed's files). Jobs that write tables
put them in a new folder below the session's checkpoint folder.
"""
