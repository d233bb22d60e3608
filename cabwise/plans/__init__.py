"""Complete jobs: reports, loads, exports and checks over the stored tables.

Every ``*_job(spark, tables_dir, ...)`` function reads the tables it needs from
``tables_dir`` and returns a DataFrame; the functions without the suffix take
DataFrames and hold the logic, so they also run on frames built elsewhere.

* ``trip_reports``: distance bands, longest trips, zone revenue and tips, daily
  and monthly summaries, rollups, both services side by side.
* ``loads``: row keys, single-month merges, one-pass and sequential backfills,
  merges of delivered files, load audit and reconciliation, duplicate keys.
* ``csv_loads``: validation, quarantine, typed, first-rows, inferred and merge
  loads of raw CSV monthly files.
* ``product_reports``: the JSON product feed: parse errors, projections, brand
  averages, category and key-presence summaries, the latest-state snapshot.
* ``quality``: NULL profiles, fare and duration anomalies, late rows, unmatched
  locations, speed outliers, approximate quantiles and heavy locations.
* ``exports``: full-refresh tables, create and append, CSV export, the Parquet
  lake and its catalog table, relational-database export and reads.

Streaming counterparts live in ``cabwise.streaming``.
"""
