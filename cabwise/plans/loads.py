"""Repeatable monthly loads: row keys, single-month merges and backfills.

A monthly file is keyed (``unique_row_id``, ``filename``) and merged insert-only
into the service's loaded table, so a rerun adds nothing and a later file's
copy of a key (a re-delivery, or a correction of a tip) is ignored.

* ``month_load``: one file into a table that holds every earlier file.
* ``backfill``: a range of months in one pass.  Selecting, per key, the rows of
  the smallest file name gives exactly what month-by-month loads keep, with
  one shuffle instead of one merge per month.
* ``backfill_sequential``: one committed merge per month, resuming after a stop
  at the first month not yet recorded in the progress log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.keys import row_key, with_row_key
from cabwise.operators.merge import KEY, committed_loads, earliest_file_rows, key_months_by_file, latest_file_rows, merge_insert_only, read_target
from cabwise.schemas import GREEN, YELLOW, ServiceSpec
from cabwise.session import latest_version, list_dir, new_work_dir, touch, write_version
from cabwise.sources.tables import read_trips

def _months(first: str, last: str) -> list[str]:
    """``yyyy-MM`` values from ``first`` to ``last`` inclusive."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _next_month(month: str) -> str:
    y, m = (int(x) for x in month.split("-"))
    return f"{y + 1:04d}-01" if m == 12 else f"{y:04d}-{m + 1:02d}"


def in_range(spec: ServiceSpec, first: str, last: str) -> Column:
    """True for rows of the service's files whose month lies in ``[first, last]``.

    File names sort by month, so the range is also a string range on
    ``source_file`` that the Parquet scan can use to skip row groups.
    """
    prefix = f"{spec.name}_tripdata_"
    month = F.regexp_extract(F.col("source_file"), r"_tripdata_([0-9]{4}-[0-9]{2})\.", 1)
    return (
        (F.col("source_file") >= F.lit(prefix + first))
        & (F.col("source_file") < F.lit(prefix + _next_month(last)))
        & F.col("source_file").startswith(prefix)
        & (month >= F.lit(first))
        & (month <= F.lit(last))
    )


def files_in_range(trips: DataFrame, spec: ServiceSpec, first: str, last: str) -> DataFrame:
    return trips.where(in_range(spec, first, last))


# ---------------------------------------------------------------- row key


def trip_row_key(trips: DataFrame, spec: ServiceSpec = YELLOW) -> DataFrame:
    """Every trip with ``unique_row_id`` and ``filename`` in front of its layout columns."""
    return with_row_key(trips, spec)


def trip_row_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_row_key(read_trips(spark, tables_dir, YELLOW), YELLOW)


# ---------------------------------------------------------------- single month


def month_load(
    trips: DataFrame, spec: ServiceSpec, month: str, target: str, months: set[str] | None = None, read_back: bool = True
) -> DataFrame | None:
    """Merge the file of ``month`` into the table at ``target``; returns the appended rows.

    ``months`` optionally gives the file's ``key_month`` values, known in advance.
    """
    year, mon = (int(x) for x in month.split("-"))
    name = spec.file_name(year, mon)
    batch = with_row_key(trips.where(F.col("source_file") == F.lit(name)), spec)
    return merge_insert_only(batch, target, spec, months=months, read_back=read_back)


def load_month_files(spark: SparkSession, paths: str | list[str], spec: ServiceSpec, target: str) -> DataFrame:
    """Merge monthly CSV files as delivered (``.csv.gz``) into ``target``; returns the appended rows."""
    from cabwise.sources.landed_files import read_month_csv

    return merge_insert_only(with_row_key(read_month_csv(spark, paths, spec), spec), target, spec)


def _month_load_job(spark: SparkSession, tables_dir: str, spec: ServiceSpec, month: str) -> DataFrame:
    trips = read_trips(spark, tables_dir, spec)
    target = new_work_dir(spark, f"{spec.name}-month-load")
    year, mon = (int(x) for x in month.split("-"))
    name = spec.file_name(year, mon)
    # The table as the scheduler leaves it: every file sorting before this one, loaded in order.
    earlier = trips.where(F.col("source_file").startswith(f"{spec.name}_tripdata_") & (F.col("source_file") < F.lit(name)))
    merge_insert_only(earliest_file_rows(with_row_key(earlier, spec), spec=spec), target, spec)
    return month_load(trips, spec, month, target)


def yellow_month_load_job(spark: SparkSession, tables_dir: str, month: str = "2019-10") -> DataFrame:
    return _month_load_job(spark, tables_dir, YELLOW, month)


def green_month_load_job(spark: SparkSession, tables_dir: str, month: str = "2019-10") -> DataFrame:
    return _month_load_job(spark, tables_dir, GREEN, month)


# ---------------------------------------------------------------- backfills


def backfill_rows(trips: DataFrame, spec: ServiceSpec, first: str, last: str) -> DataFrame:
    """What loading the months ``first``..``last`` one at a time keeps, as one plan."""
    return earliest_file_rows(with_row_key(files_in_range(trips, spec, first, last), spec))


def backfill(trips: DataFrame, spec: ServiceSpec, first: str, last: str, target: str) -> DataFrame:
    """Load a range of months into ``target`` in one run; returns the whole table."""
    rows = earliest_file_rows(with_row_key(files_in_range(trips, spec, first, last), spec), spec=spec)
    # Comparing with stored keys deals the rows out anew, so only then are they put together by month again.
    merge_insert_only(rows, target, spec, rebalance=bool(committed_loads(trips.sparkSession, target)))
    return read_target(trips.sparkSession, target, spec)


def trip_backfill_job(spark: SparkSession, tables_dir: str, first: str = "2019-01", last: str = "2020-12") -> DataFrame:
    target = new_work_dir(spark, "yellow-backfill")
    return backfill(read_trips(spark, tables_dir, YELLOW), YELLOW, first, last, target)


def green_backfill_job(spark: SparkSession, tables_dir: str, first: str = "2019-01", last: str = "2020-12") -> DataFrame:
    target = new_work_dir(spark, "green-backfill")
    return backfill(read_trips(spark, tables_dir, GREEN), GREEN, first, last, target)


def backfill_corrected(trips: DataFrame, spec: ServiceSpec, target: str) -> DataFrame:
    """Load all files so that the latest delivery of a trip replaces earlier ones; returns the whole table.

    The table's rows and the delivered ones are put together, and each key keeps the distinct
    rows of its last file.  The result is a new version under ``target``; a rerun gives the same rows.
    """
    spark = trips.sparkSession
    rows = with_row_key(trips, spec).select(*spec.keyed_columns)
    stored = latest_version(spark, target)
    if stored:
        rows = rows.union(spark.read.schema(spec.keyed_schema).parquet(stored))
    return spark.read.schema(spec.keyed_schema).parquet(write_version(latest_file_rows(rows), target))


def trip_backfill_corrected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_corrected(read_trips(spark, tables_dir, YELLOW), YELLOW, new_work_dir(spark, "yellow-corrected"))


def read_progress(spark: SparkSession, progress: str) -> set[str]:
    """File names whose merge is recorded as committed (one marker file each)."""
    return set(list_dir(spark, progress))


def _record_progress(spark: SparkSession, progress: str, file_name: str) -> None:
    touch(spark, f"{progress}/{file_name}")


def backfill_sequential(
    trips: DataFrame,
    spec: ServiceSpec,
    first: str,
    last: str,
    target: str,
    progress: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Load months one committed merge at a time, in ascending order.

    Each month's merge sees the table left by the one before.  A month is
    recorded in the ``progress`` log after its merge commits; a restarted run
    skips recorded months.  A merge repeated after a stop between its write and
    its record appends nothing, since its keys are already in the table.
    ``stop_after`` ends the run after that many merges (to pause a long backfill).
    """
    spark = trips.sparkSession
    done = read_progress(spark, progress)
    # Split the rows still to load by source file once, so each step reads only its own
    # file's partition instead of scanning the whole table again.
    pending = files_in_range(trips, spec, first, last).where(~F.col("source_file").isin(sorted(done)))
    by_file = new_work_dir(spark, "backfill-by-file")
    pending.hint("rebalance", "source_file").write.partitionBy("source_file").parquet(by_file)
    pending = spark.read.schema(trips.schema).parquet(by_file)
    # Every file's key months in one pass, instead of one listing job per merge.
    months_of = key_months_by_file(pending, spec)
    merged = 0
    for month in _months(first, last):
        year, mon = (int(x) for x in month.split("-"))
        name = spec.file_name(year, mon)
        if name not in months_of:  # recorded already, or not delivered yet and left for a later run
            continue
        if stop_after is not None and merged >= stop_after:
            break
        month_load(pending, spec, month, target, months=months_of[name], read_back=False)
        _record_progress(spark, progress, name)
        merged += 1
    return read_target(spark, target, spec)


def trip_backfill_sequential_job(spark: SparkSession, tables_dir: str, first: str = "2019-01", last: str = "2020-12") -> DataFrame:
    work = new_work_dir(spark, "yellow-sequential-backfill")
    return backfill_sequential(read_trips(spark, tables_dir, YELLOW), YELLOW, first, last, f"{work}/table", f"{work}/progress")


# ---------------------------------------------------------------- load reports


def load_audit(loaded: DataFrame) -> DataFrame:
    """Rows each source file contributed to a loaded table."""
    return loaded.groupBy("filename").agg(F.count(F.lit(1)).alias("rows"))


def load_audit_job(spark: SparkSession, tables_dir: str, first: str = "2019-01", last: str = "2020-12") -> DataFrame:
    return load_audit(backfill_rows(read_trips(spark, tables_dir, YELLOW), YELLOW, first, last))


def _keyed_with_first(trips: DataFrame, spec: ServiceSpec, first: str, last: str) -> DataFrame:
    """Every delivered row with its key; ``_first``, the first in-range file of a key that several files hold; ``_kept``."""
    rows = trips.select("*", row_key(trips, spec).alias(KEY), in_range(spec, first, last).alias("_in_range"))
    file = F.col("source_file")
    files = rows.groupBy(F.col(KEY).alias("_k")).agg(
        F.min(file).alias("_least"), F.max(file).alias("_most"), F.min(F.when(F.col("_in_range"), file)).alias("_first"))
    repeated = files.where("_least < _most").select("_k", "_first")
    joined = rows.join(repeated, F.col(KEY) == F.col("_k"), "left").drop("_k")
    return joined.withColumn("_kept", F.col("_in_range") & (F.col("_first").isNull() | (file == F.col("_first"))))


def load_reconciliation(trips: DataFrame, spec: ServiceSpec = YELLOW, first: str = "2019-01", last: str = "2020-12") -> DataFrame:
    """Per delivered file: rows delivered, kept by a backfill of the range, and dropped.

    A row is kept when its file is the first in-range file holding its key, so
    files outside the range keep nothing.
    """
    return (
        _keyed_with_first(trips, spec, first, last).groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("delivered"), F.count_if("_kept").alias("kept"))
        .withColumn("dropped", F.col("delivered") - F.col("kept"))
    )


def service_month_backfill_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both services' backfills in one table: rows delivered, kept and dropped per service and month."""
    month = F.regexp_extract("source_file", r"_tripdata_([0-9]{4}-[0-9]{2})\.", 1).alias("month")
    yellow, green = [
        load_reconciliation(read_trips(spark, tables_dir, spec), spec).groupBy(F.lit(spec.name).alias("service"), month)
        .agg(*[F.sum(c).alias(c) for c in ("delivered", "kept", "dropped")]) for spec in (YELLOW, GREEN)]
    return yellow.union(green)


def load_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_reconciliation(read_trips(spark, tables_dir, YELLOW))


def ignored_correction_report(trips: DataFrame, spec: ServiceSpec = YELLOW, first: str = "2019-01", last: str = "2020-12") -> DataFrame:
    """Per file, the rows a backfill drops: plain re-deliveries against changed versions.

    A dropped row is a copy when the first file of its key holds a row equal to
    it in every column but ``source_file`` (NULL equal to NULL), else changed.
    """
    rows = _keyed_with_first(trips, spec, first, last)
    cols = [KEY] + spec.column_names
    dropped = rows.where(F.col("source_file") != F.col("_first"))
    # Only keys that lost rows need their first file's versions: a small share of the
    # table, so the wide de-duplication and comparison below shuffle little.
    dropped_keys = dropped.select(F.col(KEY).alias("_dk")).distinct()
    originals = (
        rows.where(F.col("source_file") == F.col("_first"))
        .join(dropped_keys, F.col(KEY) == F.col("_dk"), "left_semi")
        .select(*[F.col(c).alias(f"_o_{c}") for c in cols])
        .distinct()
    )
    same = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"_o_{c}"))
        same = eq if same is None else same & eq
    flagged = dropped.join(originals.withColumn("_copy", F.lit(1)), same, "left")
    return (
        flagged.groupBy("source_file")
        .agg(
            F.count(F.when(F.col("_copy").isNotNull(), 1)).alias("dropped_copies"),
            F.count(F.when(F.col("_copy").isNull(), 1)).alias("dropped_changed"),
        )
    )


def ignored_correction_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ignored_correction_report(read_trips(spark, tables_dir, YELLOW))


# ---------------------------------------------------------------- key reports


def _repeated_keys(keyed: DataFrame) -> DataFrame:
    """Rows whose key is held by two or more rows (partial counts before the shuffle)."""
    counts = keyed.groupBy(F.col(KEY).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return keyed.join(counts, F.col(KEY) == F.col("_k"), "left_semi")


def duplicate_key_report(trips: DataFrame, spec: ServiceSpec = YELLOW) -> DataFrame:
    """Keys held by several rows: how many rows, files and distinct versions."""
    keyed = trips.select("*", row_key(trips, spec).alias(KEY))
    dups = _repeated_keys(keyed)
    return dups.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("source_file").alias("files"),
        F.countDistinct(F.struct(*spec.column_names)).alias("variants"),
    )


def duplicate_key_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_key_report(read_trips(spark, tables_dir, YELLOW))


def green_duplicate_key_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_key_report(read_trips(spark, tables_dir, GREEN), GREEN)


def key_collision_report(trips: DataFrame, spec: ServiceSpec = YELLOW) -> DataFrame:
    """Keys shared by rows whose seven key fields differ."""
    keyed = trips.select(*spec.key_fields, row_key(trips, spec).alias(KEY))
    tuples = _repeated_keys(keyed).distinct()
    return tuples.groupBy(KEY).agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)


def key_collision_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_collision_report(read_trips(spark, tables_dir, YELLOW))


def approx_distinct_keys_monthly(trips: DataFrame, spec: ServiceSpec = YELLOW, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate (HyperLogLog++) of distinct row keys per file."""
    keyed = trips.select("source_file", row_key(trips, spec).alias(KEY))
    return keyed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(KEY, rsd).alias("distinct_keys_est"),
    )


def approx_distinct_keys_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_keys_monthly(read_trips(spark, tables_dir, YELLOW))


# ---------------------------------------------------------------- expected results in DuckDB SQL
# DuckDB statements over views named after the stored tables.  DuckDB prints
# doubles in shortest form with a trailing ".0" on whole values, which the key
# rule drops.


def _key_sql(spec: ServiceSpec) -> str:
    def text(c: str, kind: str) -> str:
        if kind == "double":
            return f"coalesce(regexp_replace(CAST({c} AS VARCHAR), '\\.0$', ''), '')"
        return f"coalesce(CAST({c} AS VARCHAR), '')"

    kinds = dict(spec.columns)
    return "md5(" + " || ".join(text(c, kinds[c]) for c in spec.key_fields) + ")"


def _keyed_sql(spec: ServiceSpec) -> str:
    cols = ", ".join(spec.column_names)
    return (
        f"SELECT {_key_sql(spec)} AS unique_row_id, regexp_replace(source_file, '\\.gz$', '') AS filename, "
        f"source_file, {cols} FROM {spec.name}_trips"
    )


def _backfill_sql(spec: ServiceSpec) -> str:
    cols = ", ".join(spec.column_names)
    return f"""
WITH k AS ({_keyed_sql(spec)}),
r AS (SELECT *, MIN(source_file) OVER (PARTITION BY unique_row_id) AS first_file FROM k
      WHERE regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})\\.', 1) BETWEEN '2019-01' AND '2020-12')
SELECT unique_row_id, filename, {cols} FROM r WHERE source_file = first_file
"""


def _month_load_sql(spec: ServiceSpec, month: str = "2019-10") -> str:
    cols = ", ".join(spec.column_names)
    name = f"{spec.name}_tripdata_{month}.csv.gz"
    return f"""
WITH k AS ({_keyed_sql(spec)})
SELECT unique_row_id, filename, {cols} FROM k
WHERE source_file = '{name}'
  AND unique_row_id NOT IN (SELECT unique_row_id FROM k WHERE source_file < '{name}' AND source_file LIKE '{spec.name}_tripdata_%')
"""


TRIP_ROW_KEY_SQL = f"SELECT * EXCLUDE (source_file) FROM ({_keyed_sql(YELLOW)})"
TRIP_BACKFILL_SQL = _backfill_sql(YELLOW)
GREEN_BACKFILL_SQL = _backfill_sql(GREEN)
YELLOW_MONTH_LOAD_SQL = _month_load_sql(YELLOW)
GREEN_MONTH_LOAD_SQL = _month_load_sql(GREEN)
LOAD_AUDIT_SQL = f"SELECT filename, COUNT(*) AS rows FROM ({TRIP_BACKFILL_SQL}) GROUP BY filename"

LOAD_RECONCILIATION_SQL = f"""
WITH k AS ({_keyed_sql(YELLOW)}),
f AS (SELECT unique_row_id, MIN(source_file) AS first_file FROM k
      WHERE regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})\\.', 1) BETWEEN '2019-01' AND '2020-12'
      GROUP BY 1)
SELECT k.source_file, COUNT(*) AS delivered, COUNT(*) FILTER (WHERE k.source_file = f.first_file) AS kept,
       COUNT(*) - COUNT(*) FILTER (WHERE k.source_file = f.first_file) AS dropped
FROM k LEFT JOIN f USING (unique_row_id) GROUP BY 1
"""

IGNORED_CORRECTION_REPORT_SQL = f"""
WITH k AS ({_keyed_sql(YELLOW)}),
f AS (SELECT unique_row_id, MIN(source_file) AS first_file FROM k GROUP BY 1),
kf AS (SELECT k.*, f.first_file FROM k JOIN f USING (unique_row_id)),
orig AS (SELECT DISTINCT unique_row_id, {", ".join(YELLOW.column_names)} FROM kf WHERE source_file = first_file),
dropped AS (SELECT * FROM kf WHERE source_file <> first_file)
SELECT d.source_file,
  COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM orig o WHERE o.unique_row_id = d.unique_row_id AND
      {" AND ".join(f"o.{c} IS NOT DISTINCT FROM d.{c}" for c in YELLOW.column_names)})) AS dropped_copies,
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM orig o WHERE o.unique_row_id = d.unique_row_id AND
      {" AND ".join(f"o.{c} IS NOT DISTINCT FROM d.{c}" for c in YELLOW.column_names)})) AS dropped_changed
FROM dropped d GROUP BY 1
"""

DUPLICATE_KEY_REPORT_SQL = f"""
WITH k AS ({_keyed_sql(YELLOW)})
SELECT unique_row_id, COUNT(*) AS rows, COUNT(DISTINCT source_file) AS files,
       COUNT(DISTINCT ({", ".join(YELLOW.column_names)})) AS variants
FROM k GROUP BY 1 HAVING COUNT(*) >= 2
"""

KEY_COLLISION_REPORT_SQL = f"""
WITH k AS ({_keyed_sql(YELLOW)})
SELECT unique_row_id, COUNT(*) AS variants FROM (SELECT DISTINCT unique_row_id, {", ".join(YELLOW.key_fields)} FROM k)
GROUP BY 1 HAVING COUNT(*) >= 2
"""
