"""Insert-only merges into a keyed trip table, and earliest-file selection.

A loaded table is a Parquet folder partitioned by ``key_month`` and
``load_id`` (one value per merge).  A merge never updates or deletes: it
appends the batch rows whose key is not yet in the table, every copy of such
a key in the batch included.  Because the table already holds every key it has
seen, re-running a merge appends nothing.  A merge counts only once its mark
stands under ``_committed``: rows of a merge that stopped while writing are
never read, so repeating it loads every copy exactly once.

``key_month`` bounds which stored rows a new row's key can equal.  The key is
the MD5 of seven texts concatenated without separators; equal keys mean equal
concatenations.  A printed timestamp holds exactly one space at a fixed
offset, so for rows whose vendor and location texts hold no space:

* with both timestamps present (``strict``) the concatenation holds two
  spaces, and their positions fix where vendor, pickup and drop-off end: two
  strict rows with one key have the same pickup text, hence the same month;
* with a timestamp missing (``~loose``) it holds fewer than two spaces, so
  such a row never shares a key with a strict row.

Rows with a space in vendor or location text, or a year Spark does not print
with four digits, are ``~wild`` and compared with everything.  A strict row is
therefore checked against its own pickup month and ``~wild``; a loose row
against ``~loose`` and ``~wild``; a wild row against the whole table.  One
anti join reads the union of the partitions a batch needs (extra partitions
cannot hold a matching key), so a monthly merge reads the key column of a few
months, not of the whole history.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.schemas import ServiceSpec
from cabwise.session import list_dir, touch

KEY = "unique_row_id"
FILE = "filename"
LOAD = "load_id"
KEY_MONTH = "key_month"
LOOSE = "~loose"
WILD = "~wild"


def _stored_schema(spec: ServiceSpec) -> T.StructType:
    return T.StructType(
        spec.keyed_schema.fields
        + [T.StructField(KEY_MONTH, T.StringType(), True), T.StructField(LOAD, T.StringType(), True)]
    )


def key_month(spec: ServiceSpec) -> Column:
    """The partition of the loaded table that can hold rows sharing a row's key."""
    texts = [F.coalesce(F.col(c), F.lit("")) for c in ("VendorID", "PULocationID", "DOLocationID")]
    spaced = texts[0].contains(" ") | texts[1].contains(" ") | texts[2].contains(" ")
    pu, do = F.col(spec.pickup), F.col(spec.dropoff)
    odd_year = (F.year(pu) < 1) | (F.year(pu) > 9999) | (F.year(do) < 1) | (F.year(do) > 9999)
    return (
        F.when(spaced | F.coalesce(odd_year, F.lit(False)), F.lit(WILD))
        .when(pu.isNull() | do.isNull(), F.lit(LOOSE))
        .otherwise(F.date_format(pu, "yyyy-MM"))
    )


def committed_loads(spark: SparkSession, target: str) -> list[str]:
    """The merges that have finished; none if the table does not exist yet."""
    return list_dir(spark, f"{target}/_committed")


def read_target(spark: SparkSession, target: str, spec: ServiceSpec, load_id: str | None = None) -> DataFrame:
    """The loaded table at ``target`` in the keyed shape; empty if it does not exist yet."""
    loads = committed_loads(spark, target) if load_id is None else [load_id]
    if not loads:
        return spark.createDataFrame([], spec.keyed_schema)
    df = spark.read.schema(_stored_schema(spec)).parquet(target)
    return df.where(F.col(LOAD).isin(*loads)).select(*spec.keyed_columns)


def _stored_keys(spark: SparkSession, target: str, spec: ServiceSpec, loads: list[str], parts: list[str] | None) -> DataFrame:
    """The key column of the given ``key_month`` partitions (all when ``parts`` is None)."""
    df = spark.read.schema(_stored_schema(spec)).parquet(target).where(F.col(LOAD).isin(*loads))
    if parts is not None:
        df = df.where(F.col(KEY_MONTH).isin(*parts))
    return df.select(KEY)


def earliest_file_rows(keyed: DataFrame, key: str = KEY, file_col: str = FILE, spec: ServiceSpec | None = None) -> DataFrame:
    """Rows whose file is the smallest file name holding their key, every copy kept.

    This is what loading the files one at a time in name order keeps.  The rows are shuffled
    once, by key.  With ``spec`` they are dealt out by ``key_month`` first, so that each task
    holds few months and a merge can store the rows as they lie.
    """
    together = [key]
    if spec is not None and keyed.agg(F.max(key_month(spec))).first()[0] != WILD:
        # Without wild rows, which sort last, equal keys lie in one month.
        together = ["_month", key]
        keyed = keyed.withColumn("_month", key_month(spec)).repartitionByRange(*together)
    first = F.min(file_col).over(Window.partitionBy(*together))
    return keyed.withColumn("_first", first).where(F.col(file_col) == F.col("_first")).drop("_first", "_month")


def latest_file_rows(keyed: DataFrame, key: str = KEY, file_col: str = FILE) -> DataFrame:
    """Distinct rows whose file is the greatest file name holding their key: corrections replace what they correct."""
    last = F.max(file_col).over(Window.partitionBy(key))
    return keyed.withColumn("_last", last).where(F.col(file_col) == F.col("_last")).drop("_last").distinct()


def key_months_by_file(trips: DataFrame, spec: ServiceSpec) -> dict[str, set[str]]:
    """``key_month`` values present in each source file: one small aggregate for many merges."""
    rows = trips.select("source_file", key_month(spec).alias(KEY_MONTH)).distinct().collect()
    out: dict[str, set[str]] = {}
    for r in rows:
        out.setdefault(r.source_file, set()).add(r[KEY_MONTH])
    return out


def merge_insert_only(
    batch: DataFrame,
    target: str,
    spec: ServiceSpec,
    key: str = KEY,
    rebalance: bool = False,
    months: set[str] | None = None,
    read_back: bool = True,
    name: str | None = None,
) -> DataFrame | None:
    """Append the batch rows whose ``key`` the table at ``target`` does not hold.

    Creates the table on first use.  Returns the appended rows, read back from
    the files this merge wrote (``None`` when ``read_back`` is false).
    ``rebalance`` groups the rows by partition before writing; use it for
    batches spanning many months (a backfill), where every task would otherwise
    write a small file into every month's folder.  ``months`` are the batch's
    ``key_month`` values when the caller already knows them (a superset is fine).
    The merge's mark begins with ``name``, so a caller can tell later whether it was finished.
    """
    spark = batch.sparkSession
    load_id = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    load_id = f"{name}~{load_id}" if name else load_id
    batch = batch.select(*spec.keyed_columns).withColumn(KEY_MONTH, key_month(spec))
    loads = committed_loads(spark, target)
    if loads:
        # Which partitions the batch touches: a handful of month names (only the
        # columns behind key_month are read for this, not the keys).
        present = set(months) if months is not None else {r[0] for r in batch.select(KEY_MONTH).distinct().collect()}
        if WILD in present:
            parts = None
        else:
            # Strict and loose keys never coincide, so reading both kinds of
            # partitions for the whole batch removes nothing it should keep.
            parts = sorted(present | {WILD})
        new_rows = batch.join(_stored_keys(spark, target, spec, loads, parts), key, "left_anti")
    else:
        new_rows = batch
    out = new_rows.withColumn(LOAD, F.lit(load_id)).select(*_stored_schema(spec).fieldNames())
    if rebalance:
        out = out.hint("rebalance", KEY_MONTH)
    out.write.mode("append").partitionBy(KEY_MONTH, LOAD).parquet(target)
    touch(spark, f"{target}/_committed/{load_id}")
    return read_target(spark, target, spec, load_id) if read_back else None
