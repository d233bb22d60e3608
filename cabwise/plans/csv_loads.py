"""Jobs over raw CSV monthly files: validation, quarantine, typed and inferred loads.

Validation is one aggregation over all lines, grouped by file, so deciding
which files load never reads a file on the driver.  A typed load returns rows
only for a file with no bad line; a failed file contributes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.keys import with_row_key
from cabwise.operators.merge import committed_loads, earliest_file_rows, merge_insert_only
from cabwise.operators.ranking import with_row_index
from cabwise.schemas import SERVICES, ServiceSpec, service
from cabwise.session import new_work_dir, write_version
from cabwise.sources import csv_text as ct
from cabwise.sources.tables import read_csv_lines


def file_validation(lines: DataFrame) -> DataFrame:
    """One row per file: header check, data and bad line counts, and a status."""
    headers = (
        ct.lines_with_fields(lines.where(F.col("line_no") == 1))
        .select(
            "file_name",
            (
                F.col("text")
                == F.when(F.col("service") == "yellow", F.lit(SERVICES["yellow"].header)).when(
                    F.col("service") == "green", F.lit(SERVICES["green"].header)
                )
            ).alias("header_ok"),
        )
        .groupBy("file_name")
        .agg(F.bool_and(F.coalesce("header_ok", F.lit(False))).alias("header_ok"))
    )
    counts = (
        ct.classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count("reason").alias("bad_lines"),
            F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad_line_no"),
        )
    )
    files = lines.select("file_name").distinct()
    out = files.join(headers, "file_name", "left").join(counts, "file_name", "left")
    data_lines = F.coalesce("data_lines", F.lit(0)).cast("long")
    bad_lines = F.coalesce("bad_lines", F.lit(0)).cast("long")
    status = F.when((bad_lines > 0) | (F.col("header_ok") == F.lit(False)), "failed").otherwise("ok")
    return out.select(
        "file_name",
        "header_ok",
        data_lines.alias("data_lines"),
        bad_lines.alias("bad_lines"),
        F.col("first_bad_line_no").cast("long").alias("first_bad_line_no"),
        status.alias("status"),
    )


def csv_file_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_validation(read_csv_lines(spark, tables_dir))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every data line that cannot be bound to its file's layout, with the reason."""
    return (
        ct.classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason", "bad_column", "line")
    )


def csv_bad_line_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarantine = new_work_dir(spark, "csv-quarantine")
    bad_lines(read_csv_lines(spark, tables_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def typed_file(lines: DataFrame, file_name: str) -> DataFrame:
    """Typed rows of one file when none of its data lines is bad; no rows otherwise."""
    spec = ct.service_for(file_name)
    classified = ct.classify_lines(lines.where(F.col("file_name") == F.lit(file_name)))
    failed = classified.where(F.col("reason").isNotNull()).select("file_name").distinct()
    rows = ct.bind(classified, spec).join(failed, "file_name", "left_anti")
    return rows.select("line_no", *spec.column_names)


def csv_month_typed_load(lines: DataFrame, service_name: str = "yellow", year: int = 2021, month: int = 1) -> DataFrame:
    """Rows of ``{service}_tripdata_{yyyy}-{MM}.csv.gz`` bound to its layout, or none if any line is bad."""
    return typed_file(lines, service(service_name).file_name(year, month))


def csv_month_typed_load_job(spark: SparkSession, tables_dir: str, service_name: str = "yellow", year: int = 2021, month: int = 1) -> DataFrame:
    return csv_month_typed_load(read_csv_lines(spark, tables_dir), service_name, year, month)


def csv_file_head(lines: DataFrame, file_name: str = "yellow_tripdata_2021-01.csv.gz", n: int = 100) -> DataFrame:
    """The first ``n`` data rows of a file, typed; a bad line among them raises ``ValueError``."""
    spec = ct.service_for(file_name)
    data = (
        ct.lines_with_fields(lines.where(F.col("file_name") == F.lit(file_name)))
        .where(~F.col("is_header") & ~F.col("is_blank"))
        .orderBy("line_no")
        .limit(n)
        .select("file_name", "line_no", "line")
    )
    classified = ct.classify_lines(data)
    bad = classified.where(F.col("reason").isNotNull()).select("line_no", "reason", "bad_column").limit(1).collect()
    if bad:
        b = bad[0]
        raise ValueError(f"{file_name} line {b.line_no}: {b.reason} {b.bad_column or ''}".strip())
    return ct.bind(classified, spec).select("line_no", *spec.column_names)


def csv_file_head_job(spark: SparkSession, tables_dir: str, file_name: str = "yellow_tripdata_2021-01.csv.gz", n: int = 100) -> DataFrame:
    return csv_file_head(read_csv_lines(spark, tables_dir), file_name, n)


# ---------------------------------------------------------------- inferred load

INFER_ORDER = ["int", "bigint", "double", "timestamp_ntz"]


def infer_types(values: DataFrame, names: list[str]) -> dict[str, str]:
    """Per column, the first of int, bigint, double, timestamp that fits every value; else string.

    One aggregation counts, per column and candidate type, the values that do
    not fit; only that one row of counts reaches the driver.
    """
    aggs = []
    for i, name in enumerate(names):
        v = F.col(f"_v{i}")
        aggs.append(F.count(v).alias(f"{i}_n"))
        for kind in INFER_ORDER:
            aggs.append(F.count(F.when(~ct.fits(v, kind), 1)).alias(f"{i}_{kind}"))
    row = values.agg(*aggs).first()
    out = {}
    for i, name in enumerate(names):
        kind = "string"
        if row[f"{i}_n"] > 0:
            kind = next((k for k in INFER_ORDER if row[f"{i}_{k}"] == 0), "string")
        out[name] = kind
    return out


def csv_inferred_ingest(lines: DataFrame, file_name: str, target: str) -> DataFrame:
    """Load one file with types inferred from its values and a 0-based ``index``.

    The rows become the newest version under ``target`` (the table's current
    contents); the data read back from that version is returned.
    """
    import csv

    spark = lines.sparkSession
    one = ct.lines_with_fields(lines.where(F.col("file_name") == F.lit(file_name)))
    header = one.where(F.col("is_header")).select("text").first()
    if header is None:
        raise ValueError(f"{file_name} has no header line")
    names = next(csv.reader([header.text]))
    slots = [f"_v{i}" for i in range(len(names))]
    data = one.where(~F.col("is_header") & ~F.col("is_blank")).select(
        "line_no", ct.split_record(F.col("text"), [*slots, "_beyond"]).alias("_r")
    ).select("line_no", "_r._beyond", *[F.col(f"_r.{s}").alias(s) for s in slots])
    if not data.where(F.col("_beyond").isNotNull()).isEmpty():
        raise ValueError(f"{file_name} has lines with more fields than its header")
    kinds = infer_types(data, names)
    typed = data.select(
        "line_no", *[ct.typed(F.col(f"_v{i}"), kinds[name]).alias(name) for i, name in enumerate(names)]
    )
    indexed = with_row_index(typed, [F.col("line_no")], "index", scratch_path=new_work_dir(spark, "row-index"))
    # A new version replaces the table; earlier versions stay where they are.
    return spark.read.parquet(write_version(indexed.select("index", *names), target))


def csv_inferred_ingest_job(spark: SparkSession, tables_dir: str, file_name: str = "yellow_tripdata_2021-02.csv.gz") -> DataFrame:
    target = new_work_dir(spark, "csv-inferred") + "/table"
    return csv_inferred_ingest(read_csv_lines(spark, tables_dir), file_name, target)


# ---------------------------------------------------------------- merge load


def keyed_rows(classified: DataFrame, spec: ServiceSpec) -> DataFrame:
    """The good lines of ``classified``, typed and with their row keys."""
    return with_row_key(ct.bind(classified, spec).withColumnRenamed("file_name", "source_file"), spec)


def csv_month_merge_load(lines: DataFrame, spec: ServiceSpec, month: str, target: str) -> DataFrame:
    """The monthly flow on raw CSV: validate the file, key its rows, merge insert-only.

    A file with a bad data line fails: the result is empty and ``target`` stays as it is.
    A missing ``target`` is first filled from the service's earlier files that pass.
    Returns the rows this load appended.
    """
    spark = lines.sparkSession
    year, mon = (int(x) for x in month.split("-"))
    name = spec.file_name(year, mon)
    own = ct.classify_lines(lines.where(F.col("file_name") == F.lit(name)))
    if own.isEmpty() or not own.where(F.col("reason").isNotNull()).isEmpty():
        return spark.createDataFrame([], spec.keyed_schema)
    if not committed_loads(spark, target):
        earlier = ct.classify_lines(lines.where(F.col("file_name").startswith(spec.name + "_") & (F.col("file_name") < F.lit(name))))
        failed = earlier.where(F.col("reason").isNotNull()).select("file_name").distinct()
        passed = earlier.join(failed, "file_name", "left_anti")
        merge_insert_only(earliest_file_rows(keyed_rows(passed, spec)), target, spec, rebalance=True)
    return merge_insert_only(keyed_rows(own, spec), target, spec)


def csv_month_merge_load_job(spark: SparkSession, tables_dir: str, service_name: str = "yellow", month: str = "2021-03") -> DataFrame:
    target = new_work_dir(spark, "csv-merge") + "/table"
    return csv_month_merge_load(read_csv_lines(spark, tables_dir), service(service_name), month, target)
