"""Binding raw CSV lines to a service layout.

Monthly files arrive as text.  Stored as one row per line (``file_name``,
``line_no``, ``line``), a file is parsed in parallel with no driver step, by
Spark's own CSV tokenizer (``from_csv``):

* fields split on commas, a field may be double-quoted with ``""`` for a quote;
* an empty unquoted field is NULL, a quoted empty field is the empty string
  (the tokenizer's NULL marker is a character that never occurs in the data);
* a line whose field count differs from the layout is flagged by the
  tokenizer's corrupt-record column;
* a trailing carriage return is not data; line 1 is the header;
* each field is checked against its column type before it is cast, so a bad
  value is reported, never silently turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.schemas import SERVICES, ServiceSpec

INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

BAD = "_bad_record"
CSV_OPTIONS = {
    "nullValue": "\u0000",
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": BAD,
}


def without_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def split_record(text: Column, names: list[str]) -> Column:
    """A struct of the line's fields as strings, named ``names``, plus the corrupt-record flag."""
    schema = ", ".join(f"`{n}` string" for n in names) + f", `{BAD}` string"
    return F.from_csv(text, schema, CSV_OPTIONS)


def fits(value: Column, kind: str) -> Column:
    """True when a value has the form of ``kind``; NULL fits every type, a quoted empty field strings alone."""
    if kind == "int":
        ok = value.rlike(INT_PATTERN) & value.try_cast("int").isNotNull()
    elif kind == "bigint":
        ok = value.rlike(INT_PATTERN) & value.try_cast("bigint").isNotNull()
    elif kind == "double":
        ok = value.rlike(DOUBLE_PATTERN) & value.try_cast("double").isNotNull()
    elif kind == "timestamp_ntz":
        ok = value.rlike(TIMESTAMP_PATTERN) & value.try_cast("timestamp_ntz").isNotNull()
    else:
        ok = F.lit(True)
    return value.isNull() | ok


def typed(value: Column, kind: str) -> Column:
    if kind == "string":
        return value
    return F.when(fits(value, kind), value.try_cast(kind))


def _record_column(spec: ServiceSpec) -> str:
    return f"_{spec.name}"


def lines_with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (no CR), ``is_header``, ``is_blank``, ``service`` and one parsed struct per layout."""
    text = without_cr(F.col("line"))
    service = F.regexp_extract(F.col("file_name"), r"^([a-z]+)_", 1)
    base = lines.select(
        "file_name",
        "line_no",
        "line",
        text.alias("text"),
        (F.col("line_no") == 1).alias("is_header"),
        (text == "").alias("is_blank"),
        service.alias("service"),
    )
    parsed = [
        F.when(F.col("service") == spec.name, split_record(F.col("text"), spec.column_names)).alias(_record_column(spec))
        for spec in SERVICES.values()
    ]
    return base.select("*", *parsed)


def _first_bad_column(spec: ServiceSpec) -> Column:
    rec = _record_column(spec)
    return F.coalesce(*[F.when(~fits(F.col(f"{rec}.{name}"), kind), F.lit(name)) for name, kind in spec.columns])


def classify_lines(lines: DataFrame, staging: str | None = None) -> DataFrame:
    """Every data line (not header, not blank) with its verdict against its layout.

    Adds ``reason`` (``field_count``, ``bad_value`` or NULL for a good line) and
    ``bad_column`` (the first column, by position, whose value fails its type).
    The verdicts are written to a staging folder (``staging``, or a fresh one
    under the work folder) and read back, so every later filter on them reads
    a stored column instead of parsing the lines again.
    """
    parsed = lines_with_fields(lines).where(~F.col("is_header") & ~F.col("is_blank"))
    records = [_record_column(s) for s in SERVICES.values()]
    # One branch per layout keeps each generated method small enough to compile.
    branches = []
    for spec in SERVICES.values():
        rec = _record_column(spec)
        count_ok = F.col(f"{rec}.{BAD}").isNull()
        bad_col = _first_bad_column(spec)
        branches.append(
            parsed.where(F.col("service") == spec.name).select(
                "file_name", "line_no", "line", "service", *records,
                F.when(~count_ok, "field_count").when(bad_col.isNotNull(), "bad_value").alias("reason"),
                F.when(count_ok, bad_col).alias("bad_column"),
            )
        )
    unknown = parsed.where(~F.col("service").isin(*SERVICES)).select(
        "file_name", "line_no", "line", "service", *records,
        F.lit("field_count").alias("reason"), F.lit(None).cast("string").alias("bad_column"),
    )
    classified = branches[0]
    for b in branches[1:] + [unknown]:
        classified = classified.unionByName(b)
    from cabwise.session import materialize, new_work_dir

    return materialize(classified, staging or new_work_dir(lines.sparkSession, "csv-staging"))


def bind(classified: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Typed layout columns of good lines, ``file_name`` and ``line_no`` first."""
    rec = _record_column(spec)
    cols = [typed(F.col(f"{rec}.{name}"), kind).alias(name) for name, kind in spec.columns]
    return classified.where(F.col("reason").isNull() & (F.col("service") == spec.name)).select("file_name", "line_no", *cols)


def service_for(file_name: str) -> ServiceSpec:
    prefix = file_name.split("_", 1)[0]
    if prefix not in SERVICES:
        raise ValueError(f"cannot tell the layout of {file_name!r}")
    return SERVICES[prefix]
