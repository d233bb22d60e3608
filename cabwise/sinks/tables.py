"""Catalog tables over Parquet folders: create, replace, append and register.

Tables are external (they keep their data at a given location), so a table
definition can be dropped and re-registered over the same files, and a new
session can attach to tables written by an earlier one.  Replacing a table
points it at a new version folder; no job deletes data it did not write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_create(df: DataFrame, name: str, location: str) -> DataFrame:
    """Create ``name`` at ``location`` filled with ``df``; fails, changing nothing, if it exists."""
    df.write.mode("errorifexists").format("parquet").option("path", location).saveAsTable(name)
    return df.sparkSession.table(name)


def table_replace_empty(df: DataFrame, name: str, location: str) -> str:
    """Replace ``name`` with an empty table of ``df``'s schema.

    The new table lives in a fresh version folder under ``location``; the
    previous version's files are left untouched (an external table's data is
    never deleted), so a reader of the old version is not cut off mid-scan.
    Returns the new version's folder.
    """
    from cabwise.session import version_name

    spark = df.sparkSession
    path = f"{location.rstrip('/')}/{version_name()}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType.upper() != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; dropping it would delete its data")
        spark.sql(f"DROP TABLE {_quote(name)}")
    spark.createDataFrame([], df.schema).write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(name)
    return path


def table_append(df: DataFrame, name: str) -> None:
    """Append rows with no duplicate check; columns are matched by name."""
    target_cols = df.sparkSession.table(name).columns
    df.select(*target_cols).write.insertInto(name)


def table_ensure(spark: SparkSession, name: str, schema: T.StructType, location: str, partition_by: list[str] | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS``: an existing table keeps its rows."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING parquet{part} LOCATION '{location}'")


def table_add_columns(spark: SparkSession, name: str, fields: list[T.StructField]) -> list[str]:
    """Add the fields the table lacks (old rows read NULL in them); returns the names added."""
    have = {c.lower() for c in spark.table(name).columns}
    missing = [f for f in fields if f.name.lower() not in have]
    if missing:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({cols})")
    return [f.name for f in missing]


def table_switch(spark: SparkSession, name: str, location: str) -> None:
    """Point an external table at another folder in one step; the old folder keeps its files."""
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def register_partitioned_table(
    spark: SparkSession, name: str, location: str, schema: T.StructType, partition_column: str
) -> DataFrame:
    """Register an external table over a partitioned folder and discover every partition in it.

    Running it again picks up partition folders written since the last run.
    """
    data_fields = T.StructType([f for f in schema.fields if f.name != partition_column])
    part_field = schema[partition_column]
    table_ensure(spark, name, T.StructType(data_fields.fields + [part_field]), location, [partition_column])
    spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)
