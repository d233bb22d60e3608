"""A partitioned Parquet lake that monthly loads append to and compaction tidies up.

Every write has a folder of its own.  What belongs to the lake is listed in its versions: small text
files, of which the last one counts.  A write that stops before its version is stored is therefore
invisible, and readers of an earlier version keep their files.  One job at a time may write.
"""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.session import list_dir, materialize, new_work_dir, write_text

TARGET_BYTES = 128 << 20
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Lake:
    """The lake under ``root``, with the columns of ``schema`` and one partition per value of ``column``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, column: str):
        self.spark, self.root, self.schema, self.column = spark, root.rstrip("/"), schema, column

    def _versions(self) -> list[str]:
        return [name for name in list_dir(self.spark, f"{self.root}/versions") if name.startswith("v")]

    def _current(self) -> dict[str, list[str]]:
        """``loads``, the names of what was appended, and ``folders``, the partitions' folders."""
        names = self._versions()
        if not names:
            return {"loads": [], "folders": []}
        return json.loads(self.spark.read.text(f"{self.root}/versions/{names[-1]}", wholetext=True).first()[0])

    def _publish(self, loads: list[str], folders: list[str]) -> None:
        name = f"v{len(self._versions()) + 1:09d}"
        write_text(self.spark, f"{self.root}/versions/{name}", json.dumps({"loads": loads, "folders": folders}))

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        """Store rows by ``load`` and partition; returns the new folders of each load."""
        write = new_work_dir(self.spark, "write").rsplit("-", 1)[1]
        rows.write.partitionBy("load", self.column).parquet(f"{self.root}/data/write={write}")
        found = {}
        for load in list_dir(self.spark, f"{self.root}/data/write={write}"):
            if load.startswith("load="):
                parts = list_dir(self.spark, f"{self.root}/data/write={write}/{load}")
                found[unquote(load[5:])] = [f"write={write}/{load}/{part}" for part in parts if part.startswith(f"{self.column}=")]
        return found

    def _stored(self, folders: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("write", T.StringType()), T.StructField("load", T.StringType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        data = f"{self.root}/data"
        return self.spark.read.schema(schema).option("basePath", data).parquet(*(f"{data}/{folder}" for folder in folders))

    def read(self) -> DataFrame:
        return self._stored(self._current()["folders"]).select(*(f"`{name}`" for name in self.schema.fieldNames()))

    def append(self, rows: DataFrame, load: str) -> None:
        """Append each value of the column ``load`` as a load of its own, in their order, unless the lake has it.

        All loads are written in one pass and then join the lake one by one.
        """
        done = self._current()["loads"]
        named = rows.withColumn("load", F.coalesce(F.col(load), F.lit(NO_VALUE)))
        new = self._write(named.where(~F.col("load").isin(done)).hint("rebalance", "load", self.column))
        folders = self._current()["folders"]
        for name in sorted(new):
            done, folders = [*done, name], folders + new[name]
            self._publish(done, folders)

    def _files(self) -> DataFrame:
        """Each data file of the lake: its partition, path, bytes and rows."""
        folders = self._current()["folders"]
        if not folders:
            return self.spark.createDataFrame([], f"`{self.column}` string, path string, bytes long, rows long")
        files = self._stored(folders).groupBy(self.column, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
        return materialize(files.agg(F.count(F.lit(1)).alias("rows")), new_work_dir(self.spark, "lake-files"))

    def _rewrite(self, files: DataFrame, target: int) -> bool:
        """Rewrite the partitions whose files are too small; False if there are none."""
        sizes = files.groupBy(self.column).agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
        small = sizes.where((F.col("files") > 1) & (4 * F.col("bytes") < target * F.col("files")))
        # One row for each partition: numbering them in one task is no burden.
        parts = F.ceil(F.col("bytes") / target)
        first = F.sum(parts).over(Window.orderBy(F.col(self.column).asc_nulls_first())) - parts
        small = materialize(small.select(self.column, parts.alias("parts"), first.alias("first")), new_work_dir(self.spark, "small-partitions"))
        total = small.agg(F.sum("parts")).first()[0]
        if not total:
            return False
        current = self._current()
        values = {f"{self.column}={NO_VALUE if r[0] is None else r[0]}" for r in small.select(self.column).collect()}
        old = [folder for folder in current["folders"] if unquote(folder.rsplit("/", 1)[1]) in values]
        # Each new file takes the same stretch of every old one, which keeps neighbouring rows together.
        plan = files.join(small, files[self.column].eqNullSafe(small[self.column])).select("path", "rows", "parts", "first")
        rows = self._stored(old).select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place"))
        part = (F.col("first") + F.floor(F.col("place") * F.col("parts") / F.col("rows"))).cast("int")
        placed = rows.join(plan, "path").repartitionById(int(total), part)
        new = self._write(placed.select(*(f"`{name}`" for name in self.schema.fieldNames()), F.lit("compacted").alias("load")))
        kept = [folder for folder in current["folders"] if folder not in set(old)]
        self._publish(current["loads"], kept + [folder for folders in new.values() for folder in folders])
        return True

    def compact(self, target: int = TARGET_BYTES) -> DataFrame:
        """Merge small files until each partition has one, or files of a quarter of ``target`` on average.

        Other partitions are left alone.  Returns for each partition its rows, and its files before and after.
        """
        before = files = self._files()
        while self._rewrite(files, target):
            files = self._files()
        count = lambda f, name: f.groupBy(self.column).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias(name))
        old, new = count(before, "files_before").drop("rows").withColumnRenamed(self.column, "_part"), count(files, "files_after")
        return new.join(old, F.col(self.column).eqNullSafe(F.col("_part"))).select(self.column, "rows", "files_before", "files_after")
