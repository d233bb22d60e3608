"""Where jobs keep their intermediate and output tables.

Jobs that must cut lineage or hand a table to a later step write it under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), in a fresh
sub-folder per run.  Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Falls back to the session's warehouse folder, the other location a cluster
    names for shared table data, when no checkpoint folder is configured.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = warehouse.rstrip("/") + "/_cabwise_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run's tables under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/cabwise/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on any Hadoop file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` (parent folders included)."""
    p, fs = _fs_path(spark, path)
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; readers see all of it or nothing."""
    folder, name = path.rsplit("/", 1)
    draft, fs = _fs_path(spark, f"{folder}/_{uuid.uuid4().hex}-{name}")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(draft, _fs_path(spark, path)[0])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    Used to cut long lineages and to pin a result before the inputs change.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def version_name() -> str:
    """A sortable, unique folder name for one version of a replaced table."""
    import datetime as _dt

    return "v-" + _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, root: str, name: str | None = None) -> str:
    """Write ``df`` as a new version folder under ``root``; older versions are left in place."""
    path = f"{root.rstrip('/')}/{name or version_name()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder under ``root`` (one holding a ``_SUCCESS`` marker)."""
    for name in reversed(list_dir(spark, root)):
        if path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            return f"{root.rstrip('/')}/{name}"
    return None
