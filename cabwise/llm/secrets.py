"""Secrets in every version of every file, with a ledger of the texts already scanned.

A text is addressed by its SHA-256.  Only texts that the ledger does not have for the current rules
are scanned, each once, however many paths and versions hold it; findings are then joined back to all
of them.  Everything runs in Spark's own expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.session import materialize, new_work_dir, path_exists
from cabwise.sources.tables import read_table

# Kind, pattern, the group whose length counts, and its least length.
RULES = [
    ("assign", "(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12),
    ("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
]
RULES_VERSION = "1"
SPANS = "array<struct<start:int,rule:int,end:int>>"
LEDGER = f"blob binary, rules string, spans {SPANS}"


def _spans(text: Column, rule: int) -> Column:
    """Where a rule matches: the lengths of the matches and of the gaps between them add up to places."""
    _, pattern, group, least = RULES[rule]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("hit"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    found = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0))).alias("at"),
            F.when(F.length(p["value"]) >= least, F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(p["gap"])).alias("start"), F.lit(rule).alias("rule"),
                (a["at"] + F.length(p["gap"]) + F.length(p["hit"])).alias("end"))))).otherwise(a["spans"]).alias("spans")))
    return F.when(text.rlike(pattern), found["spans"]).otherwise(F.array().cast(SPANS))


def scan_new_blobs(versions: DataFrame, text: str = "text", ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows (blob, rules, spans) for the texts that ``ledger`` lacks under the current rules.

    A null text counts as empty.  Texts without findings get a row too, so they are not scanned again.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(F.unhex(F.sha2(content, 256)).alias("blob"), content.alias("content"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == RULES_VERSION).select("blob"), "blob", "left_anti")
    blobs = blobs.groupBy("blob").agg(F.first("content").alias("content"))
    spans = F.array_sort(F.concat(*(_spans(F.col("content"), k) for k in range(len(RULES)))))
    return blobs.select("blob", F.lit(RULES_VERSION).alias("rules"), spans.alias("spans"))


def update_ledger(versions: DataFrame, path: str, text: str = "text") -> DataFrame:
    """The ledger stored at ``path``, after the texts that it lacked were scanned and added.

    Each call adds a folder of its own, so calls at the same time do not disturb each other.
    """
    spark = versions.sparkSession
    stored = spark.read.schema(LEDGER).option("recursiveFileLookup", True)
    known = stored.parquet(path) if path_exists(spark, path) else None
    scan_new_blobs(versions, text, known).write.parquet(f"{path.rstrip('/')}/scan-{uuid.uuid4().hex}")
    return stored.parquet(path)


def find_secrets(versions: DataFrame, ledger: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of ``versions`` with their ``spans``: start, rule number and end, in characters."""
    known = ledger.where(F.col("rules") == RULES_VERSION).groupBy(F.col("blob").alias("_blob"))
    # Scans at the same time may both add a text.  Stored before the join, so that Spark can split a text with very many copies.
    known = materialize(known.agg(F.first("spans").alias("spans")), new_work_dir(versions.sparkSession, "findings"))
    blob = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    return versions.drop("spans").withColumn("_blob", blob).join(known, "_blob").drop("_blob")


def secrets_job(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets per document: counts by kind, and all spans as ``kind:start:end``.

    Runs that share a ``ledger_path`` scan each text once; without it, all texts are scanned.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ledger = update_ledger(documents, ledger_path or new_work_dir(spark, "secrets"))
    kinds = F.array(*(F.lit(kind) for kind, *_ in RULES))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", kinds[s["rule"]], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["rule"] == k)).cast("long")
    return find_secrets(documents, ledger).select(
        "doc_id", *(count(k).alias(f"n_{kind}") for k, (kind, *_) in enumerate(RULES)),
        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
