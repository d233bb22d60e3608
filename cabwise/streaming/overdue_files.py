"""Report monthly files that are overdue, as soon as another landing shows that their time has passed.

Landing times are the only clock.  Every landing is told to each service's state, which remembers the first
month not yet settled and the later ones that came early.  Progress and state live in the stream's
checkpoint, and the file sink counts a batch once, so a restart loses no report and repeats none.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.schemas import SERVICES
from cabwise.session import path_exists
from cabwise.sources.tables import LANDED_FILES_SCHEMA

RUN_HOURS = {"green": 9, "yellow": 10}  # of the scheduled load, on the first of the month
OVERDUE = "service string, month string, due_at timestamp_ntz"


def _month_and_due(first: str, number: int, hour: int, grace: dt.timedelta) -> tuple[str, dt.datetime]:
    """The month ``number`` months after ``first``, and when its file is overdue."""
    year, month = (int(x) for x in first.split("-"))
    months = year * 12 + month - 1 + number
    return f"{months // 12:04d}-{months % 12 + 1:02d}", dt.datetime((months + 1) // 12, (months + 1) % 12 + 1, 1, hour) + grace


def _watcher(first: str, grace: dt.timedelta):
    def watch(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        settled, early = state.get if state.exists else (0, [])
        early, reports = set(early), []
        landings = pd.concat(list(batches)).sort_values(["landed_at", "file_name"])
        for name, landed_at in zip(landings["file_name"], landings["landed_at"]):
            while (due := _month_and_due(first, settled, RUN_HOURS[key[0]], grace))[1] < landed_at:
                if due[0] not in early:
                    reports.append((key[0], *due))
                early.discard(due[0])
                settled += 1
            month = name.removeprefix(f"{key[0]}_tripdata_").removesuffix(".csv.gz")
            if len(month) == 7 and month >= due[0]:
                early.add(month)
        state.update((settled, sorted(early)))
        yield pd.DataFrame(reports, columns=["service", "month", "due_at"]).astype({"due_at": "datetime64[ns]"})

    return watch


def report_overdue_files(spark: SparkSession, arrivals: str, work: str, first: str = "2019-01", grace: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """Follow the log of landed files at ``arrivals``; returns all reports so far.

    Each service owes a file for every month from ``first`` on.  It is overdue ``grace`` after the
    service's scheduled run on the first of the next month.  A later landing does not take a report back.
    """
    landed = spark.readStream.schema(LANDED_FILES_SCHEMA).option("maxFileAge", "36500d").parquet(arrivals)
    told = landed.select("file_name", "landed_at", F.explode(F.array(*map(F.lit, SERVICES))).alias("service"))
    reports = told.groupBy("service").applyInPandasWithState(_watcher(first, grace), OVERDUE, "settled int, early array<string>", "append", "NoTimeout")
    writer = reports.writeStream.format("parquet").option("checkpointLocation", f"{work}/progress").trigger(availableNow=True)
    writer.start(f"{work}/reports").awaitTermination()
    if not path_exists(spark, f"{work}/reports"):
        return spark.createDataFrame([], OVERDUE)
    return spark.read.schema(OVERDUE).parquet(f"{work}/reports")
