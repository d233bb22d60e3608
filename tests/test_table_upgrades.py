"""Bulk tables under monthly loads, and typed tables from JSON records, with expected values written out."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections import defaultdict

import pytest

from cabwise.plans import bulk_upgrade as bu
from cabwise.schemas import YELLOW
from cabwise.session import new_work_dir
from cabwise.sinks import tables
from tests.conftest import TABLES
from tests.oracle import OracleDB, assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bulk_upgrade_equals_statement(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    assert_same_rows(bu.bulk_table_monthly_upgrade_job(spark, folder), OracleDB(folder, TABLES), bu.BULK_TABLE_MONTHLY_UPGRADE_SQL)


def test_bulk_upgrade_keeps_old_rows_and_repeats_without_change(spark, monkeypatch):
    def trip(month, minute, tip):
        row = dict.fromkeys(YELLOW.trips_schema.fieldNames()) | {"source_file": YELLOW.file_name(2020, month), "tip_amount": tip}
        return tuple((row | {YELLOW.pickup: dt.datetime(2020, 1, 1, 0, minute)}).values())

    # Made-up trips: month 1 repeats one within the bulk load; month 3 delivers old ones again, and a new one twice.
    rows = [trip(1, 1, 1.0), trip(1, 1, 1.0), trip(2, 1, 2.0), trip(2, 2, None), trip(3, 2, 5.0), trip(3, 3, 6.0), trip(3, 3, 6.0), trip(4, 3, 7.0)]
    trips = spark.createDataFrame(rows, YELLOW.trips_schema)
    name, location = f"test_bulk_{uuid.uuid4().hex[:8]}", new_work_dir(spark, "test-bulk")
    tables.table_create(trips.where("source_file < 'yellow_tripdata_2020-03'"), name, f"{location}/bulk")
    switch = tables.table_switch
    monkeypatch.setattr(tables, "table_switch", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # stopped after the columns were added, before the switch
        bu.upgrade_bulk_table(trips, name, YELLOW, "2020-02", location)
    assert spark.table(name).count() == 4
    monkeypatch.setattr(tables, "table_switch", switch)
    for _ in range(2):
        got = bu.upgrade_bulk_table(trips, name, YELLOW, "2020-02", location)
        assert sorted((r.filename[-6:-4], r.tip_amount or 0) for r in got.collect()) == [("01", 1.0), ("01", 1.0), ("02", 0), ("02", 2.0), ("03", 6.0), ("03", 6.0)]
        assert got.columns == [*YELLOW.trips_schema.fieldNames(), "unique_row_id", "filename"]


def _types(bodies):
    """Plain inference over parsed pages, for comparison."""
    seen, filled = defaultdict(set), defaultdict(int)
    for body in bodies:
        try:
            page = json.loads(body)
        except ValueError:
            continue
        products = page.get("products") if isinstance(page, dict) else None
        for product in products if isinstance(products, list) else []:
            for key, value in product.items() if isinstance(product, dict) else ():
                seen[key] |= set() if value is None else {bool: {"boolean"}, int: {"bigint"}, float: {"double"}, str: {"string"}, list: {"array"}, dict: {"object"}}[type(value)]
                filled[key] += value is not None
    merged = {k: v.pop() if len(v) == 1 else "double" if v == {"bigint", "double"} else "string" for k, v in seen.items()}
    return {(k, merged[k], filled[k]) for k in merged}
