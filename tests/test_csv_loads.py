"""Raw CSV jobs against a line-by-line parse written for the test."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from cabwise.plans import csv_loads as cl
from cabwise.schemas import GREEN, SERVICES, YELLOW
from cabwise.session import new_work_dir
from cabwise.sources.tables import CSV_LINES_SCHEMA, read_csv_lines

EMPTY = object()


def tokens(line: str):
    """Fields of one CSV line: None for an empty unquoted field, text otherwise; None if malformed."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            out.append("".join(buf))
            if i < n and line[i] != ",":
                return None
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            out.append(line[i:k] or None)
            i = k
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append(None)
            return out


def fits(v, kind):
    if v is None or kind == "string":
        return True
    if kind == "int":
        return bool(re.fullmatch(r"[+-]?[0-9]+", v)) and -(2**31) <= int(v) < 2**31
    if kind == "double":
        return bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v))
    if kind == "timestamp_ntz":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
            return False
        try:
            dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False
    raise AssertionError(kind)


def verdicts(df: pd.DataFrame):
    """(file, line_no) -> (reason, bad_column) for every data line."""
    out = {}
    for r in df.itertuples():
        if r.line_no == 1:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        spec = SERVICES[r.file_name.split("_")[0]]
        toks = tokens(text)
        if toks is None or len(toks) != len(spec.columns):
            out[(r.file_name, r.line_no)] = ("field_count", None)
            continue
        bad = next((name for (name, kind), v in zip(spec.columns, toks) if not fits(v, kind)), None)
        out[(r.file_name, r.line_no)] = ("bad_value", bad) if bad else (None, None)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def lines_pd(folder):
    return pd.read_parquet(os.path.join(folder, "trip_csv_lines.parquet"))


def test_quarantine_matches_line_parse(spark, folder, lines_pd):
    expected = {k: v for k, v in verdicts(lines_pd).items() if v[0]}
    got = {(r.file_name, r.line_no): (r.reason, r.bad_column) for r in cl.bad_lines(read_csv_lines(spark, folder)).collect()}
    assert got == expected


def test_validation_matches_line_parse(spark, folder, lines_pd):
    v = verdicts(lines_pd)
    got = {r.file_name: r for r in cl.file_validation(read_csv_lines(spark, folder)).collect()}
    assert set(got) == set(lines_pd.file_name)
    for f, r in got.items():
        mine = {k: x for k, x in v.items() if k[0] == f}
        bad = sorted(k[1] for k, x in mine.items() if x[0])
        header = lines_pd[(lines_pd.file_name == f) & (lines_pd.line_no == 1)].line
        ok = None if header.empty else header.iloc[0].removesuffix("\r") == SERVICES[f.split("_")[0]].header
        assert (r.header_ok, r.data_lines, r.bad_lines) == (ok, len(mine), len(bad))
        assert r.first_bad_line_no == (bad[0] if bad else None)
        assert r.status == ("failed" if bad or ok is False else "ok")


def test_typed_load_binds_good_files_and_empties_bad_ones(spark, folder, lines_pd):
    lines = read_csv_lines(spark, folder)
    v = verdicts(lines_pd)
    for f in sorted(set(lines_pd.file_name)):
        spec = SERVICES[f.split("_")[0]]
        got = cl.typed_file(lines, f).collect()
        failed = any(x[0] for k, x in v.items() if k[0] == f)
        assert len(got) == (0 if failed else sum(1 for k in v if k[0] == f))


def test_hand_made_lines(spark):
    # Made-up lines for the test: quoting, empty fields, a 1.0 count and a short line.
    good = "1,2021-01-01 00:00:00,2021-01-01 00:10:00,1,1.5,1,\"\",1,2,1,5.0,0.0,0.5,0.0,0.0,0.3,6.3,2.5"
    rows = [
        ("yellow_tripdata_2021-09.csv.gz", 1, YELLOW.header + "\r"),
        ("yellow_tripdata_2021-09.csv.gz", 2, good + "\r"),
        ("yellow_tripdata_2021-09.csv.gz", 3, ""),
        ("yellow_tripdata_2021-09.csv.gz", 4, good.replace(",1,1.5,", ",1.0,1.5,")),
        ("yellow_tripdata_2021-09.csv.gz", 5, "2,2021-01-01 00:00:00"),
        ("yellow_tripdata_2021-09.csv.gz", 6, '"p ""q"", r"' + good[1:]),
    ]
    lines = spark.createDataFrame(rows, CSV_LINES_SCHEMA)
    bad = {r.line_no: (r.reason, r.bad_column) for r in cl.bad_lines(lines).collect()}
    assert bad == {4: ("bad_value", "passenger_count"), 5: ("field_count", None)}
    ok = {r.line_no: r for r in cl.typed_file(lines.where("line_no not in (4, 5)"), "yellow_tripdata_2021-09.csv.gz").collect()}
    assert ok[2].store_and_fwd_flag == "" and ok[2].VendorID == "1" and ok[2].passenger_count == 1
    assert ok[6].VendorID == 'p "q", r'
    assert set(ok) == {2, 6}


def test_quoted_empty_number_is_a_bad_value(spark):
    # Made-up lines for the test: line 3 has a quoted empty passenger count.
    good = "1,2021-01-01 00:00:00,2021-01-01 00:10:00,,1.5,1,\"\",1,2,1,5.0,0.0,0.5,0.0,0.0,0.3,6.3,2.5"
    name = "yellow_tripdata_2021-09.csv.gz"
    rows = [(name, 1, YELLOW.header), (name, 2, good), (name, 3, good.replace(":00,,1.5", ':00,"",1.5'))]
    lines = spark.createDataFrame(rows, CSV_LINES_SCHEMA)
    assert [(r.line_no, r.reason, r.bad_column) for r in cl.bad_lines(lines).collect()] == [(3, "bad_value", "passenger_count")]
    assert [(r.bad_lines, r.first_bad_line_no, r.status) for r in cl.file_validation(lines).collect()] == [(1, 3, "failed")]
    assert cl.csv_month_typed_load(lines, "yellow", 2021, 9).isEmpty()
    with pytest.raises(ValueError, match="line 3: bad_value passenger_count"):
        cl.csv_file_head(lines, name, 5)
    assert cl.csv_month_merge_load(lines, YELLOW, "2021-09", new_work_dir(spark, "test-quoted") + "/t").isEmpty()
    assert [r.passenger_count for r in cl.csv_file_head(lines, name, 1).collect()] == [None]


def test_file_head_reads_first_rows_and_fails_on_bad(spark, sf001):
    lines = read_csv_lines(spark, sf001)
    head = cl.csv_file_head(lines, "yellow_tripdata_2021-01.csv.gz", 5)
    assert [r.line_no for r in head.orderBy("line_no").collect()] == sorted(
        r.line_no for r in lines.where("file_name = 'yellow_tripdata_2021-01.csv.gz' and line_no > 1 and line <> ''")
        .orderBy("line_no").limit(5).collect())
    with pytest.raises(ValueError):
        cl.csv_file_head(lines, "yellow_tripdata_2021-02.csv.gz", 10**6)


def test_inferred_ingest_types_and_index(spark, sf01):
    out = cl.csv_inferred_ingest_job(spark, sf01)
    types = dict(out.dtypes)
    assert types["index"] == "bigint" and types["passenger_count"] == "double" and types["VendorID"] == "int"
    assert types["tpep_pickup_datetime"] == "timestamp_ntz" and types["store_and_fwd_flag"] == "string"
    idx = sorted(r["index"] for r in out.select("index").collect())
    assert idx == list(range(len(idx)))


def test_merge_load_skips_failed_files_and_reruns_add_nothing(spark, sf01):
    lines = read_csv_lines(spark, sf01)
    target = new_work_dir(spark, "test-csv-merge") + "/t"
    first = cl.csv_month_merge_load(lines, YELLOW, "2021-03", target)
    assert first.count() > 0
    again = cl.csv_month_merge_load(lines, YELLOW, "2021-03", target)
    assert again.count() == 0
    failed = cl.csv_month_merge_load(lines, YELLOW, "2021-02", new_work_dir(spark, "test-csv-merge2") + "/t")
    assert failed.count() == 0
    green = cl.csv_month_merge_load(lines, GREEN, "2021-01", new_work_dir(spark, "test-csv-merge3") + "/t")
    assert green.columns == GREEN.keyed_columns
