"""Row keys, merges and backfills against DuckDB statements and load-order properties."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cabwise.functions.keys import row_key, with_row_key
from cabwise.operators.merge import earliest_file_rows, merge_insert_only, read_target
from cabwise.plans import loads
from cabwise.schemas import GREEN, YELLOW
from cabwise.session import new_work_dir
from cabwise.sources.tables import read_trips
from tests.oracle import OracleDB, as_multiset, assert_same_rows

SQL_CASES = [
    (loads.trip_row_key_job, loads.TRIP_ROW_KEY_SQL),
    (loads.trip_backfill_job, loads.TRIP_BACKFILL_SQL),
    (loads.green_backfill_job, loads.GREEN_BACKFILL_SQL),
    (loads.yellow_month_load_job, loads.YELLOW_MONTH_LOAD_SQL),
    (loads.green_month_load_job, loads.GREEN_MONTH_LOAD_SQL),
    (loads.load_audit_job, loads.LOAD_AUDIT_SQL),
    (loads.load_reconciliation_job, loads.LOAD_RECONCILIATION_SQL),
    (loads.ignored_correction_report_job, loads.IGNORED_CORRECTION_REPORT_SQL),
    (loads.duplicate_key_report_job, loads.DUPLICATE_KEY_REPORT_SQL),
    (loads.key_collision_report_job, loads.KEY_COLLISION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_load_matches_sql(spark, sf001, oracle_sf001, job, sql):
    assert_same_rows(job(spark, sf001), oracle_sf001, sql)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_load_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    from tests.conftest import TABLES

    assert_same_rows(job(spark, odd_dir), OracleDB(odd_dir, TABLES), sql)


KEY_VECTORS = [
    ("2", "112", "196", 18.0, 5.88, "c2d3832783fa6de3e0b4c1b9a46c4849"),
    (None, "1", "23", 5.5, 0.0, "f846ede7b26f0faac3904b8f68e44d7c"),
    (None, "12", "3", 5.5, 0.0, "f846ede7b26f0faac3904b8f68e44d7c"),
]


def test_row_key_vectors(spark):
    pu, do = dt.datetime(2019, 10, 1, 0, 26, 2), dt.datetime(2019, 10, 1, 0, 39, 58)
    df = spark.createDataFrame(
        [(v, pu, do, p, d, f, dist) for v, p, d, f, dist, _ in KEY_VECTORS],
        "VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "PULocationID string, DOLocationID string, fare_amount double, trip_distance double",
    )
    got = [r[0] for r in df.select(row_key(df, YELLOW)).collect()]
    assert got == [v[-1] for v in KEY_VECTORS]


def test_double_text_is_plain_and_shortest(spark):
    from cabwise.functions.text import double_text

    values = [18.0, 5.88, -0.5, 0.0, 1e7, 1e-4, 123456.78, 0.30000000000000004, 1.5e-7, 2.5e12, -3e10]
    expected = ["18", "5.88", "-0.5", "0", "10000000", "0.0001", "123456.78", "0.30000000000000004",
                "0.00000015", "2500000000000", "-30000000000"]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(double_text(F.col("x"))).collect()] == expected


def test_row_keys_run_as_compiled_code(spark, capsys):
    trips = spark.range(9).select(*[F.col("id").cast(f.dataType if f.name in ("fare_amount", "trip_distance") else "string").cast(f.dataType).alias(f.name) for f in YELLOW.trips_schema])
    trips.select(row_key(trips, YELLOW)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM interprets longer methods


def test_timestamps_keep_wall_clock_in_dst_gap(spark):
    # 02:30 on 2019-03-10 does not exist in New York; wall-clock values must not move.
    ts = dt.datetime(2019, 3, 10, 2, 30, 0)
    df = spark.createDataFrame([("2", ts, ts, "1", "2", 1.0, 1.0)],
        "VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "PULocationID string, DOLocationID string, fare_amount double, trip_distance double")
    import hashlib
    expected = hashlib.md5(b"22019-03-10 02:30:002019-03-10 02:30:001211").hexdigest()
    assert df.select(row_key(df, YELLOW)).first()[0] == expected


def test_rerun_of_a_month_adds_nothing(spark, sf001):
    trips = read_trips(spark, sf001, YELLOW)
    target = new_work_dir(spark, "test-rerun")
    first = loads.month_load(trips, YELLOW, "2019-10", target)
    assert first.count() > 0
    again = loads.month_load(trips, YELLOW, "2019-10", target)
    assert again.count() == 0
    assert read_target(spark, target, YELLOW).count() == first.count()


def test_merge_keeps_all_copies_within_a_batch(spark):
    # Two identical new rows in one batch are both inserted; a later batch's copy is not.
    schema = GREEN.keyed_schema
    row = ("k1", "f1.csv") + (None,) * (len(GREEN.column_names))
    batch = spark.createDataFrame([row, row], schema)
    target = new_work_dir(spark, "test-copies")
    assert merge_insert_only(batch, target, GREEN).count() == 2
    later = spark.createDataFrame([("k1", "f2.csv") + (None,) * len(GREEN.column_names)], schema)
    assert merge_insert_only(later, target, GREEN).count() == 0


def test_one_pass_backfill_equals_sequential(spark, sf001):
    trips = read_trips(spark, sf001, YELLOW)
    one_pass = loads.backfill_rows(trips, YELLOW, "2019-01", "2020-12")
    work = new_work_dir(spark, "test-seq")
    seq = loads.backfill_sequential(trips, YELLOW, "2019-01", "2020-12", f"{work}/t", f"{work}/p")
    assert as_multiset(one_pass.collect()) == as_multiset(seq.collect())


def test_sequential_backfill_resumes_after_stop(spark, sf001):
    trips = read_trips(spark, sf001, YELLOW)
    work = new_work_dir(spark, "test-resume")
    partial = loads.backfill_sequential(trips, YELLOW, "2019-01", "2019-06", f"{work}/t", f"{work}/p", stop_after=3)
    assert loads.read_progress(spark, f"{work}/p") == {YELLOW.file_name(2019, m) for m in (1, 2, 3)}
    assert as_multiset(partial.collect()) == as_multiset(loads.backfill_rows(trips, YELLOW, "2019-01", "2019-03").collect())
    final = loads.backfill_sequential(trips, YELLOW, "2019-01", "2019-06", f"{work}/t", f"{work}/p")
    assert as_multiset(final.collect()) == as_multiset(loads.backfill_rows(trips, YELLOW, "2019-01", "2019-06").collect())


def test_approx_distinct_keys_within_five_percent(spark, sf01):
    est = loads.approx_distinct_keys_monthly_job(spark, sf01)
    trips = read_trips(spark, sf01, YELLOW)
    exact = trips.select("source_file", row_key(trips, YELLOW).alias("k")).groupBy("source_file").agg(
        F.count_distinct("k").alias("exact"), F.count(F.lit(1)).alias("n"))
    for r in est.join(exact, "source_file").collect():
        assert r.rows == r.n
        assert abs(r.distinct_keys_est - r.exact) <= 0.05 * r.exact


def test_keys_colliding_across_months_are_still_found(spark):
    # Made-up rows for the test: a NULL pickup shifts the drop-off into the pickup's place,
    # so these two rows share one key although their pickup months differ.
    cols = GREEN.column_names
    a = dict.fromkeys(cols)
    a.update(VendorID="2", lpep_pickup_datetime=None, lpep_dropoff_datetime=dt.datetime(2019, 10, 1, 0, 39, 58),
             PULocationID="112", DOLocationID="196", fare_amount=18.0, trip_distance=5.88)
    b = dict(a, lpep_pickup_datetime=dt.datetime(2019, 10, 1, 0, 39, 58), lpep_dropoff_datetime=None)
    c = dict(a, VendorID="2 ", lpep_pickup_datetime=dt.datetime(2019, 12, 1), lpep_dropoff_datetime=dt.datetime(2019, 12, 1))
    d = dict(c, VendorID="2", PULocationID=" 112")
    df = spark.createDataFrame([("f1.csv.gz",) + tuple(r[k] for k in cols) for r in (a, c)], GREEN.trips_schema)
    later = spark.createDataFrame([("f2.csv.gz",) + tuple(r[k] for k in cols) for r in (b, d)], GREEN.trips_schema)
    from cabwise.functions.keys import with_row_key

    keyed_a, keyed_b = with_row_key(df, GREEN), with_row_key(later, GREEN)
    assert {r[0] for r in keyed_a.collect()} & {r[0] for r in keyed_b.collect()}
    target = new_work_dir(spark, "test-cross-month")
    assert merge_insert_only(keyed_a, target, GREEN).count() == 2
    appended = merge_insert_only(keyed_b, target, GREEN).collect()
    shared = {r[0] for r in keyed_a.collect()} & {r[0] for r in keyed_b.collect()}
    assert {r[0] for r in appended} == {r[0] for r in keyed_b.collect()} - shared


def test_merge_reads_only_the_batch_months(spark, sf001):
    from cabwise.operators import merge as m

    trips = read_trips(spark, sf001, YELLOW)
    target = new_work_dir(spark, "test-pruning")
    loads.backfill(trips, YELLOW, "2019-01", "2019-06", target)
    months = [r[0] for r in spark.read.parquet(target).select("key_month").distinct().collect()]
    assert len(months) > 3
    keys = m._stored_keys(spark, target, YELLOW, m.committed_loads(spark, target), ["2019-03", m.WILD])
    length = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # show the filters in full
    plan = keys._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", length)
    assert "PartitionFilters" in plan and "key_month" in plan
    assert "2019-03" in plan.split("PartitionFilters")[1].split("]")[0]


def test_double_text_matches_shortest_plain_form_on_random_values(spark):
    import random
    from decimal import Decimal

    from cabwise.functions.text import double_text

    rng = random.Random(11)
    values = [round(rng.uniform(-1000, 100000), 2) for _ in range(3000)]
    values += [rng.uniform(1, 10) * 10 ** rng.randint(-9, 14) * rng.choice((1, -1)) for _ in range(3000)]

    def plain(x: float) -> str:
        text = format(Decimal(repr(x)), "f")
        if "." in text:
            text = text.rstrip("0").rstrip(".")
        return text

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text(F.col("x"))).collect()]
    mismatches = [(v, g, plain(v)) for v, g in zip(values, got) if g != plain(v)]
    assert not mismatches[:5]


def test_key_hidden_in_odd_vendor_text_is_still_found(spark):
    # Made-up rows for the test: the first row's vendor text holds both timestamps of the
    # second row, so the two rows share one key although only the second has times.
    from cabwise.functions.keys import with_row_key

    cols = YELLOW.column_names
    pu, do = dt.datetime(2019, 10, 1, 0, 0, 0), dt.datetime(2019, 10, 1, 0, 10, 0)
    odd = dict.fromkeys(cols)
    odd.update(VendorID="22019-10-01 00:00:002019-10-01 00:10:00", PULocationID="1", DOLocationID="2",
               fare_amount=5.0, trip_distance=1.0)
    plain = dict(odd, VendorID="2", tpep_pickup_datetime=pu, tpep_dropoff_datetime=do)
    first = with_row_key(spark.createDataFrame([("a.csv.gz",) + tuple(odd[c] for c in cols)], YELLOW.trips_schema), YELLOW)
    second = with_row_key(spark.createDataFrame([("b.csv.gz",) + tuple(plain[c] for c in cols)], YELLOW.trips_schema), YELLOW)
    assert first.first().unique_row_id == second.first().unique_row_id
    target = new_work_dir(spark, "test-wild")
    assert merge_insert_only(first, target, YELLOW).count() == 1
    assert merge_insert_only(second, target, YELLOW).count() == 0
    # And the other way round: a strict row first, then the odd one.
    target2 = new_work_dir(spark, "test-wild2")
    assert merge_insert_only(second, target2, YELLOW).count() == 1
    assert merge_insert_only(first, target2, YELLOW).count() == 0


def test_longer_range_after_a_finished_one_loads_every_month(spark, sf001):
    trips, work = read_trips(spark, sf001, YELLOW), new_work_dir(spark, "test-longer-range")
    loads.backfill_sequential(trips, YELLOW, "2019-01", "2019-02", f"{work}/t", f"{work}/p")
    longer = loads.backfill_sequential(trips, YELLOW, "2019-01", "2019-04", f"{work}/t", f"{work}/p")
    whole = loads.backfill_sequential(trips, YELLOW, "2019-01", "2019-04", f"{work}/t2", f"{work}/p2")
    assert longer.count() == whole.count() > 0
    assert longer.select("filename").distinct().count() == 4


def test_rows_of_a_stopped_merge_are_loaded_again(spark):
    schema = GREEN.keyed_schema
    rows = [(key, "f1.csv") + (None,) * len(GREEN.column_names) for key in ("k1", "k1", "k2")]
    target = new_work_dir(spark, "test-stopped-merge")
    # What a merge leaves behind that was stopped while committing: one row of three, and no mark.
    part = spark.createDataFrame(rows[:1], schema).withColumns({"key_month": F.lit("~loose"), "load_id": F.lit("stopped")})
    part.write.partitionBy("key_month", "load_id").parquet(target)
    assert read_target(spark, target, GREEN).count() == 0
    assert merge_insert_only(spark.createDataFrame(rows, schema), target, GREEN).count() == 3
    assert sorted(r[0] for r in read_target(spark, target, GREEN).collect()) == ["k1", "k1", "k2"]


def _made_up_trips(spark, rows):
    """Yellow trips from (source_file, vendor, tip); all else is null."""
    blank = dict.fromkeys(YELLOW.column_names)
    return spark.createDataFrame([(f,) + tuple((blank | {"VendorID": v, "tip_amount": t}).values()) for f, v, t in rows], YELLOW.trips_schema)


def test_a_month_that_is_not_delivered_yet_loads_later(spark):
    jan, feb = YELLOW.file_name(2019, 1), YELLOW.file_name(2019, 2)
    work = new_work_dir(spark, "test-late-month")
    loads.backfill_sequential(_made_up_trips(spark, [(jan, "1", 1.0)]), YELLOW, "2019-01", "2019-02", f"{work}/t", f"{work}/p")
    both = _made_up_trips(spark, [(jan, "1", 1.0), (feb, "1", 2.0), (feb, "2", 3.0)])
    table = loads.backfill_sequential(both, YELLOW, "2019-01", "2019-02", f"{work}/t", f"{work}/p")
    assert sorted((r.VendorID, r.tip_amount) for r in table.collect()) == [("1", 1.0), ("2", 3.0)]


def test_kept_dropped_and_corrected_rows(spark):
    jan, feb, far = YELLOW.file_name(2019, 1), YELLOW.file_name(2019, 2), YELLOW.file_name(2021, 1)
    trips = _made_up_trips(spark, [
        (jan, "1", 1.0), (jan, "1", 1.0), (jan, "2", 5.0),
        (feb, "1", 1.0), (feb, "1", 2.0), (feb, "3", 3.0), (far, "3", 3.0), (far, "4", 4.0)])
    audit = {r.source_file: (r.delivered, r.kept, r.dropped) for r in loads.load_reconciliation(trips).collect()}
    assert audit == {jan: (3, 3, 0), feb: (3, 1, 2), far: (2, 0, 2)}
    ignored = {r.source_file: (r.dropped_copies, r.dropped_changed) for r in loads.ignored_correction_report(trips).collect()}
    assert ignored == {feb: (1, 1), far: (1, 0)}
    target = new_work_dir(spark, "test-corrected")
    for _ in range(2):
        table = loads.backfill_corrected(trips, YELLOW, target)
        assert sorted((r.filename, r.VendorID, r.tip_amount) for r in table.collect()) == sorted(
            (f[:-3], v, t) for f, v, t in [(jan, "2", 5.0), (feb, "1", 1.0), (feb, "1", 2.0), (far, "3", 3.0), (far, "4", 4.0)])


@pytest.mark.parametrize("wild", [False, True])
def test_a_backfill_shuffles_its_rows_once(spark, wild):
    """Equal keys meet even where a vendor's text holds the pickup, so that their months differ."""
    january, february = dt.datetime(2019, 1, 31, 23, 50), dt.datetime(2019, 2, 1, 0, 10)
    rows = [("yellow_tripdata_2019-01.csv.gz", "1", january, february), ("yellow_tripdata_2019-02.csv.gz", "1", january, february),
            ("yellow_tripdata_2019-02.csv.gz", "2", february, february), ("yellow_tripdata_2019-02.csv.gz", "2", february, february)]
    if wild:
        rows.append(("yellow_tripdata_2019-03.csv.gz", "12019-01-31 23:50:00", february, None))
    made = [row + (None,) * (len(YELLOW.trips_schema) - 4) for row in rows]
    keyed = with_row_key(spark.createDataFrame(made, YELLOW.trips_schema), YELLOW)
    kept = earliest_file_rows(keyed, spec=YELLOW)
    assert sorted((r.filename[16:23], r.VendorID) for r in kept.collect()) == [("2019-01", "1"), ("2019-02", "2"), ("2019-02", "2")]
    plan = kept._jdf.queryExecution().sparkPlan().toString() + kept._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
