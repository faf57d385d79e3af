"""Feed jobs: late versions, redeliveries and replayed micro-batches.

The feed rows are made up for the tests.
"""

import datetime as dt
import tempfile

from cohortkit.streaming import feed
from cohortkit.streaming.tables import SeenKeys, VersionedTable

SCHEMA = "person_id long, recorded_at timestamp, received_at timestamp, saver_score int"


def t(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


# Batches in arrival order: person 1 is corrected, then an older version of
# person 1 arrives late, person 2 is redelivered, person 3 appears late.
BATCHES = [
    [(1, t(1), t(1, 1), 3), (2, t(1), t(1, 2), None), (2, t(1), t(1, 2), None)],
    [(1, t(2), t(2, 1), 5), (2, t(1), t(2, 3), None)],
    [(1, t(1, 12), t(6), 9), (3, t(1), t(5), 1)],
]


def run_batches(spark, batches, fn, root, replay=None):
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, SCHEMA)
        fn(df, i)
        if replay == i:
            fn(df, i)


def test_latest_upsert_keeps_newest_and_counts_versions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, f"{root}/current")
    seen = SeenKeys(spark, f"{root}/pairs", ["person_id", "recorded_at"])

    def fn(batch, batch_id):
        pairs = seen.new_in(batch.select("person_id", "recorded_at").distinct(), batch_id)
        seen.record(pairs, batch_id)
        pairs = spark.read.parquet(f"{seen.root}/batch_id={batch_id}")
        table.commit(batch_id, feed.merge_latest(table.read(before=batch_id), batch, pairs))

    run_batches(spark, BATCHES, fn, root, replay=1)
    got = {r["person_id"]: (r["recorded_at"], r["saver_score"], r["versions"])
           for r in table.read().collect()}
    assert got == {1: (t(2), 5, 3), 2: (t(1), None, 1), 3: (t(1), 1, 1)}


def test_arrival_counts_count_first_deliveries_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, f"{root}/days")
    seen = SeenKeys(spark, f"{root}/pairs", ["person_id", "recorded_at"])
    from pyspark.sql import functions as F

    def fn(batch, batch_id):
        first = batch.groupBy("person_id", "recorded_at").agg(
            F.min("received_at").alias("received_at"))
        first = seen.new_in(first, batch_id)
        seen.record(first, batch_id)
        table.commit(batch_id, feed.merge_day_counts(table.read(before=batch_id), first))

    run_batches(spark, BATCHES, fn, root, replay=2)
    got = {r["day"]: (r["records"], r["late"], r["max_delay_s"]) for r in table.read().collect()}
    # Day 1: person 1 at 00:00 and 12:00 (4.5 days late), person 2, person 3
    # (four days late).
    assert got[dt.date(2026, 3, 1)] == (4, 2, 4 * 86400 + 12 * 3600)
    assert got[dt.date(2026, 3, 2)] == (1, 0, 3600)
