"""Odd keys, names and numbers, and jobs that are repeated after a crash."""

import datetime as dt
import json
import tempfile

from chargestream.functions import strict_int
from chargestream.operators import rows
from chargestream.plans import jobs, sqlrows, streams
from chargestream.plans.versions import VersionedTable
from chargestream.streaming.charge_stream import ChargeTable

RECORD = "topic string, partition int, offset long, kafka_ts timestamp, key string, value string"


def charges(spark, offset, *items):
    """Made-up charge records."""
    now = dt.datetime(2026, 3, 5)
    out = []
    for i, (sid, usid, amount) in enumerate(items):
        value = {"tbl": "Logtbl", "oper": "opcharge", "gid": "1", "sid": sid, "usid": usid, "optime": "2026-03-04 10:00:00", "charge": amount}
        out.append(("t", 0, offset + i, now, usid, json.dumps(value)))
    return spark.createDataFrame(out, RECORD)


def test_a_replayed_snapshot_batch_keeps_the_table(spark):
    table = ChargeTable(spark, tempfile.mkdtemp())
    table.ensure(None)
    batches = [charges(spark, 0, ("s", "u", "6")), charges(spark, 10, ("s", "u", "30"), ("s", "v", "1"))]
    for i, batch in enumerate(batches):
        table.process_batch(batch, i, compact_every=2)
    want = sorted((r.ROW1, r.sumcharge) for r in table.current().collect())
    assert [n for _, n in want] in ([36, 1], [1, 36])
    again = ChargeTable(spark, table.root)
    again.process_batch(batches[1], 1, compact_every=2)
    assert sorted((r.ROW1, r.sumcharge) for r in again.current().collect()) == want
    # A run that died while it wrote the next snapshot leaves data without a marker.
    batches[0].limit(0).selectExpr("value AS ROW1").write.parquet(again.snapshots.data_path(3))
    for i in (2, 3):
        again.process_batch(charges(spark, 10 * i, ("s", "v", "1")), i, compact_every=2)
    assert sum(r.sumcharge for r in ChargeTable(spark, table.root).current().collect()) == 39


def test_ids_that_spell_the_same_key_are_one_row(spark):
    lines = charges(spark, 0, ("a_b", "c", "6"), ("a", "b_c", "30"))
    stored = spark.createDataFrame([], "ROW1 string, sumcharge string, maxchargetime string, charge string, optime string, deviceId string")
    got = jobs.run_charge_batch(spark, lines, stored, tempfile.mkdtemp()).collect()
    assert [int(r.sumcharge) for r in got] == [36]


def test_committed_versions_stay(spark):
    table = VersionedTable(spark, tempfile.mkdtemp())
    table.publish(spark.range(3), 5)
    table.publish(table.read(5).limit(0), 5)
    assert table.read().count() == 3


def test_names_with_dots_and_cases(spark):
    df = spark.sql("SELECT 1 AS `L.ROW1`, 2 AS a, 3 AS A, 4 AS a")
    assert json.loads(rows.json_rows(df).first()[0]) == {"L.ROW1": "1", "a": "2", "A": "3"}
    assert rows.map_rows(df).first()[0] == {"L.ROW1": "1", "a": "2", "A": "3"}


def test_a_final_line_break_is_no_integer(spark):
    df = spark.createDataFrame([("5\n",), ("5",), ("-7",)], "t string")
    assert [r[0] for r in df.select(strict_int("t")).collect()] == [None, 5, -7]


def test_create_statement(spark, data_dir):
    create = lambda: sqlrows.run_statement(spark, f"{data_dir}/sf0.001", "create", "CREATE TABLE made_here (a INT) USING parquet", "made_here")
    assert [create().first().created, create().first().created] == [True, False]
    spark.sql("DROP TABLE made_here")


def test_unnamed_route_is_the_empty_text(spark, data_dir):
    routes = {r[0] for r in streams.event_route_split_job(spark, f"{data_dir}/sf0.001").select("route").distinct().collect()}
    assert "" in routes and None not in routes


def test_deletes_publish_and_count(spark, data_dir):
    before = spark.read.parquet(f"{data_dir}/sf0.001/charge_store.parquet").count()
    assert 0 < jobs.delete_before_job(spark, f"{data_dir}/sf0.001").count() < before
