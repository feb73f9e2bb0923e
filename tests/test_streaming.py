"""Streaming jobs over several micro-batches: stream equals batch, replay and restart change nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chargestream.plans import jobs
from chargestream.plans.streams import run_to_end
from chargestream.sources import read_event_lines, read_table, read_topic_stream
from chargestream.streaming import aggregates as agg
from chargestream.streaming.charge_stream import ChargeTable, start_charge_stream
from tests import brute
from tests.conftest import rows_of

K = 3


@pytest.fixture(scope="module")
def split_topic(spark, data_dir):
    """The sf0.01 topic dump split into K files by offset % K, so batches share keys and days."""
    d = os.path.join(data_dir, "sf0.01")
    root = tempfile.mkdtemp(prefix="topic-split-")
    lines = read_event_lines(spark, d)
    for i in range(K):
        lines.where(F.col("offset") % K == i).coalesce(1).write.parquet(f"{root}/part{i}")
    return d, root


def _files(root):
    return f"{root}/part*/*.parquet"


def _run_charge_stream(spark, d, root, out, dedup=None):
    q = start_charge_stream(
        spark, _files(root), f"{out}/table", f"{out}/ckpt",
        initial=read_table(spark, d, "charge_store"), available_now=True, max_files_per_trigger=1, compact_every=2,
        dedup=dedup,
    )
    run_to_end(q)
    return ChargeTable(spark, f"{out}/table")


@pytest.mark.parametrize("dedup", ["state", "batch"])
def test_charge_stream_equals_batch_job(spark, split_topic, dedup):
    # Copies share an offset, so each lands in the same split file: per-batch dedup is exact here too.
    d, root = split_topic
    out = tempfile.mkdtemp(prefix="charge-stream-")
    table = _run_charge_stream(spark, d, root, out, dedup)
    assert table.log.read().select("batch_id").distinct().count() == K
    streamed = {r["ROW1"]: (r["sumcharge"], r["maxchargetime"]) for r in rows_of(table.current())}
    batch = jobs.run_charge_batch(spark, read_event_lines(spark, d), read_table(spark, d, "charge_store"), tempfile.mkdtemp())
    batched = {r["ROW1"]: (r["sumcharge"], r["maxchargetime"]) for r in rows_of(batch)}
    assert streamed == batched
    # Keys touched by more than one batch exist, so the cross-batch merge is exercised.
    per_key = table.log.read().groupBy("ROW1").count().where("count > 1").count()
    assert per_key > 0
    # Every refused record is quarantined exactly once, with the first reason that applies.
    dead = rows_of(table.dead_letter.read())
    want = brute.dead_letter(rows_of(read_event_lines(spark, d)))
    assert len(dead) == len(want)
    assert {(int(r["partition"]), int(r["offset"])): r["reason"] for r in dead} == want


def test_replayed_batch_and_restart_change_nothing(spark, split_topic):
    d, root = split_topic
    out = tempfile.mkdtemp(prefix="charge-replay-")
    table = _run_charge_stream(spark, d, root, out)
    before = sorted(tuple(r) for r in table.current().collect())
    # Replay the last batch as a restarted query would after a failure before its commit.
    last = table.log.read().agg(F.max("batch_id")).first()[0]
    lines = spark.read.parquet(f"{root}/part{last}").dropDuplicates(["topic", "partition", "offset"])
    table.process_batch(lines, last)
    assert sorted(tuple(r) for r in table.current().collect()) == before
    # A restart with the same checkpoint finds nothing new and changes nothing.
    _run_charge_stream(spark, d, root, out)
    assert sorted(tuple(r) for r in table.current().collect()) == before


def test_stream_daily_totals_match_batch_reference(spark, split_topic):
    d, root = split_topic
    out = tempfile.mkdtemp(prefix="daily-stream-")
    stream = read_topic_stream(spark, _files(root), max_files_per_trigger=1)
    q, log = agg.daily_charge_totals(spark, stream, f"{out}/log", f"{out}/ckpt", available_now=True)
    run_to_end(q)
    got = {r["ROW1"]: (r["sumcharge"], r["maxchargetime"], r["n_charges"]) for r in rows_of(log.latest(["ROW1"]))}
    want = {k: (w["sumcharge"], w["maxchargetime"], w["n_charges"]) for k, w in brute.charge_daily(rows_of(read_event_lines(spark, d))).items()}
    assert got == want


def test_stream_route_counts_count_copies_once(spark, split_topic):
    d, root = split_topic
    out = tempfile.mkdtemp(prefix="routes-stream-")
    # Feed every file twice: redelivered copies in later batches must not count again.
    stream = read_topic_stream(spark, f"{root}/part*/*.parquet", max_files_per_trigger=1)
    q, log = agg.route_counts(spark, stream.unionByName(stream), f"{out}/log", f"{out}/ckpt", available_now=True)
    run_to_end(q)
    got = {r["route"]: r["n"] for r in rows_of(log.latest(["route"]))}
    want = {}
    for r in brute.distinct(rows_of(read_event_lines(spark, d))):
        v = r["value"]
        if v and "Logtbl" in v:
            k = brute.route(brute.parse(v))
            want[k] = want.get(k, 0) + 1
    assert got == want


def test_route_split_is_the_union_of_route_folders(spark, split_topic):
    d, root = split_topic
    out = tempfile.mkdtemp(prefix="split-stream-")
    stream = read_topic_stream(spark, _files(root), max_files_per_trigger=1)
    run_to_end(agg.route_split(stream, f"{out}/routes", f"{out}/ckpt", available_now=True))
    folders = {e.split("=", 1)[1] for e in os.listdir(f"{out}/routes") if e.startswith("route=")}
    assert {"error", "opcharge", "log"} <= folders
    got = spark.read.parquet(f"{out}/routes")
    assert got.count() == got.dropDuplicates(["partition", "offset"]).count()


def test_route_counts_without_dedup_on_a_source_without_copies(spark, data_dir):
    # Stands in for a Kafka source, which never delivers one offset twice.
    d = os.path.join(data_dir, "sf0.01")
    root = tempfile.mkdtemp(prefix="topic-unique-")
    lines = read_event_lines(spark, d).dropDuplicates(["topic", "partition", "offset"])
    for i in range(K):
        lines.where(F.col("offset") % K == i).coalesce(1).write.parquet(f"{root}/part{i}")
    out = tempfile.mkdtemp(prefix="routes-nodedup-")
    stream = read_topic_stream(spark, f"{root}/part*/*.parquet", max_files_per_trigger=1)
    q, log = agg.route_counts(spark, stream, f"{out}/log", f"{out}/ckpt", available_now=True, dedup=False)
    run_to_end(q)
    got = {r["route"]: r["n"] for r in rows_of(log.latest(["route"]))}
    want = {}
    for r in brute.distinct(rows_of(read_event_lines(spark, d))):
        v = r["value"]
        if v and "Logtbl" in v:
            k = brute.route(brute.parse(v))
            want[k] = want.get(k, 0) + 1
    assert want and got == want


def test_snapshots_hold_only_the_days_changed_since_the_last_one(spark):
    root, schema = tempfile.mkdtemp(), "ROW1 string, sumcharge string, maxchargetime string, charge string, optime string, deviceId string"
    stored = [(f"1|g_s_u.{day}", "100", None, None, None, None) for day in ("2026-03-01", "2026-03-02", "", "no day")]
    table = ChargeTable(spark, root)
    table.ensure(spark.createDataFrame(stored, schema))

    def charge(i, day):  # made-up messages of one user
        value = f'{{"tbl":"Logtbl","oper":"opcharge","gid":"g","sid":"s","usid":"u","optime":"{day} 10:00:00","charge":"{i}"}}'
        return spark.createDataFrame([("t", 0, i, None, None, value)], "topic string, partition int, offset long, kafka_ts timestamp, key string, value string")

    days = ["2026-03-01", "2026-03-01", "2026-03-03", "2026-03-03", "2026-03-01"]
    for i, day in enumerate(days):
        table.process_batch(charge(i, day), i, compact_every=2)
    held = {v: {r.ROW1[-10:] for r in spark.read.parquet(table.snapshots.data_path(v)).collect()} for v in (1, 3)}
    assert held == {1: {"2026-03-01"}, 3: {"2026-03-03"}}
    want = {r[0]: 100 for r in stored}
    for i, day in enumerate(days):
        key = f"{brute.masked_hash('g_s_u')}|g_s_u.{day}"
        want[key] = want.get(key, 0) + i
    for again in (table, ChargeTable(spark, root)):
        assert {r.ROW1: r.sumcharge for r in again.current().collect()} == want
