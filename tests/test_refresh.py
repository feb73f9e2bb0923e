"""The nightly refresh, restated days, revenue by level, enriched charges, and jobs on an empty topic."""

import datetime as dt
import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from chargestream.operators.report import wide_report
from chargestream.plans import analytics, jobs, refresh, streams
from chargestream.plans.streams import run_to_end
from chargestream.plans.versions import VersionedTable
from chargestream.sources import EVENT_LINE_SCHEMA, read_event_lines, read_table, read_topic_stream
from chargestream.streaming import aggregates as agg
from tests import brute
from tests.conftest import rows_of

DAY = dt.datetime(2026, 3, 5, 12)


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _set(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def _lines(spark, messages):
    """Made-up records, one per message, a minute apart."""
    rows = [("game-events", i % 3, i, DAY + dt.timedelta(minutes=i), None, json.dumps({"tbl": "Logtbl", **m})) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, EVENT_LINE_SCHEMA)


def test_refresh_equals_its_jobs_and_a_second_run_changes_nothing(spark, sf):
    root = tempfile.mkdtemp()
    first = _set(refresh.nightly_refresh_job(spark, sf, root))
    charge = jobs.charge_batch_job(spark, sf).withColumn("sumcharge", F.col("sumcharge").cast("string"))
    assert first == _set(wide_report(jobs.activity_store_merge_job(spark, sf), jobs.reg_store_merge_job(spark, sf), charge))
    stores = [_set(refresh.TableSet(spark, root).read(name)) for name in refresh.STORES]
    assert stores[2] == _set(charge)
    assert _set(refresh.nightly_refresh_job(spark, sf, root)) == first
    assert [_set(refresh.TableSet(spark, root).read(name)) for name in refresh.STORES] == stores


def test_refresh_in_parts_adds_each_charge_once(spark, sf):
    lines = read_event_lines(spark, sf)
    once, parts = tempfile.mkdtemp(), tempfile.mkdtemp()
    refresh.refresh(spark, lines, once)  # no store exists yet
    for part in (lines.where("offset % 3 = 0"), lines.where("offset % 3 < 2"), lines.unionByName(lines)):
        refresh.refresh(spark, part, parts)
    totals = [_set(refresh.TableSet(spark, r).read("charge_store").select("ROW1", "sumcharge", "maxchargetime")) for r in (once, parts)]
    assert totals[0] == totals[1]
    want = {k: str(v["sumcharge"]) for k, v in brute.charge_daily(rows_of(lines)).items()}
    assert {r.ROW1: r.sumcharge for r in refresh.TableSet(spark, once).read("charge_store").collect()} == want
    reasons = {r.reason for r in refresh.TableSet(spark, once).read("refused_lines").collect()}
    assert reasons >= {"not_json", "bad_time"}


def test_a_failed_refresh_leaves_the_published_tables(spark, sf, monkeypatch):
    root, lines = tempfile.mkdtemp(), read_event_lines(spark, sf)
    refresh.refresh(spark, lines.where("offset % 2 = 0"), root)
    before = _set(refresh.TableSet(spark, root).read("charge_store"))
    monkeypatch.setattr(refresh, "wide_report", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.refresh(spark, lines, root)
    assert _set(refresh.TableSet(spark, root).read("charge_store")) == before


def test_restate_replaces_only_its_days(spark, sf):
    store, lines, out = read_table(spark, sf, "charge_store"), read_event_lines(spark, sf), tempfile.mkdtemp()
    got = jobs.run_restate(spark, store, lines, out, "2026-03-10", "2026-03-16")
    inside = lambda row1: re.fullmatch(r"2026-03-1[0-6]", row1.rsplit(".", 1)[-1]) is not None
    want = {r["ROW1"]: tuple(r.values()) for r in rows_of(store) if not inside(r["ROW1"])}
    new = {
        k: (k, str(r["sumcharge"]), r["maxchargetime"], str(r["sumcharge"]), r["maxchargetime"], r["deviceId"])
        for k, r in brute.charge_daily(rows_of(lines)).items()
        if inside(k)
    }
    assert {r["ROW1"]: tuple(r.values()) for r in rows_of(got)} == want | new and new
    counts = VersionedTable(spark, f"{out}/restated_rows").read().first()
    assert tuple(counts) == (store.count() - len(want), len(new))
    assert _set(jobs.run_restate(spark, got, lines, out, "2026-03-10", "2026-03-16")) == _set(got)


def levels_by_hand(lines):
    rows = sorted(brute.typed_events(lines), key=lambda r: (r["optime"], r["kafka_ts"], r["partition"], r["offset"]))
    charges = {(r["partition"], r["offset"]) for r in brute.charge_records(lines)}
    level, out = {}, {}
    for r in rows:
        user = f"{r['gid']}_{r['sid']}_{r['usid']}"
        if (r["partition"], r["offset"]) in charges:
            n, payers, total = out.get((r["gid"], level.get(user)), (0, set(), 0))
            out[r["gid"], level.get(user)] = n + 1, payers | {user}, total + int(r["charge"])
        elif r["oper"] in ("log", "logout", "chat") and re.fullmatch("[0-9]+", r["level"] or "") and int(r["level"]) < 1 << 31:
            level[user] = int(r["level"])
    return {k: (n, len(p), t) for k, (n, p, t) in out.items()}


def test_revenue_by_level_follows_a_walk_in_time(spark, sf):
    got = {(r.gid, r.level): (r.n_charges, r.payers, r.revenue) for r in analytics.revenue_by_player_level(spark, sf).collect()}
    assert got == levels_by_hand(rows_of(read_event_lines(spark, sf)))


def test_revenue_by_level_of_one_busy_user(spark):
    # Made-up messages: one user sends nearly all, several in the same second.
    messages = [
        dict(oper=["log", "opcharge", "opcharge"][i % 3], gid="1", sid="s", usid="a" if i % 9 else "b",
             optime=f"2026-03-05 12:{i // 40:02d}:{i % 40 // 2:02d}", charge="6", level=str(i // 7))
        for i in range(600)
    ]
    lines = _lines(spark, messages)
    path = tempfile.mkdtemp()
    lines.write.parquet(f"{path}/event_lines.parquet")
    got = {(r.gid, r.level): (r.n_charges, r.payers, r.revenue) for r in analytics.revenue_by_player_level(spark, path).collect()}
    assert got == levels_by_hand(rows_of(lines))


def test_charges_are_enriched_once_over_batches_and_restarts(spark, sf):
    root, lines, reg = tempfile.mkdtemp(), read_event_lines(spark, sf), read_table(spark, sf, "reg_store")
    stream = lambda: read_topic_stream(spark, f"{root}/in*/*.parquet", max_files_per_trigger=1)
    for i in range(3):  # the last folder repeats records of the first
        lines.where(F.col("offset") % 2 == i % 2).coalesce(1).write.parquet(f"{root}/in{i}")
        run_to_end(agg.charge_enrichment(stream(), reg, f"{root}/out", f"{root}/ckpt", available_now=True))
    rows = rows_of(spark.read.parquet(f"{root}/out"))
    got = {(r["partition"], r["offset"]): r for r in rows}
    users, want = {r["ROW1"]: r for r in rows_of(reg)}, brute.charge_records(rows_of(lines))
    assert len(rows) == len(got) == len(want)
    for r in want:
        row, key = got[r["partition"], r["offset"]], f"{r['gid']}_{r['sid']}_{r['usid']}"
        user = users.get(f"{brute.masked_hash(key)}|{key}")
        assert row["registered"] == (user is not None)
        assert (row["channelid"], row["account"]) == ((user["channelid"], user["account"]) if user else (None, None))
        days = None
        if user and user["optime"] and re.fullmatch(r"\d{4}-\d\d-\d\d", user["optime"][:10]):
            days = (dt.date.fromisoformat(r["optime"][:10]) - dt.date.fromisoformat(user["optime"][:10])).days
        assert row["days_since_reg"] == days
    assert _set(streams.charge_enrichment_stream_job(spark, sf)) == _set(spark.createDataFrame(rows, spark.read.parquet(f"{root}/out").schema))


def test_jobs_take_an_empty_topic_and_missing_stores(spark):
    path = tempfile.mkdtemp()
    _lines(spark, []).write.parquet(f"{path}/event_lines.parquet")
    for job in (
        streams.event_route_split_job, jobs.typed_event_table_job, jobs.event_dedup_compaction_job, jobs.reg_store_merge_job,
        jobs.activity_store_merge_job, refresh.nightly_refresh_job, streams.charge_enrichment_stream_job, analytics.revenue_by_player_level,
    ):
        assert job(spark, path).collect() == [], job


def test_streamed_totals_join_ids_that_spell_one_key(spark):
    path = tempfile.mkdtemp()
    charge = dict(oper="opcharge", optime="2026-03-05 10:00:00")
    messages = [dict(charge, gid="a_b", sid="c", usid="d", charge="5"), dict(charge, gid="a", sid="b_c", usid="d", charge="7")]
    _lines(spark, messages).write.parquet(f"{path}/event_lines.parquet")
    assert [r.sumcharge for r in streams.stream_daily_charge_totals(spark, path).collect()] == [12]
    # The hour is still open when the stream ends.
    assert sorted(r.revenue for r in streams.hourly_charge_windows(spark, path).collect()) == [5, 7]
