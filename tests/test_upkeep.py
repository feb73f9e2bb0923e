"""Device history, payers over ranges of days, erased users and statement scripts, against plain Python."""

import datetime as dt
import itertools
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chargestream.operators.periods import value_periods
from chargestream.plans import erasure, history, payers, scripts
from chargestream.plans.refresh import TableSet
from chargestream.schemas import ACTIVE_COLUMNS, ACTIVE_TABLE_SCHEMA, CHARGE_TABLE_SCHEMA, REG_TABLE_SCHEMA
from chargestream.sources import EVENT_LINE_SCHEMA, read_event_lines, read_table
from tests import brute
from tests.conftest import rows_of


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _set(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def user_of(r):
    return f"{r['gid']}_{r['sid']}_{r['usid']}"


def periods_by_hand(records):
    """``records``: (user, order, device) with the time first in the order."""
    out = []
    for user, own in itertools.groupby(sorted(records), key=lambda r: r[0]):
        runs = [list(g) for _, g in itertools.groupby(own, key=lambda r: r[2])]
        starts = [run[0][1][0] for run in runs] + [None]
        out += [(user, i + 1, run[0][2], starts[i], starts[i + 1], starts[i + 1] is None, len(run)) for i, run in enumerate(runs)]
    return sorted(map(repr, out))


def test_device_history_equals_a_loop_and_does_not_depend_on_batches(spark, tables):
    lines = read_event_lines(spark, tables)
    want = periods_by_hand(
        (user_of(r), (brute.event_time(r["optime"]), r["kafka_ts"], r["partition"], r["offset"]), r["deviceId"])
        for r in brute.typed_events(rows_of(lines))
        if r["deviceId"]
    )
    once, parts = tempfile.mkdtemp(), tempfile.mkdtemp()
    assert _set(history.update_device_history(spark, lines, once)) == want and want
    assert _set(history.update_device_history(spark, lines, once)) == want
    for part in ("offset % 3 = 1", "offset % 3 <> 0", "offset % 3 = 0"):
        got = history.update_device_history(spark, lines.where(part), parts)
    assert _set(got) == want


def test_periods_go_on_over_minutes_and_break_inside_them(spark):
    start = dt.datetime(2026, 3, 1)
    seconds = [0, 5, 5, 59, 60, 61, 200, 200, 201, 3600, 3600]
    records = [("u", start + dt.timedelta(seconds=s), i, device) for i, (s, device) in enumerate(zip(seconds, "aabbbabaaab"))]
    records += [("v", start, 0, "x"), ("v", start + dt.timedelta(days=40), 1, "x")]
    frame = spark.createDataFrame(records, "user string, at timestamp, nr int, device string")
    assert _set(value_periods(frame, "user", "device", "at", ["nr"])) == periods_by_hand((u, (at, nr), d) for u, at, nr, d in records)
    assert value_periods(frame.limit(0), "user", "device", "at", ["nr"]).isEmpty()


def test_payers_of_ranges_are_close_to_exact_counts(spark, tables):
    charges = brute.charge_records(rows_of(read_event_lines(spark, tables)))
    users = {(r["gid"], brute.event_time(r["optime"]).date(), user_of(r)) for r in charges}
    got = {(r.gid, r.last_day, r.n_days): r.payers for r in payers.payers_over_days(spark, tables, (1, 7, 30)).collect()}
    want = {
        (gid, day, n): len({u for g, d, u in users if g == gid and 0 <= (day - d).days < n})
        for gid, day in {u[:2] for u in users}
        for n in (1, 7, 30)
    }
    assert got.keys() == want.keys() and want
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_payers_added_twice_count_once(spark, tables):
    lines, path = read_event_lines(spark, tables), tempfile.mkdtemp()
    payers.add_payers(lines, path)
    first = _set(payers.payers_of_ranges(spark, path, [30]))
    payers.add_payers(lines.where("offset % 2 = 0"), path)
    assert _set(payers.payers_of_ranges(spark, path, [30])) == first


def test_many_payers_stay_within_five_percent(spark):
    """Made-up charges of 60,000 users over three days, each user on two of them."""
    message = F.format_string(
        '{"tbl":"Logtbl","oper":"opcharge","gid":"1","sid":"s","usid":"u%d","optime":"2026-03-0%d 10:00:00","charge":"6"}',
        F.col("id") % 60_000,
        1 + (F.col("id") % 60_000 + F.floor(F.col("id") / 60_000)) % 3,
    )
    rows = spark.range(120_000).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit(dt.datetime(2026, 3, 4)).alias("kafka_ts"), F.lit("k").alias("key"), message.alias("value"),
    )
    path = tempfile.mkdtemp()
    payers.add_payers(rows, path)
    got = {(r.last_day.day, r.n_days): r.payers for r in payers.payers_of_ranges(spark, path, [1, 3]).collect()}
    for key, n in {(1, 1): 40_000, (2, 1): 40_000, (3, 1): 40_000, (3, 3): 60_000}.items():
        assert abs(got[key] - n) <= 0.05 * n


def belongs(line, users):
    o = brute.parse(line["value"]) if line["value"] is not None else None
    if o is not None and all(o.get(k) is not None for k in ("gid", "sid", "usid")):
        key = user_of(o)
        return f"{brute.masked_hash(key)}|{key}" in users
    return bool(line["key"]) and any(u.endswith("_" + line["key"]) for u in users)


def test_erasure_equals_a_loop_and_a_second_run_removes_nothing(spark, tables):
    root = tempfile.mkdtemp()
    before = {n: rows_of(read_table(spark, tables, n)) for n in erasure.STORES} | {"event_lines": rows_of(read_event_lines(spark, tables))}
    users = {r["ROW1"] for r in before["reg_store"] if r["account"] == "loadtest_bot"}
    users |= {brute.user_part(r["ROW1"]) for r in before["active_store"] if r["account"] == "loadtest_bot"}
    left = {
        "reg_store": [r for r in before["reg_store"] if r["ROW1"] not in users],
        "active_store": [r for r in before["active_store"] if brute.user_part(r["ROW1"]) not in users],
        "charge_store": [r for r in before["charge_store"] if brute.user_part(r["ROW1"]) not in users],
        "event_lines": [r for r in before["event_lines"] if not belongs(r, users)],
    }
    got = {r.table_name: (r.removed, r.remaining) for r in erasure.user_erasure_job(spark, tables, root=root).collect()}
    assert got == {n: (len(before[n]) - len(rows), len(rows)) for n, rows in left.items()}
    for name, rows in left.items():
        assert _set(TableSet(spark, root).read(name)) == sorted(repr(tuple(r.values())) for r in rows)
    again = erasure.user_erasure_job(spark, tables, root=root).collect()
    assert {r.table_name: (r.removed, r.remaining) for r in again} == {n: (0, len(rows)) for n, rows in left.items()}


def test_erasure_finds_records_by_any_ending_of_a_user(spark):
    """Made-up users and messages."""
    name = lambda user: f"{brute.masked_hash(user)}|{user}"
    whole = lambda gid, usid: json.dumps({"gid": gid, "sid": "s", "usid": usid})
    lines = [
        ("u_7", "not json", False), ("7", "[]", False), ("_7", None, True), ("", "", True), (None, "x", True),
        ("1_s_u_7", "x", True), ("s_u_7", whole(None, "u_7"), False),
        ("7", whole("2", "other"), True), ("stranger", whole("1", "u_7"), False), ("7", whole("1", "7"), True),
    ]
    at = dt.datetime(2026, 3, 1)
    frame = spark.createDataFrame([("t", 0, i, at, key, value) for i, (key, value, _) in enumerate(lines)], EVENT_LINE_SCHEMA)
    reg = spark.createDataFrame([(name("1_s_u_7"), None, None, None, "gone", None, None)], REG_TABLE_SCHEMA)
    first = {
        "reg_store": reg,
        "active_store": spark.createDataFrame([(name("1_s_u_7") + ".2026-03-01", None, None, None, None, None)], ACTIVE_TABLE_SCHEMA),
        "charge_store": spark.createDataFrame([], CHARGE_TABLE_SCHEMA),
        "event_lines": frame,
    }
    root = tempfile.mkdtemp()
    got = {r.table_name: (r.removed, r.remaining) for r in erasure.erase_accounts(spark, root, ["gone"], first).collect()}
    stay = [i for i, line in enumerate(lines) if line[2]]
    assert got == {"reg_store": (1, 0), "active_store": (1, 0), "charge_store": (0, 0), "event_lines": (len(lines) - len(stay), len(stay))}
    assert sorted(r.offset for r in TableSet(spark, root).read("event_lines").collect()) == stay


def test_script_reports_each_statement(spark, tables):
    table = {r["ROW1"]: r for r in rows_of(read_table(spark, tables, "active_store"))}
    n = len(table)
    changes = {r["ROW1"]: r for r in sorted(rows_of(read_table(spark, tables, "active_changes")), key=lambda r: r["seq"])}
    table |= changes
    left = {k: r for k, r in table.items() if r["account"] != "loadtest_bot"}
    want = [
        (1, "create", 0, 0), (2, "upsert", n, n), (3, "upsert", len(changes), len(table)), (4, "create", 0, len(table)),
        (5, "delete", len(table) - len(left), len(left)), (6, "blank", -1, len(left)), (7, "select", len(left), len(left)),
    ]
    root = tempfile.mkdtemp()
    assert [tuple(r) for r in scripts.store_script_job(spark, tables, root=root).collect()] == want
    rows = scripts.StoredTable(spark, f"{root}/active_table", "ROW1").rows()
    assert _set(rows) == sorted(repr(tuple(r[c] for c in ACTIVE_COLUMNS)) for r in left.values())


def test_script_returns_selected_rows_and_refuses_unknown_kinds(spark):
    table = scripts.StoredTable(spark, tempfile.mkdtemp(), "ROW1")
    row = spark.createDataFrame([("a", "1", None, None, None, None)], ACTIVE_TABLE_SCHEMA)
    script = [scripts.Statement("create", schema=ACTIVE_TABLE_SCHEMA), scripts.Statement("upsert", rows=row)]
    _, selected = scripts.run_script(spark, table, [*script, scripts.Statement("select", where=F.col("level") == "1")])
    assert [r.ROW1 for r in selected[0].collect()] == ["a"]
    with pytest.raises(ValueError, match="unsupported"):
        table.run(scripts.Statement("drop"))
    assert table.count() == 1
