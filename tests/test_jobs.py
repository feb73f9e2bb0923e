"""Batch jobs: atomic versions, reruns, delete counts, table creation, report upsert, account groups."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chargestream.operators import catalog, keyed, rows
from chargestream.plans import analytics, jobs, report, stores
from chargestream.plans.versions import VersionedTable
from chargestream.sources import read_event_lines, read_table
from tests import brute
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_charge_batch_rerun_gives_same_table(spark, sf):
    out = tempfile.mkdtemp()
    lines, store = read_event_lines(spark, sf), read_table(spark, sf, "charge_store")
    first = _set(jobs.run_charge_batch(spark, lines, store, out))
    second = _set(jobs.run_charge_batch(spark, lines, store, out))
    assert first == second
    assert VersionedTable(spark, f"{out}/charge_table").latest_version() == 1
    dead = VersionedTable(spark, f"{out}/dead_letter").read()
    assert dead.count() > 0 and set(r[0] for r in dead.select("reason").distinct().collect()) >= {"not_json"}


def test_charge_batch_values(spark, sf):
    out = tempfile.mkdtemp()
    lines = read_event_lines(spark, sf)
    table = {r["ROW1"]: r for r in rows_of(jobs.run_charge_batch(spark, lines, read_table(spark, sf, "charge_store"), out))}
    daily = brute.charge_daily(rows_of(lines))
    store = {r["ROW1"]: r for r in rows_of(read_table(spark, sf, "charge_store"))}
    assert set(table) == set(daily) | set(store)
    for k, row in table.items():
        s, b = store.get(k), daily.get(k)
        prior = (brute.strict_int(s["sumcharge"], 64) if s else None) or 0
        assert row["sumcharge"] == prior + (b["sumcharge"] if b else 0)
        if b:
            assert row["charge"] == str(b["sumcharge"]) and row["deviceId"] == b["deviceId"]
        else:
            assert (row["charge"], row["optime"], row["deviceId"]) == (s["charge"], s["optime"], s["deviceId"])


def test_unpublished_version_is_invisible(spark):
    root = tempfile.mkdtemp()
    t = VersionedTable(spark, root)
    t.publish(spark.createDataFrame([(1,)], "a int"))
    # Data of version 1 written without its commit marker (a run that died before committing).
    spark.createDataFrame([(2,)], "a int").write.parquet(t.data_path(1))
    assert t.latest_version() == 0 and [r.a for r in t.read().collect()] == [1]


def test_delete_jobs_report_counts(spark, sf):
    before = read_table(spark, sf, "charge_store")
    after = stores.delete_by_keys(spark, sf)
    table, deleted = jobs.run_delete(spark, before, after, tempfile.mkdtemp())
    assert deleted > 0 and table.count() == before.count() - deleted
    users = {r.ROW1 for r in read_table(spark, sf, "reg_store").where("account = 'loadtest_bot'").collect()}
    assert users and not any(brute.user_part(r.ROW1) in users for r in table.collect())


def test_delete_predicate_keeps_unknown(spark):
    df = spark.createDataFrame([("a.2026-03-01",), ("b.2026-03-09",), ("c.bad",), ("nodot",)], "ROW1 string")
    day = F.try_to_date(F.substring_index("ROW1", ".", -1), "yyyy-MM-dd")
    kept = sorted(r.ROW1 for r in keyed.delete_where(df, day < F.lit("2026-03-08").cast("date")).collect())
    assert kept == ["b.2026-03-09", "c.bad", "nodot"]


def test_ensure_table_creates_once(spark):
    name = "charge_table_created_by_test"
    assert catalog.ensure_table(spark, name) is True
    assert catalog.ensure_table(spark, name) is False
    assert spark.table(name).columns == ["ROW1", "sumcharge", "maxchargetime", "charge", "optime", "deviceId"]
    with pytest.raises(ValueError):
        catalog.ensure_table(spark, "  ")


def test_ensure_charge_table_leaves_existing(spark, sf):
    r = jobs.ensure_charge_table(spark, sf).first()
    assert (r.table_name, r.created) == ("charge_store", False)
    assert spark.table("charge_store").count() == read_table(spark, sf, "charge_store").count()


def test_wide_report_upsert_is_keyed(spark, sf):
    out = tempfile.mkdtemp()
    rows_ = report.wide_report_from_stores(spark, sf)
    first = jobs.run_wide_report(spark, rows_, out)
    second = jobs.run_wide_report(spark, rows_, out)
    assert first.count() == second.count() == rows_.count()
    assert second.select("l_row1").distinct().count() == second.count()


def test_active_upsert_counts(spark, sf):
    table, counts = jobs.run_active_upsert(
        spark, read_table(spark, sf, "active_store"), read_table(spark, sf, "active_changes"), tempfile.mkdtemp()
    )
    c = {r.action: r.n for r in counts.collect()}
    assert c["deleted"] == 0 and c["inserted"] > 0 and c["updated"] > 0
    assert table.count() == c["inserted"] + c["updated"] + c["kept"]


def test_linked_account_groups_match_union_find(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    act = rows_of(read_table(spark, d, "active_store"))
    reg = rows_of(read_table(spark, d, "reg_store"))
    users = [(brute.user_part(r["ROW1"]), r) for r in act] + [(r["ROW1"], r) for r in reg]
    parent = {u: u for u, _ in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for u, r in users:
        for attr in (("d", r["deviceId"]), ("a", r["account"])):
            if attr[1]:
                if attr in owner:
                    a, b = find(owner[attr]), find(u)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
                else:
                    owner[attr] = u
    comp = {}
    for u in parent:
        comp.setdefault(find(u), []).append(u)
    want = {}
    for members in comp.values():
        gid = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            want[m] = (gid, len(members))
    got = {r["user_key"]: (r["group_id"], r["group_size"]) for r in rows_of(analytics.linked_account_groups(spark, d))}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_sql_rows(spark):
    df = spark.createDataFrame([("a", None, "x"), (None, None, None)], "k string, v string, w string").toDF("k", "v", "k")
    js = [r.json for r in rows.json_rows(df).collect()]
    assert js == ['{"k":"a"}', "{}"]
    maps = [r.row for r in rows.map_rows(df).collect()]
    assert maps == [{"k": "a", "v": None}, {"k": None, "v": None}]
    with pytest.raises(ValueError):
        rows.run_sql(spark, " ")
    with pytest.raises(ValueError):
        rows.run_statement(spark, "drop", "DROP TABLE x")


def test_upsert_partial_columns_operator(spark):
    target = spark.createDataFrame([("k1", "1", "a"), ("k2", "2", "b")], "ROW1 string, level string, account string")
    changes = spark.createDataFrame([("k1", None, "z"), ("k3", "3", "c")], "ROW1 string, level string, account string")
    out = {r.ROW1: (r.level, r.account) for r in keyed.upsert(target, changes, "ROW1", ["level", "account"], ["level"]).collect()}
    assert out == {"k1": (None, "a"), "k2": ("2", "b"), "k3": ("3", None)}


def test_compaction_and_typed_table_reruns_add_nothing(spark, sf):
    out = tempfile.mkdtemp()
    lines = read_event_lines(spark, sf)
    first = jobs.event_dedup_compaction(spark, lines, f"{out}/compacted").count()
    again = jobs.event_dedup_compaction(spark, lines, f"{out}/compacted").count()
    assert first == again == lines.dropDuplicates(["topic", "partition", "offset"]).count()
    t1 = jobs.typed_event_table(spark, lines, out).count()
    t2 = jobs.typed_event_table(spark, lines, out).count()
    assert t1 == t2 > 0
    rejects = spark.read.parquet(f"{out}/typed_rejects")
    assert rejects.count() == rejects.dropDuplicates(["topic", "partition", "offset"]).count() > 0
