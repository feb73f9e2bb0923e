"""Charge queries against the plain-Python reference, on the odd tables and on sf0.01."""

import os

import pytest

from chargestream.plans import charges, topic
from chargestream.sources import read_event_lines
from tests import brute
from tests.conftest import rows_of

DATASETS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=DATASETS)
def case(request, spark, data_dir):
    d = os.path.join(data_dir, request.param)
    lines = rows_of(read_event_lines(spark, d))
    return d, lines


def test_charge_daily_matches_reference(spark, case):
    d, lines = case
    want = brute.charge_daily(lines)
    got = {r["ROW1"]: r for r in rows_of(charges.charge_daily(spark, d))}
    assert len(want) > 0
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g["sumcharge"], g["maxchargetime"], g["n_charges"], g["deviceId"]) == (
            w["sumcharge"], w["maxchargetime"], w["n_charges"], w["deviceId"]), k
    assert any(w["n_charges"] > 1 for w in want.values())


def test_dead_letters_match_reference(spark, case):
    d, lines = case
    want = brute.dead_letter(lines)
    got = {(r["partition"], r["offset"]): r["reason"] for r in rows_of(topic.dead_letter_lines(spark, d))}
    assert got == want
    assert {"not_json", "no_oper"} <= set(want.values())


def test_route_counts_match_reference(spark, case):
    d, lines = case
    want = {}
    for r in brute.distinct(lines):
        v = r["value"]
        if v and "Logtbl" in v:
            k = brute.route(brute.parse(v))
            want[k] = want.get(k, 0) + 1
    got = {r["route"]: r["n"] for r in rows_of(topic.event_route_counts(spark, d))}
    assert got == want
    assert {"error", "", "opcharge"} <= set(got)


def test_running_total_matches_reference(spark, case):
    d, lines = case
    want = brute.running_totals(lines)
    got = {(r["partition"], r["offset"]): (r["charge_key"], r["seq_in_key"], r["running_total"])
           for r in rows_of(charges.charge_running_total(spark, d))}
    assert got == want


def test_running_total_hot_key_split_is_exact(spark, case):
    """Buckets of one character force many keys to span buckets; the result must not change."""
    from chargestream.operators import charges as ch
    from chargestream.operators import records as rec
    d, lines = case
    r = rec.charge_records(read_event_lines(spark, d))
    fine = {(x["partition"], x["offset"]): x["running_total"] for x in rows_of(ch.running_totals(r, bucket_chars=19))}
    coarse = {(x["partition"], x["offset"]): x["running_total"] for x in rows_of(ch.running_totals(r, bucket_chars=1))}
    assert fine == coarse


def test_latest_attrs_and_prior_merge(spark, case, data_dir):
    d, lines = case
    daily = brute.charge_daily(lines)
    store = {r["ROW1"]: r for r in rows_of(spark.read.parquet(os.path.join(d, "charge_store.parquet")))}
    got = {r["ROW1"]: r for r in rows_of(charges.charge_prior_merge(spark, d))}
    assert set(got) == set(daily)
    had = 0
    for k, w in daily.items():
        s = store.get(k)
        prior = brute.strict_int(s["sumcharge"], 64) if s else None
        prior = prior or 0
        g = got[k]
        assert g["prior_sumcharge"] == prior and g["batch_sum"] == w["sumcharge"]
        assert g["sumcharge"] == prior + w["sumcharge"]
        assert g["had_prior"] == (s is not None)
        cand = [x for x in (s and s["maxchargetime"], w["maxchargetime"]) if x is not None]
        assert g["maxchargetime"] == max(cand)
        had += s is not None
    assert had > 0


def test_selfjoin_fanout_closed_form_equals_real_join(spark):
    # Made-up charge rows for one key: 3 messages 5, 7, 1 give 9 joined rows and a literal total of 3*13.
    from pyspark.sql import functions as F
    rows = [(5,), (7,), (1,)]
    df = spark.createDataFrame(rows, "charge int").withColumn("k", F.lit("a"))
    real = df.alias("x").join(df.alias("y"), "k").count()
    assert real == 9
    from chargestream.operators.charges import selfjoin_fanout
    batch = spark.createDataFrame([("a", 3, 13)], "ROW1 string, n_charges bigint, sumcharge bigint")
    store = spark.createDataFrame([("a", "10", None)], "ROW1 string, sumcharge string, maxchargetime string")
    r = selfjoin_fanout(batch, store).first()
    assert (r.joined_rows, r.literal_total, r.correct_total) == (9, 10 + 39, 23)


def test_rowkey_salted_example(spark, case):
    d, _ = case
    for r in rows_of(topic.rowkey_salted(spark, d)):
        prefix = r["charge_key"].split(".", 1)[0]
        assert r["ROW1"] == f"{brute.masked_hash(prefix)}|{r['charge_key']}"


def test_stored_hashes_agree(spark, case):
    d, _ = case
    out = rows_of(charges.java_string_hash(spark, d))
    assert out and all(r["h"] == brute.masked_hash(r["prefix"]) for r in out)
