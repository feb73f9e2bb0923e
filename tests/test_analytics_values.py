"""Charge and activity analytics against plain loops, value by value."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from chargestream.plans import analytics
from chargestream.sources import read_event_lines, read_table
from tests import brute
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    """The folder, its raw lines and its valid charges with user and day."""
    folder = os.path.join(data_dir, request.param)
    lines = rows_of(read_event_lines(spark, folder))
    return folder, lines, [with_user(r) for r in brute.charge_records(lines)]


def with_user(r):
    return r | {"user": f"{r['gid']}_{r['sid']}_{r['usid']}", "day": brute.event_time(r["optime"]).date()}


def groups(rows, *columns):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[c] for c in columns)].append(r)
    return out


def check(df, keys, want):
    """``want`` maps each key to the other columns, in order."""
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in df.collect()}
    assert df.count() == len(got)
    assert got == want and want


def test_revenue_by_server(spark, case):
    folder, _, charges = case
    want = {k: (sum(r["charge"] for r in g), len({r["usid"] for r in g}), len(g)) for k, g in groups(charges, "gid", "sid", "day").items()}
    check(analytics.daily_revenue_by_server(spark, folder), 3, want)


def test_lifetime_charges(spark, case):
    folder, _, charges = case
    want = {}
    for k, g in groups(charges, "user").items():
        amounts, days = [r["charge"] for r in g], {r["day"] for r in g}
        devices = {r["deviceId"] for r in g} - {None}
        want[k] = (sum(amounts), len(g), len(days), min(days), max(days), max(amounts), len(devices))
    check(analytics.user_lifetime_charges(spark, folder), 1, want)


def test_new_and_returning_payers(spark, case):
    folder, _, charges = case
    first = {k[0]: min(r["day"] for r in g) for k, g in groups(charges, "user").items()}
    want = {}
    for (day,), g in groups(charges, "day").items():
        new, old = ([r for r in g if (first[r["user"]] == day) is is_new] for is_new in (True, False))
        want[(day,)] = (*[len({r["user"] for r in x}) for x in (new, old)], *[sum(r["charge"] for r in x) for x in (new, old)])
    check(analytics.new_vs_returning_payers(spark, folder), 1, want)


def test_price_points(spark, case):
    folder, _, charges = case
    total = {k[0]: sum(r["charge"] for r in g) for k, g in groups(charges, "gid").items()}
    want = {}
    for (gid, charge), g in groups(charges, "gid", "charge").items():
        revenue = charge * len(g)
        share = pytest.approx(revenue / total[gid]) if total[gid] else None
        want[gid, charge] = (len(g), len({r["user"] for r in g}), revenue, share)
    check(analytics.charge_price_point_mix(spark, folder), 2, want)


def test_request_actions(spark, case):
    folder, lines, _ = case
    requests = [with_user(r) for r in brute.typed_events(lines, opers=["request"])]
    want = {k: (len(g), len({r["user"] for r in g})) for k, g in groups(requests, "gid", "day", "act").items()}
    check(analytics.request_action_counts(spark, folder), 3, want)


def test_level_progress(spark, case):
    folder, lines, _ = case
    seen = [with_user(r) for r in brute.typed_events(lines, opers=["log", "logout", "chat"])]
    seen = [r | {"level": int(r["level"])} for r in seen if re.fullmatch("[0-9]+", r["level"] or "") and int(r["level"]) < 1 << 31]
    want = {}
    for k, g in groups(seen, "user", "day").items():
        levels = [r["level"] for r in sorted(g, key=lambda r: (r["optime"], r["kafka_ts"], r["partition"], r["offset"]))]
        want[k] = (min(levels), max(levels), levels[-1] - levels[0], len(g))
    check(analytics.level_progress_daily(spark, folder), 2, want)


def day_of(text):
    try:
        return dt.datetime.strptime(text[:10], "%Y-%m-%d").date()
    except (TypeError, ValueError):
        return None


def test_first_charge_after_registration(spark, case):
    folder, _, charges = case
    own = {f"{brute.masked_hash(k[0])}|{k[0]}": g for k, g in groups(charges, "user").items()}
    want = {}
    for r in rows_of(read_table(spark, folder, "reg_store")):
        g = sorted(own.get(r["ROW1"], []), key=lambda r: (r["optime"], r["kafka_ts"], r["partition"], r["offset"]))
        registered = day_of(r["optime"])
        days = (g[0]["day"] - registered).days if g and registered else None
        first = (g[0]["optime"], g[0]["charge"]) if g else (None, None)
        want[(r["ROW1"],)] = (r["optime"], *first, days, len(g), sum(x["charge"] for x in g))
    check(analytics.first_charge_after_registration(spark, folder), 1, want)
