"""Topic queries without a SQL form, against the plain-Python reference."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chargestream.plans import analytics, stores, topic
from chargestream.sources import read_event_lines
from tests import brute
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_dir):
    d = os.path.join(data_dir, request.param)
    return d, rows_of(read_event_lines(spark, d))


def test_reg_summary(spark, case):
    d, lines = case
    want = brute.reg_summary(lines)
    got = {r.pop("ROW1"): r for r in rows_of(stores.reg_summary_from_events(spark, d))}
    assert want and got == want


def test_activity_daily(spark, case):
    d, lines = case
    want = brute.activity_daily(lines)
    got = {r.pop("ROW1"): r for r in rows_of(stores.activity_daily_from_events(spark, d))}
    assert want and got == want


def test_daily_kpis(spark, case):
    d, lines = case
    active, paying, revenue = {}, {}, {}
    for r in brute.typed_events(lines):
        k = (r["gid"], dt.date.fromisoformat(r["optime"][:10]))
        if r["oper"] == "log":
            active.setdefault(k, set()).add(r["user"])
        if r["oper"] == "opcharge" and r["charge"] is not None:
            paying.setdefault(k, set()).add(r["user"])
            revenue[k] = revenue.get(k, 0) + r["charge"]
    got = {(r["gid"], r["stat_date"]): r for r in rows_of(analytics.daily_kpis(spark, d))}
    assert set(got) == set(active) | set(paying)
    for k, g in got.items():
        a, p = active.get(k, set()), paying.get(k, set())
        assert (g["active_users"], g["paying_users"], g["revenue"]) == (len(a), len(p), revenue.get(k, 0))
        if a:
            assert g["pay_rate"] == pytest.approx(len(a & p) / len(a))
            assert g["arpu"] == pytest.approx(revenue.get(k, 0) / len(a))
        else:
            assert g["pay_rate"] is None and g["arpu"] is None


def test_user_sessions(spark, case):
    d, lines = case
    per_user = {}
    for r in brute.typed_events(lines):
        per_user.setdefault(r["user"], []).append(r)
    want = {}
    for user, rs in per_user.items():
        rs.sort(key=lambda x: x["optime"])
        start = prev = None
        for r in rs:
            t = brute.event_time(r["optime"])
            if start is None or (t - prev).total_seconds() > 1800:
                start = t
                want[(user, start)] = [t, 0, 0]
            s = want[(user, start)]
            s[0], s[1] = t, s[1] + 1
            if r["oper"] == "opcharge" and r["charge"] is not None:
                s[2] += r["charge"]
            prev = t
    got = {(r["user_key"], r["session_start"].replace(tzinfo=None)): [r["session_end"].replace(tzinfo=None), r["n_events"], r["revenue"]]
           for r in rows_of(analytics.user_sessions(spark, d))}
    assert got == want


def test_top_spenders(spark, case):
    d, lines = case
    totals = {}
    for r in brute.charge_records(lines):
        k = (r["optime"][:10], f"{r['gid']}_{r['sid']}_{r['usid']}")
        t = totals.setdefault(k, [0, 0])
        t[0] += r["charge"]
        t[1] += 1
    by_day = {}
    for (day, user), (tot, n) in totals.items():
        by_day.setdefault(day, []).append((-tot, user.encode("utf-8"), user, tot, n))
    want = {}
    for day, items in by_day.items():
        for rank, (_, _, user, tot, n) in enumerate(sorted(items)[:10], 1):
            want[(dt.date.fromisoformat(day), rank)] = (user, tot, n)
    got = {(r["stat_date"], r["rank"]): (r["user_key"], r["total"], r["n_charges"]) for r in rows_of(analytics.top_spenders_per_day(spark, d))}
    assert got == want


def test_late_charges(spark, case):
    d, lines = case
    want = {}
    for r in brute.charge_records(lines):
        day = dt.date.fromisoformat(r["optime"][:10])
        next_start = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        late = r["kafka_ts"].astimezone(dt.timezone.utc) >= next_start
        w = want.setdefault(day, [0, 0, 0, 0])
        w[0] += 1
        w[1] += late
        w[2] += r["charge"] if late else 0
        w[3] += r["charge"]
    got = {r["stat_date"]: [r["n_records"], r["n_late"], r["late_sum"], r["day_total"]] for r in rows_of(topic.late_charge_updates(spark, d))}
    assert got == want
    assert any(w[1] for w in want.values())


def test_charge_text_to_int(spark, case):
    d, lines = case
    want = {}
    for r in brute.distinct(lines):
        o = brute.parse(r["value"])
        if o is not None and o.get("oper") == "opcharge":
            want[(r["partition"], r["offset"])] = (o.get("charge"), brute.strict_int(o.get("charge")))
    got = {(r["partition"], r["offset"]): (r["charge_text"], r["charge"]) for r in rows_of(topic.charge_text_to_int(spark, d))}
    assert got == want


def test_schema_drift(spark, case):
    d, lines = case
    want = {}
    for r in brute.distinct(lines):
        v = r["value"]
        o = brute.parse(v)
        if v is None:
            shape = "null"
        elif v.strip(" \t\r\n\f\v") == "":
            shape = "blank"
        elif o is None:
            shape = "not_object"
        else:
            shape = "object"
        k = (shape, o.get("tbl") if o else None, o.get("oper") if o else None, bool(v and "Logtbl" in v))
        want[k] = want.get(k, 0) + 1
    got = {(r["shape"], r["tbl"], r["oper"], r["marked"]): r["n"] for r in rows_of(topic.schema_drift_report(spark, d))}
    assert got == want


def test_sessions_cross_hours_and_exact_gap(spark):
    from chargestream.operators.analytics import sessions

    # Made-up records of one user: 10:50 and 11:10 join across the hour; 11:40 is exactly 30 min later
    # (same session); 12:10:01 is more than 30 min later (new session); a charge counts toward revenue.
    rows = [("10:50:00", "log", None), ("11:10:00", "opcharge", 6), ("11:40:00", "log", None), ("12:10:01", "opcharge", 30)]
    df = spark.createDataFrame(
        [("1", "s1", "u", f"2026-03-01 {t}", oper, c) for t, oper, c in rows],
        "gid string, sid string, usid string, optime string, oper string, charge int",
    ).withColumn("event_time", F.to_timestamp(F.concat("optime", F.lit("Z")), "yyyy-MM-dd HH:mm:ssXXX"))
    got = sorted((r.n_events, r.revenue) for r in sessions(df).collect())
    assert got == [(1, 30), (3, 6)]


def test_dead_letter_summary(spark, case):
    d, lines = case
    reasons = brute.dead_letter(lines)
    marked = {}
    for r in brute.distinct(lines):
        if r["value"] and "Logtbl" in r["value"]:
            marked[(r["partition"], r["offset"])] = r["kafka_ts"]
    want, per_day = {}, {}
    for k, ts in marked.items():
        day = None if ts is None else ts.astimezone(dt.timezone.utc).date()
        per_day[day] = per_day.get(day, 0) + 1
        if k in reasons:
            g = want.setdefault((day, reasons[k]), {"lines": 0, "parts": set(), "ts": []})
            g["lines"] += 1
            g["parts"].add(k[0])
            g["ts"].append(ts)
    got = {(r["arrival_day"], r["reason"]): r for r in rows_of(topic.dead_letter_summary(spark, d))}
    assert want and set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g["route"] == ("error" if k[1] in ("not_json", "no_oper") else "opcharge")
        assert (g["lines"], g["partitions"], g["marked_lines"]) == (w["lines"], len(w["parts"]), per_day[k[0]])
        assert g["share"] == pytest.approx(w["lines"] / per_day[k[0]])
        assert (g["first_arrival"], g["last_arrival"]) == (min(w["ts"]), max(w["ts"]))


def test_wide_report_one_pass_equals_composed_report(spark, case):
    from collections import Counter

    from chargestream.plans import report

    d, _ = case
    one_pass = rows_of(report.wide_report_from_events(spark, d))
    composed = rows_of(report.wide_report_from_event_tables(spark, d))
    key = lambda r: tuple(sorted(r.items()))
    assert one_pass and Counter(map(key, one_pass)) == Counter(map(key, composed))


def test_late_day_restatements(spark, case):
    d, lines = case
    days = {}
    for r in brute.charge_records(lines):
        day = dt.date.fromisoformat(r["optime"][:10])
        ts = r["kafka_ts"]
        arrival = None if ts is None else ts.astimezone(dt.timezone.utc).date()
        late = arrival is not None and arrival > day
        g = days.setdefault(day, {"users": set(), "late_users": set(), "reported": 0, "final": 0, "by_arrival": {}})
        user = (r["gid"], r["sid"], r["usid"])
        g["users"].add("_".join(user))
        g["final"] += r["charge"]
        if late:
            g["late_users"].add("_".join(user))
            g["by_arrival"][arrival] = g["by_arrival"].get(arrival, 0) + r["charge"]
        else:
            g["reported"] += r["charge"]
    got = {r["stat_date"]: r for r in rows_of(topic.late_day_restatements(spark, d))}
    assert days and set(got) == set(days)
    for day, w in days.items():
        g = got[day]
        late = w["by_arrival"]
        assert g["rows"] == len(w["users"]) and g["rows_restated"] == len(w["late_users"])
        assert (g["reported_total"], g["final_total"]) == (w["reported"], w["final"])
        assert g["restated_amount"] == w["final"] - w["reported"]
        assert g["restatements"] == len(late)
        assert g["max_restatement"] == (max(late.values()) if late else None)
        assert g["last_restated_on"] == (max(late) if late else None)
        assert g["settled_after_days"] == ((max(late) - day).days if late else None)
