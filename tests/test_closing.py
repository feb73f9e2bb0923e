"""Booked revenue against a plain loop, for any split of the topic into runs."""

import datetime as dt
import os
import tempfile

import pytest

from chargestream.plans import closing
from chargestream.sources import read_event_lines
from tests import brute
from tests.conftest import rows_of


def booked_by_hand(lines, open_hours):
    days = {}
    for r in brute.charge_records(lines):
        day = brute.event_time(r["optime"]).date()
        close = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1, hours=open_hours)
        late = r["kafka_ts"] >= close
        sums = days.setdefault((r["gid"], r["kafka_ts"].date() if late else day), [0, 0, 0, 0])
        sums[2 if late else 0] += r["charge"]
        sums[1] += late
        sums[3] += r["charge"]
    return {k: tuple(v) for k, v in days.items()}


@pytest.mark.parametrize(("tables", "open_hours"), [("sf0.001", 24), ("odd", 0)])
def test_booked_days_equal_a_loop_in_one_run_or_several(spark, data_dir, tables, open_hours):
    lines = read_event_lines(spark, os.path.join(data_dir, tables))
    want = booked_by_hand(rows_of(lines), open_hours)
    assert any(v[1] for v in want.values())
    once, parts = tempfile.mkdtemp(), tempfile.mkdtemp()
    runs = [(once, lines), (once, lines), (parts, lines.where("offset % 3 = 0")), (parts, lines.where("offset % 3 < 2")), (parts, lines)]
    got = [{(r[0], r[1]): tuple(r)[2:] for r in closing.close_revenue(spark, part, root, open_hours).collect()} for root, part in runs]
    assert got[0] == got[1] == got[4] == want
