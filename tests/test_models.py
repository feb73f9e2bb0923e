"""Models: the trend forecast against numpy least squares; classifiers by held-out AUC."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from chargestream.operators import models
from chargestream.operators import records as rec
from chargestream.sources import read_event_lines, read_table


def test_forecast_matches_least_squares(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    charges = rec.charge_records(read_event_lines(spark, d))
    series = {}
    for r in models.daily_revenue_series(charges).collect():
        series.setdefault(r.gid, []).append((r.x, r.y))
    last = charges.select(F.max("stat_date")).first()[0]
    got = models.revenue_forecast(charges).collect()
    assert len(got) == 7 * len(series)
    d0 = {r.gid: r.d0 for r in charges.groupBy("gid").agg(F.min("stat_date").alias("d0")).collect()}
    for r in got:
        xs, ys = map(np.array, zip(*sorted(series[r.gid])))
        assert len(xs) == (max(xs) + 1)  # every day present, zeros filled
        slope, intercept = np.polyfit(xs, ys, 1) if len(xs) > 1 else (0.0, ys[0])
        x = (r.stat_date - d0[r.gid]).days
        assert r.stat_date == last + dt.timedelta(days=r.days_ahead)
        assert r.forecast == pytest.approx(intercept + slope * x, rel=1e-6, abs=1e-6)
        if len(xs) > 2:
            assert r.lower < r.forecast < r.upper


@pytest.mark.parametrize("kind", ["propensity", "churn"])
def test_classifiers_beat_chance_on_held_out_users(spark, data_dir, kind):
    d = os.path.join(data_dir, "sf0.1")
    ev = rec.typed_events(read_event_lines(spark, d))
    days = models.user_days(ev, read_table(spark, d, "active_store"), read_table(spark, d, "reg_store")).cache()
    last = days.where("n_events > 0").select(F.max("stat_date")).first()[0]
    cutoff = F.date_sub(F.lit(last), 7)
    if kind == "propensity":
        hits = models.label_window(days, cutoff, 7, F.col("n_charges") > 0)
        df = models.user_features(days, cutoff).where("active_days_30d > 0").join(hits, "user_key", "left")
        df = df.withColumn("label", F.coalesce("hit", F.lit(0.0)))
    else:
        hits = models.label_window(days, cutoff, 7, F.lit(True))
        df = models.user_features(days, cutoff).where("ever_paid = 1").join(hits, "user_key", "left")
        df = df.withColumn("label", F.when(F.col("hit").isNull(), 1.0).otherwise(0.0))
    train, test = df.randomSplit([0.7, 0.3], seed=7)
    scored = models.fit_and_score(train, test, "label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    assert auc > 0.7


def test_user_days_join_topic_and_stores_and_ignore_future_dates(spark):
    # Invented users and times; one record is dated years after it arrived.
    events = spark.sql("""
        SELECT '1' gid, 's' sid, u usid, oper, charge, date(day) stat_date, timestamp'2026-03-05 12:00:00' kafka_ts FROM VALUES
          ('a', 'opcharge', 6, '2026-03-05'), ('a', 'opcharge', 4, '2026-03-05'), ('a', 'log', NULL, '2026-03-05'),
          ('b', 'log', NULL, '2031-01-01') AS t(u, oper, charge, day)""")
    active = spark.sql("SELECT * FROM VALUES ('7|1_s_a.2026-03-05'), ('7|1_s_a.2026-03-04'), (NULL) AS t(ROW1)")
    registered = spark.sql("SELECT * FROM VALUES ('7|1_s_a', '2026-01-02 03:04:05'), ('8|1_s_b', NULL) AS t(ROW1, optime)")
    got = sorted((r[0], str(r[1]), *r[2:]) for r in models.user_days(events, active, registered).collect())
    assert got == [("1_s_a", "2026-01-02", 0, 0, 0), ("1_s_a", "2026-03-04", 0, 0, 0), ("1_s_a", "2026-03-05", 3, 2, 10)]
