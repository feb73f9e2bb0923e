"""Analytics queries over the topic and the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.functions import user_part
from chargestream.operators import analytics as an
from chargestream.operators import graph
from chargestream.operators import records as rec
from chargestream.scratch import stored
from chargestream.sources import read_event_lines, read_table


def _charges(spark, tables_dir):
    return rec.charge_records(read_event_lines(spark, tables_dir))


def _events(spark, tables_dir, **kw):
    return rec.typed_events(read_event_lines(spark, tables_dir), **kw)


def daily_revenue_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.revenue_by_server(_charges(spark, tables_dir))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Only activity and charge events count; naming them lets the scan skip parsing the rest.
    return an.daily_kpis(_events(spark, tables_dir, opers=["log", "opcharge"]))


def approx_daily_paying_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_paying_users(_charges(spark, tables_dir))


def top_spenders_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return an.top_spenders(_charges(spark, tables_dir), k)


def charge_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.charge_quantiles(_charges(spark, tables_dir))


def heavy_hitter_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.heavy_hitters(_events(spark, tables_dir, marker=None, require_time=False))


def new_vs_returning_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.new_vs_returning(_charges(spark, tables_dir))


def charge_price_point_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.price_point_mix(_charges(spark, tables_dir))


def level_progress_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.level_progress(_events(spark, tables_dir, opers=["log", "logout", "chat"]))


def revenue_by_player_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where in the game money is spent: revenue and payers per game and level reached when paying."""
    return an.revenue_by_level(_events(spark, tables_dir, opers=["log", "logout", "chat", "opcharge"]))


def request_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.request_actions(_events(spark, tables_dir, opers=["request"]))


def user_lifetime_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.lifetime_charges(_charges(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    return an.sessions(_events(spark, tables_dir), gap_seconds)


def first_charge_after_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.first_charge_after_registration(read_table(spark, tables_dir, "reg_store"), _charges(spark, tables_dir))


def retention_cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.retention_cohorts(read_table(spark, tables_dir, "reg_store"), read_table(spark, tables_dir, "active_store"))


def revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.revenue_by_channel(read_table(spark, tables_dir, "charge_store"), read_table(spark, tables_dir, "reg_store"))


def linked_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users linked through a shared device or account, grouped transitively."""
    a = read_table(spark, tables_dir, "active_store").select(user_part("ROW1").alias("user"), "deviceId", "account")
    r = read_table(spark, tables_dir, "reg_store").select(F.col("ROW1").alias("user"), "deviceId", "account")
    rows = a.unionByName(r)

    def attr(prefix, c):
        return rows.where(F.col(c).isNotNull() & (F.col(c) != "")).select("user", F.concat(F.lit(prefix), F.col(c)).alias("attr"))

    edges = attr("device:", "deviceId").unionByName(attr("account:", "account"))
    labels = graph.components(edges, rows.select("user"))
    return graph.group_sizes(labels)


def daily_revenue_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Seven-day revenue forecast per game with 95 % prediction intervals."""
    from chargestream.operators.models import happened, revenue_forecast

    return revenue_forecast(happened(_charges(spark, tables_dir)), horizon)


def _user_days(spark, tables_dir):
    """Active days of all users, written once: features, labels and every fitting pass read them."""
    from chargestream.operators.models import user_days

    active, registered = (read_table(spark, tables_dir, t) for t in ("active_store", "reg_store"))
    return stored(user_days(_events(spark, tables_dir), active, registered), "user-days")


def payer_churn_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paying users likely to stop playing in the next seven days."""
    from chargestream.operators.models import churn_flags

    return churn_flags(_user_days(spark, tables_dir))


def payer_propensity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each recently active user charges in the next seven days."""
    from chargestream.operators.models import charge_propensity

    return charge_propensity(_user_days(spark, tables_dir))
