"""Business analytics over validated event records and the stores.

Every aggregate is a ``groupBy`` with partial aggregation; two-level
aggregates (per user first, then per game/day) keep hot users from
concentrating in one task.  Ranking uses a window with a ``rank <= k``
filter, which Spark plans as a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargestream.functions import user_key, user_part, strict_long, text_date
from chargestream.functions.timetext import day_text, utc_date
from chargestream.operators import records as rec
from chargestream.operators.charges import LATEST_ORDER, latest_order
from chargestream.scratch import stored

BIG = "bigint"


def _with_user(df: DataFrame) -> DataFrame:
    return df.withColumn("user_key", user_key("gid", "sid", "usid"))


def is_valid_charge():
    return (F.col("oper") == "opcharge") & F.col("charge").isNotNull()


def revenue_by_server(charges: DataFrame) -> DataFrame:
    """Per gid, sid and day: revenue, distinct paying usids, charge count."""
    return charges.groupBy("gid", "sid", "stat_date").agg(
        F.sum(F.col("charge").cast(BIG)).alias("revenue"),
        F.count_distinct("usid").alias("paying_users"),
        F.count(F.lit(1)).alias("n_charges"),
    )


def daily_kpis(events: DataFrame) -> DataFrame:
    """Per gid and day: active users (log records), paying users, revenue, pay rate, ARPU.

    ``events`` are typed records of any oper.  Users are flagged per
    (gid, day, user) first, then counted per (gid, day).
    """
    per_user = _with_user(events).groupBy("gid", "stat_date", "user_key").agg(
        F.max(F.col("oper") == "log").alias("active"),
        F.max(is_valid_charge()).alias("paying"),
        F.sum(F.when(is_valid_charge(), F.col("charge").cast(BIG))).alias("rev"),
    )
    g = per_user.groupBy("gid", "stat_date").agg(
        F.count(F.when(F.col("active"), 1)).alias("active_users"),
        F.count(F.when(F.col("paying"), 1)).alias("paying_users"),
        F.coalesce(F.sum("rev"), F.lit(0).cast(BIG)).alias("revenue"),
        F.count(F.when(F.col("active") & F.col("paying"), 1)).alias("_both"),
    )
    active = F.col("active_users")
    return g.where((active > 0) | (F.col("paying_users") > 0)).select(
        "gid",
        "stat_date",
        "active_users",
        "paying_users",
        "revenue",
        F.when(active > 0, F.col("_both") / active).alias("pay_rate"),
        F.when(active > 0, F.col("revenue") / active).alias("arpu"),
    )


def approx_paying_users(charges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct paying users per gid and day (HyperLogLog++)."""
    return _with_user(charges).groupBy("gid", "stat_date").agg(
        F.approx_count_distinct("user_key", rsd).cast("double").alias("payers")
    )


def top_spenders(charges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest daily total per day; ties by user text ascending."""
    per = _with_user(charges).groupBy("stat_date", "user_key").agg(
        F.sum(F.col("charge").cast(BIG)).alias("total"), F.count(F.lit(1)).alias("n_charges")
    )
    w = Window.partitionBy("stat_date").orderBy(F.col("total").desc(), F.col("user_key").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("stat_date", "rank", "user_key", "total", "n_charges")
    )


def charge_quantiles(charges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of single charges per gid (rank error about 1/accuracy)."""
    q = F.percentile_approx("charge", [0.5, 0.9, 0.99], accuracy)
    return charges.groupBy("gid").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "gid", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users sending at least ``min_share`` of all records (exact counts via partial aggregation)."""
    users = _with_user(events)
    total = users.select(F.count(F.lit(1))).scalar()
    per = users.groupBy("user_key").agg(F.count(F.lit(1)).alias("n_records"))
    return per.select("user_key", "n_records", (F.col("n_records") / total).alias("share")).where(
        F.col("share") >= min_share
    )


def new_vs_returning(charges: DataFrame) -> DataFrame:
    """Per day: first-time and returning payers and their revenue."""
    per = _with_user(charges).groupBy("user_key", "stat_date").agg(F.sum(F.col("charge").cast(BIG)).alias("rev"))
    first = per.groupBy("user_key").agg(F.min("stat_date").alias("first_day"))
    j = per.join(first, "user_key")
    new = F.col("stat_date") == F.col("first_day")
    return j.groupBy("stat_date").agg(
        F.count(F.when(new, 1)).alias("new_payers"),
        F.count(F.when(~new, 1)).alias("returning_payers"),
        F.coalesce(F.sum(F.when(new, F.col("rev"))), F.lit(0).cast(BIG)).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~new, F.col("rev"))), F.lit(0).cast(BIG)).alias("returning_revenue"),
    )


def price_point_mix(charges: DataFrame) -> DataFrame:
    """Per gid and charge amount: purchases, distinct users, revenue, share of the gid's revenue."""
    per = _with_user(charges).groupBy("gid", "charge").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_key").alias("users"),
        F.sum(F.col("charge").cast(BIG)).alias("revenue"),
    )
    gid_total = per.groupBy("gid").agg(F.sum("revenue").alias("_gt"))
    return per.join(gid_total, "gid").select(
        "gid", "charge", "n", "users", "revenue", F.when(F.col("_gt") != 0, F.col("revenue") / F.col("_gt")).alias("share")
    )


def level_progress(events: DataFrame) -> DataFrame:
    """Per user and day: min and max level, gain from the earliest to the latest record, count."""
    lv = events.withColumn(
        "level", F.when(F.col("level_text").rlike(r"\A[0-9]+\z"), F.col("level_text").try_cast("int"))
    ).where(F.col("level").isNotNull())
    return _with_user(lv).groupBy("user_key", "stat_date").agg(
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
        (F.max_by("level", latest_order()) - F.min_by("level", latest_order())).alias("gain"),
        F.count(F.lit(1)).alias("n"),
    )


def revenue_by_level(events: DataFrame, bucket_chars: int = 16) -> DataFrame:
    """Charges, payers and revenue per gid and the level that the user had when paying.

    ``events`` holds activity and charge records.  A charge takes the level of
    the user's last level record before it; NULL when there is none.  As in
    :func:`charges.running_totals`, a user's records are split into buckets of
    event time (16 characters: one minute): a window finds the last level
    inside the bucket, and one over the user's buckets the last level before
    it, so a user who sends a third of all records is not one task.
    """
    is_charge = (F.col("oper") == rec.CHARGE_OPER) & F.col("charge").isNotNull()
    level = F.when((F.col("oper") != rec.CHARGE_OPER) & F.col("level_text").rlike(r"\A[0-9]+\z"), F.col("level_text").try_cast("int"))
    rows = _with_user(events).select(
        "user_key", F.substring("optime", 1, bucket_chars).alias("bucket"), *LATEST_ORDER, "gid",
        level.alias("level"), F.when(is_charge, F.col("charge")).alias("charge"),
    )
    rows = stored(rows.where("level is not null or charge is not null"), "levels-and-charges")
    last = F.max_by("level", F.when(F.col("level").isNotNull(), latest_order())).alias("last")
    earlier = Window.partitionBy("user_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("user_key", "bucket").agg(last).select(
        "user_key", "bucket", F.last("last", ignorenulls=True).over(earlier).alias("before")
    )
    inside = Window.partitionBy("user_key", "bucket").orderBy(*LATEST_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    reached = rows.withColumn("reached", F.last("level", ignorenulls=True).over(inside)).where("charge is not null")
    found = reached.join(before, ["user_key", "bucket"]).withColumn("level", F.coalesce("reached", "before"))
    return found.groupBy("gid", "level").agg(
        F.count(F.lit(1)).alias("n_charges"),
        F.count_distinct("user_key").alias("payers"),
        F.sum(F.col("charge").cast("bigint")).alias("revenue"),
    )


def request_actions(events: DataFrame) -> DataFrame:
    """Per gid, day and act: requests and distinct requesting users."""
    return _with_user(events).groupBy("gid", "stat_date", "act").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_key").alias("users")
    )


def lifetime_charges(charges: DataFrame) -> DataFrame:
    """Lifetime totals per user: total, count, paying days, first and last day, largest charge, devices."""
    return _with_user(charges).groupBy("user_key").agg(
        F.sum(F.col("charge").cast(BIG)).alias("total"),
        F.count(F.lit(1)).alias("n_charges"),
        F.count_distinct("stat_date").alias("paying_days"),
        F.min("stat_date").alias("first_day"),
        F.max("stat_date").alias("last_day"),
        F.max("charge").alias("max_charge"),
        F.count_distinct("deviceId").alias("devices"),
    )


def sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per user: a new session starts after more than ``gap_seconds`` without records.

    Two phases, so one very active user never lands in a single task:

    1. events are split by user and event hour; within each hour, a gap of
       more than ``gap_seconds`` starts a new segment, and segments are
       aggregated (start, end, count, revenue);
    2. per user, consecutive segments (a few per hour) are merged when the
       gap between one's end and the next one's start is at most
       ``gap_seconds``.

    Segments never straddle a longer gap, so merging them gives exactly the
    sessions a single ordered pass over each user's events would give.
    """
    e = _with_user(events).select(
        "user_key",
        F.unix_seconds("event_time").alias("t"),
        F.date_trunc("hour", "event_time").alias("bucket"),
        F.when(is_valid_charge(), F.col("charge").cast(BIG)).alias("rev"),
    )
    in_bucket = Window.partitionBy("user_key", "bucket").orderBy("t")
    starts = F.coalesce(F.col("t") - F.lag("t").over(in_bucket) > gap_seconds, F.lit(True)).cast("int")
    seg_id = F.sum("starts").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    segs = (
        e.withColumn("starts", starts)
        .withColumn("seg", seg_id)
        .groupBy("user_key", "bucket", "seg")
        .agg(
            F.min("t").alias("s"),
            F.max("t").alias("e"),
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("rev"), F.lit(0).cast(BIG)).alias("rev"),
        )
    )
    per_user = Window.partitionBy("user_key").orderBy("s", "e")
    new_session = F.coalesce(F.col("s") - F.lag("e").over(per_user) > gap_seconds, F.lit(True)).cast("int")
    merged = (
        segs.withColumn("starts", new_session)
        .withColumn("sid", F.sum("starts").over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("user_key", "sid")
        .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n_events"), F.sum("rev").alias("revenue"))
    )
    return merged.select(
        "user_key",
        F.timestamp_seconds("s").alias("session_start"),
        F.timestamp_seconds("e").alias("session_end"),
        F.col("n_events").cast(BIG).alias("n_events"),
        F.col("revenue").cast(BIG).alias("revenue"),
    )


def first_charge_after_registration(reg: DataFrame, charges: DataFrame) -> DataFrame:
    """Per registered user: first valid charge, days from registration to it, count and total."""
    from chargestream.functions import salted_row_key

    per = _with_user(charges).groupBy("user_key").agg(
        F.min("optime").alias("first_charge_time"),
        F.min_by("charge", F.struct("optime", "kafka_ts", "partition", "offset")).alias("first_charge"),
        F.count(F.lit(1)).alias("n_charges"),
        F.sum(F.col("charge").cast(BIG)).alias("total"),
    )
    per = per.withColumn("ROW1", salted_row_key("user_key")).drop("user_key")
    j = reg.select("ROW1", F.col("optime").alias("reg_optime")).join(per, "ROW1", "left")
    return j.select(
        "ROW1",
        "reg_optime",
        "first_charge_time",
        "first_charge",
        F.datediff(text_date(day_text("first_charge_time")), text_date(day_text("reg_optime"))).alias("days_to_first"),
        F.coalesce("n_charges", F.lit(0).cast(BIG)).alias("n_charges"),
        F.coalesce("total", F.lit(0).cast(BIG)).alias("total"),
    )


def retention_cohorts(reg: DataFrame, active: DataFrame) -> DataFrame:
    """Share of each registration-day cohort active exactly n days after registering."""
    r = reg.select(F.col("ROW1").alias("user"), text_date(day_text("optime")).alias("cohort_date")).where(
        F.col("cohort_date").isNotNull()
    )
    sizes = r.groupBy("cohort_date").agg(F.count_distinct("user").alias("cohort_size"))
    a = (
        active.select(user_part("ROW1").alias("user"), text_date(day_text("optime")).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    j = r.join(a, "user").withColumn("day_n", F.datediff("day", "cohort_date")).where(F.col("day_n") >= 0)
    g = j.groupBy("cohort_date", "day_n").agg(F.count_distinct("user").alias("retained"))
    return g.join(sizes, "cohort_date").select(
        "cohort_date", "day_n", "cohort_size", "retained", (F.col("retained") / F.col("cohort_size")).alias("rate")
    )


def revenue_by_channel(charge: DataFrame, reg: DataFrame) -> DataFrame:
    """Stored revenue, payers and registered users per registration channel (NULL its own group)."""
    amounts = charge.select(
        user_part("ROW1").alias("user"), F.coalesce(strict_long("sumcharge"), F.lit(0).cast(BIG)).alias("amount")
    )
    per_user = amounts.groupBy("user").agg(F.sum("amount").alias("amount"))
    r = reg.select(F.col("ROW1").alias("user"), F.col("channelid").alias("channel"))
    paid = per_user.join(r, "user", "left").groupBy("channel").agg(
        F.count(F.when(F.col("amount") > 0, 1)).alias("payers"), F.sum("amount").alias("revenue")
    )
    registered = r.groupBy("channel").agg(F.count(F.lit(1)).alias("registered"))
    j = registered.alias("g").join(paid.alias("p"), F.col("g.channel").eqNullSafe(F.col("p.channel")), "full_outer")
    payers = F.coalesce(F.col("payers"), F.lit(0).cast(BIG))
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast(BIG))
    return j.select(
        F.coalesce(F.col("g.channel"), F.col("p.channel")).alias("channel"),
        F.coalesce(F.col("registered"), F.lit(0).cast(BIG)).alias("registered"),
        payers.alias("payers"),
        revenue.alias("revenue"),
        F.when(payers > 0, revenue / payers).alias("arppu"),
    )


def day_restatements(charges: DataFrame) -> DataFrame:
    """How often, and by how much, late charges restated each event day's reported total.

    A day's total is first reported when the day ends (UTC); every later
    arrival day that brings more of its valid charges restates it once.
    ``charges`` are valid charge records (:func:`records.charge_records`).
    A record without an arrival time counts as on time.

    Columns: stat_date, rows (user rows of the day), reported_total (sum of
    charges that arrived by the end of the day), final_total, restatements
    (later arrival days that changed it), rows_restated (user rows that got
    late charges), restated_amount (final minus reported),
    max_restatement (largest change made on one arrival day),
    last_restated_on and settled_after_days (days from the event day to the
    last restatement; NULL when never restated).

    Charges are summed per day, user and arrival day with partial
    aggregation; the window that follows holds at most one row per arrival
    day of one user and day, so a hot user stays a small partition.
    """
    arrival = utc_date("kafka_ts")
    per_user = charges.groupBy(
        "stat_date", user_key("gid", "sid", "usid").alias("user"), arrival.alias("arrival_day")
    ).agg(F.sum(F.col("charge").cast(BIG)).alias("amount"))
    late = F.coalesce(F.col("arrival_day") > F.col("stat_date"), F.lit(False))
    w = Window.partitionBy("stat_date", "user")
    marked = per_user.select(
        "*",
        late.alias("late"),
        F.row_number().over(w.orderBy(F.col("arrival_day").asc_nulls_first())).alias("_nth"),
        F.min(F.when(late, F.col("arrival_day"))).over(w).alias("_first_late"),
    )
    per_arrival = marked.groupBy("stat_date", "arrival_day", "late").agg(
        F.sum("amount").alias("amount"),
        F.count(F.when(F.col("_nth") == 1, 1)).alias("new_rows"),
        F.count(F.when(F.col("arrival_day") == F.col("_first_late"), 1)).alias("restated_rows"),
    )
    is_late = F.col("late")
    out = per_arrival.groupBy("stat_date").agg(
        F.sum("new_rows").alias("rows"),
        F.coalesce(F.sum(F.when(~is_late, F.col("amount"))), F.lit(0).cast(BIG)).alias("reported_total"),
        F.sum("amount").alias("final_total"),
        F.count(F.when(is_late, 1)).alias("restatements"),
        F.sum("restated_rows").alias("rows_restated"),
        F.coalesce(F.sum(F.when(is_late, F.col("amount"))), F.lit(0).cast(BIG)).alias("restated_amount"),
        F.max(F.when(is_late, F.col("amount"))).alias("max_restatement"),
        F.max(F.when(is_late, F.col("arrival_day"))).alias("last_restated_on"),
    )
    return out.withColumn("settled_after_days", F.datediff("last_restated_on", "stat_date"))
