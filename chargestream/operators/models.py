"""Simple predictive models over charges and activity, trained and scored on Spark.

* Revenue forecast: a per-game least-squares trend over daily revenue
  (days without charges count as 0), fitted in closed form from grouped
  sums, with a prediction interval from the residual variance.  One
  ``groupBy`` per game; no model object leaves the cluster.
* Churn and charge propensity: one row per user and active day, from the
  topic and the stored activity and registrations, gives per-user features at
  a cutoff day and a label from the following ``horizon`` days.  A logistic
  regression trained with ``pyspark.ml`` (distributed L-BFGS) is then applied
  to features at the latest day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargestream.functions import day_text, text_date, user_key, user_part, utc_date

Z95 = 1.959963984540054  # two-sided 95 % normal quantile


def happened(events: DataFrame) -> DataFrame:
    """Events dated no later than the day they arrived; a wrong clock would otherwise set "today"."""
    return events.where(F.col("stat_date") <= utc_date("kafka_ts"))


def daily_revenue_series(charges: DataFrame) -> DataFrame:
    """Revenue per gid and day, with every day between a gid's first and last charge day (0 when none)."""
    daily = charges.groupBy("gid", "stat_date").agg(F.sum(F.col("charge").cast("bigint")).alias("revenue"))
    span = daily.groupBy("gid").agg(F.min("stat_date").alias("d0"), F.max("stat_date").alias("d1"))
    days = span.select("gid", "d0", F.explode(F.sequence("d0", "d1")).alias("stat_date"))
    return days.join(daily, ["gid", "stat_date"], "left").select(
        "gid", "stat_date", F.datediff("stat_date", "d0").alias("x"), F.coalesce("revenue", F.lit(0)).cast("double").alias("y")
    )


def revenue_forecast(charges: DataFrame, horizon: int = 7, z: float = Z95) -> DataFrame:
    """Forecast of daily revenue per gid for ``horizon`` days after the last day with any charge."""
    s = daily_revenue_series(charges)
    last_day = charges.select(F.max("stat_date")).scalar()
    g = s.groupBy("gid").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.min("stat_date").alias("d0"),
    )
    n, sx, sy, sxx, sxy, syy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy", "syy"))
    sxx_c = sxx - sx * sx / n
    slope = F.when(sxx_c > 0, (sxy - sx * sy / n) / sxx_c).otherwise(F.lit(0.0))
    intercept = (sy - slope * sx) / n
    sse = F.greatest(syy - intercept * sy - slope * sxy, F.lit(0.0))
    sigma = F.when(n > 2, F.sqrt(sse / (n - 2)))
    fit = g.select("gid", "d0", "n", (sx / n).alias("xbar"), sxx_c.alias("sxx_c"), slope.alias("slope"),
                   intercept.alias("intercept"), sigma.alias("sigma"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    day = F.date_add(last_day, F.col("h"))
    x = F.datediff(day, F.col("d0")).cast("double")
    point = F.col("intercept") + F.col("slope") * x
    se = F.col("sigma") * F.sqrt(
        1 + 1 / F.col("n") + F.when(F.col("sxx_c") > 0, (x - F.col("xbar")) ** 2 / F.col("sxx_c")).otherwise(F.lit(0.0))
    )
    return ahead.select(
        "gid",
        day.alias("stat_date"),
        F.col("h").alias("days_ahead"),
        point.alias("forecast"),
        (point - z * se).alias("lower"),
        (point + z * se).alias("upper"),
        F.col("n").cast("bigint").alias("n_days"),
    )


FEATURES = [
    "events_7d",
    "events_30d",
    "active_days_7d",
    "active_days_30d",
    "days_since_event",
    "charges_30d",
    "revenue_30d",
    "days_since_charge",
    "tenure_days",
]


def user_days(events: DataFrame, active: DataFrame, registered: DataFrame) -> DataFrame:
    """One row per user and active day: ``user_key, stat_date, n_events, n_charges, revenue``.

    Days known only from the stores (``ROW1`` of daily activity, ``ROW1`` and
    ``optime`` of registrations) have no events.  Rows without a day are left out.
    """
    is_charge = (F.col("oper") == "opcharge") & F.col("charge").isNotNull()
    sent = happened(events).groupBy(user_key("gid", "sid", "usid").alias("user_key"), "stat_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(is_charge, 1)).alias("n_charges"),
        F.coalesce(F.sum(F.when(is_charge, F.col("charge").cast("bigint"))), F.lit(0)).alias("revenue"),
    )

    def kept(user, day):
        none = F.lit(0).cast("bigint")
        key = user.substr(F.instr(user, "|") + 1, F.length(user))  # without the salt
        return key.alias("user_key"), day.alias("stat_date"), none.alias("n_events"), none.alias("n_charges"), none.alias("revenue")

    played = active.select(*kept(user_part("ROW1"), text_date(F.substring_index("ROW1", ".", -1))))
    joined = registered.select(*kept(F.col("ROW1"), text_date(day_text("optime"))))
    rows = sent.unionByName(played).unionByName(joined).where("user_key IS NOT NULL AND stat_date IS NOT NULL")
    return rows.groupBy("user_key", "stat_date").agg(*[F.sum(c).alias(c) for c in ("n_events", "n_charges", "revenue")])


def last_event_day(days: DataFrame):
    return days.where("n_events > 0").select(F.max("stat_date")).scalar()


def user_features(days: DataFrame, cutoff) -> DataFrame:
    """Per-user features from rows of :func:`user_days` on or before ``cutoff`` (a date Column)."""
    age = F.datediff(cutoff, F.col("stat_date"))
    never = 10_000

    def recent(column: str, n: int):
        return F.sum(F.when(age < n, F.col(column)).otherwise(0)).cast("double")

    return days.where(F.col("stat_date") <= cutoff).groupBy("user_key").agg(
        recent("n_events", 7).alias("events_7d"),
        recent("n_events", 30).alias("events_30d"),
        F.count(F.when(age < 7, 1)).cast("double").alias("active_days_7d"),
        F.count(F.when(age < 30, 1)).cast("double").alias("active_days_30d"),
        F.min(age).cast("double").alias("days_since_event"),
        recent("n_charges", 30).alias("charges_30d"),
        recent("revenue", 30).alias("revenue_30d"),
        F.coalesce(F.min(F.when(F.col("n_charges") > 0, age)), F.lit(never)).cast("double").alias("days_since_charge"),
        F.max(age).cast("double").alias("tenure_days"),
        F.max((F.col("n_charges") > 0).cast("int")).alias("ever_paid"),
    )


def label_window(days: DataFrame, cutoff, horizon: int, condition) -> DataFrame:
    """Users with a day that meets ``condition`` in the ``horizon`` days after ``cutoff``."""
    after = days.where((F.col("stat_date") > cutoff) & (F.col("stat_date") <= F.date_add(cutoff, horizon)) & condition)
    return after.select("user_key").distinct().withColumn("hit", F.lit(1.0))


def fit_and_score(train: DataFrame, score: DataFrame, label: str) -> DataFrame:
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01),
        ]
    )
    model = pipe.fit(train)
    return model.transform(score).withColumn("p", vector_to_array("probability")[1])


def churn_flags(days: DataFrame, horizon: int = 7, threshold: float = 0.5) -> DataFrame:
    """Paying users likely to have no activity in the next ``horizon`` days.

    Trained on features at ``last day - horizon`` with the label "no record
    in the following ``horizon`` days", scored on features at the last day.
    """
    last_day = last_event_day(days)
    cutoff = F.date_sub(last_day, horizon)
    stayed = label_window(days, cutoff, horizon, F.lit(True))
    train = (
        user_features(days, cutoff).where(F.col("ever_paid") == 1)
        .join(stayed, "user_key", "left")
        .withColumn("churned", F.when(F.col("hit").isNull(), 1.0).otherwise(0.0))
    )
    current = user_features(days, last_day).where(F.col("ever_paid") == 1)
    scored = fit_and_score(train, current, "churned")
    return scored.select(
        "user_key", "days_since_event", "revenue_30d", F.col("p").alias("churn_probability"),
        (F.col("p") >= threshold).alias("flagged"),
    )


def charge_propensity(days: DataFrame, horizon: int = 7) -> DataFrame:
    """Chance that each user active in the last 30 days charges in the next ``horizon`` days."""
    last_day = last_event_day(days)
    cutoff = F.date_sub(last_day, horizon)
    charged = label_window(days, cutoff, horizon, F.col("n_charges") > 0)
    train = (
        user_features(days, cutoff).where(F.col("active_days_30d") > 0)
        .join(charged, "user_key", "left")
        .withColumn("charged", F.coalesce(F.col("hit"), F.lit(0.0)))
    )
    current = user_features(days, last_day).where(F.col("active_days_30d") > 0)
    scored = fit_and_score(train, current, "charged")
    return scored.select("user_key", "events_7d", "charges_30d", F.col("p").alias("propensity"))
