"""Store and topic-health queries against their DuckDB reference SQL."""

import math
import os

import duckdb
import pytest

from chargestream.plans import analytics, charges, report, stores, topic
from chargestream.plans import reference_sql as ref

TABLES = ["event_lines", "charge_store", "active_store", "reg_store", "active_changes", "store_catalog"]

PAIRS = {
    "keyed_lookup_default": (charges.keyed_lookup_default, ref.KEYED_LOOKUP_DEFAULT_SQL),
    "epoch_deciseconds": (charges.epoch_deciseconds_query, ref.EPOCH_DECISECONDS_SQL),
    "day_of_optime": (stores.day_of_optime, ref.DAY_OF_OPTIME_SQL),
    "retention_days": (stores.retention_days, ref.RETENTION_DAYS_SQL),
    "wide_report": (report.wide_report_from_stores, ref.WIDE_REPORT_SQL),
    "wide_report_soft_defaults": (report.wide_report_soft_defaults, ref.WIDE_REPORT_SOFT_DEFAULTS_SQL),
    "active_upsert": (stores.active_upsert, ref.ACTIVE_UPSERT_SQL),
    "upsert_partial_columns": (stores.upsert_partial_columns, ref.UPSERT_LEVEL_OPTIME_SQL),
    "affected_row_counts": (stores.affected_row_counts, ref.AFFECTED_ROW_COUNTS_SQL),
    "delete_by_predicate": (stores.delete_by_predicate, ref.DELETE_BEFORE_CUTOFF_SQL),
    "delete_by_keys": (stores.delete_by_keys, ref.DELETE_LOADTEST_USERS_SQL),
    "create_if_absent": (stores.create_if_absent, ref.TABLES_EXIST_SQL),
    "distinct_table_count": (stores.distinct_table_count, ref.TABLES_PER_SCHEMA_SQL),
    "catalog_table_columns": (stores.catalog_table_columns, ref.REPORT_TABLE_COLUMNS_SQL),
    "device_sharing_report": (stores.device_sharing_report, ref.SHARED_DEVICES_SQL),
    "retention_cohort_matrix": (analytics.retention_cohort_matrix, ref.RETENTION_COHORTS_SQL),
    "revenue_by_channel": (analytics.revenue_by_channel, ref.REVENUE_BY_CHANNEL_SQL),
    "duplicate_delivery_report": (topic.duplicate_delivery_report, ref.DUPLICATE_DELIVERIES_SQL),
    "partition_skew_report": (topic.partition_skew_report, ref.PARTITION_SKEW_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, data_dir, dataset, name):
    fn, sql = PAIRS[name]
    d = os.path.join(data_dir, dataset)
    got = sorted((tuple(_norm(v) for v in r) for r in fn(spark, d).collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck_rows(d, sql)), key=_key)
    assert len(got) == len(want)
    assert got == want
