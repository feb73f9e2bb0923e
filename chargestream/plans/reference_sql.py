"""Reference SQL (DuckDB dialect) stating what the store and topic-health queries return.

Each constant is written against views named after the tables
(``charge_store``, ``active_store``, ``reg_store``, ``active_changes``,
``store_catalog``, ``event_lines``) and is used by the tests to check the
Spark plans.  Queries that parse event JSON have no entry here: DuckDB's
JSON reader is strict, while event messages use lenient JSON.
"""

# A yyyy-MM-dd text as a date, NULL when it is not exactly a valid date in that form.
def _date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"


# Row key of a daily row up to its last '.': the user's row key.
def _user(x: str) -> str:
    return f"regexp_replace({x}, '\\.[^.]*$', '')"


def _long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN try_cast({x} AS BIGINT) END"


KEYED_LOOKUP_DEFAULT_SQL = f"""
SELECT k.ROW1, coalesce({_long('c.sumcharge')}, 0) AS sumcharge, c.ROW1 IS NOT NULL AS found
FROM (SELECT DISTINCT ROW1 FROM active_store) k LEFT JOIN charge_store c ON c.ROW1 = k.ROW1
"""

EPOCH_DECISECONDS_SQL = """
SELECT ROW1, optime,
       CAST((epoch_ms(ts) - CASE WHEN substr(optime, 12, 2) = '12' THEN 43200000 ELSE 0 END) // 100 AS BIGINT) AS epoch_ds,
       CAST(epoch_ms(ts) // 100 AS BIGINT) AS epoch_ds_24h
FROM (SELECT *, CASE WHEN regexp_full_match(optime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(optime, '%Y-%m-%d %H:%M:%S') END AS ts
      FROM charge_store)
"""

DAY_OF_OPTIME_SQL = f"""
SELECT ROW1, split_part(optime, ' ', 1) AS day_text, {_date("split_part(optime, ' ', 1)")} AS stat_date
FROM active_store
"""

RETENTION_DAYS_SQL = f"""
SELECT a.ROW1, a.optime AS active_optime, r.optime AS reg_optime,
       CAST({_date('left(a.optime, 10)')} - {_date('left(r.optime, 10)')} AS INTEGER) AS days_since_reg
FROM active_store a JOIN reg_store r ON r.ROW1 = {_user('a.ROW1')}
"""


def _wide_report_sql(always_default: bool) -> str:
    def cell(c: str) -> str:
        return "'-1'" if always_default else f"coalesce(c.{c}, '-1')"

    return f"""
SELECT l.ROW1 AS l_row1, coalesce(c.sumcharge, '0') AS c_sumcharge, coalesce(c.maxchargetime, '-1') AS c_maxchargetime,
       {cell('charge')} AS c_charge, {cell('optime')} AS c_optime, {cell('deviceId')} AS c_deviceid,
       l.level AS l_level, l.channelid AS l_channelid, l.deviceId AS l_deviceid, l.account AS l_account, l.optime AS l_optime,
       r.maxregtime AS r_maxregtime, r.channelid AS r_channelid, r.deviceId AS r_deviceid, r.account AS r_account,
       r.ip AS r_ip, r.optime AS r_optime,
       CAST({_date('left(l.optime, 10)')} - {_date('left(r.optime, 10)')} AS INTEGER) AS days_since_reg
FROM active_store l JOIN reg_store r ON r.ROW1 = {_user('l.ROW1')}
LEFT JOIN charge_store c ON c.ROW1 = l.ROW1
"""


WIDE_REPORT_SQL = _wide_report_sql(True)
WIDE_REPORT_SOFT_DEFAULTS_SQL = _wide_report_sql(False)

_LATEST_CHANGE = """
SELECT * FROM active_changes QUALIFY row_number() OVER (PARTITION BY ROW1 ORDER BY seq DESC) = 1
"""

ACTIVE_UPSERT_SQL = f"""
WITH c AS ({_LATEST_CHANGE})
SELECT coalesce(s.ROW1, c.ROW1) AS ROW1,
       CASE WHEN c.ROW1 IS NOT NULL THEN c.level ELSE s.level END AS level,
       CASE WHEN c.ROW1 IS NOT NULL THEN c.channelid ELSE s.channelid END AS channelid,
       CASE WHEN c.ROW1 IS NOT NULL THEN c.deviceId ELSE s.deviceId END AS deviceId,
       CASE WHEN c.ROW1 IS NOT NULL THEN c.account ELSE s.account END AS account,
       CASE WHEN c.ROW1 IS NOT NULL THEN c.optime ELSE s.optime END AS optime
FROM active_store s FULL OUTER JOIN c ON s.ROW1 = c.ROW1
"""

UPSERT_LEVEL_OPTIME_SQL = f"""
WITH c AS ({_LATEST_CHANGE})
SELECT coalesce(s.ROW1, c.ROW1) AS ROW1,
       CASE WHEN c.ROW1 IS NOT NULL THEN c.level ELSE s.level END AS level,
       s.channelid, s.deviceId, s.account,
       CASE WHEN c.ROW1 IS NOT NULL THEN c.optime ELSE s.optime END AS optime
FROM active_store s FULL OUTER JOIN c ON s.ROW1 = c.ROW1
"""

AFFECTED_ROW_COUNTS_SQL = """
WITH j AS (SELECT t.ROW1 AS tk, c.ROW1 AS ck
           FROM (SELECT DISTINCT ROW1 FROM active_store) t
           FULL OUTER JOIN (SELECT DISTINCT ROW1 FROM active_changes) c ON t.ROW1 = c.ROW1)
SELECT 'inserted' AS action, count(*) FILTER (WHERE tk IS NULL) AS n FROM j
UNION ALL SELECT 'updated', count(*) FILTER (WHERE tk IS NOT NULL AND ck IS NOT NULL) FROM j
UNION ALL SELECT 'kept', count(*) FILTER (WHERE ck IS NULL) FROM j
UNION ALL SELECT 'deleted', CAST(0 AS BIGINT)
"""

DELETE_BEFORE_CUTOFF_SQL = f"""
SELECT * FROM charge_store
WHERE NOT coalesce({_date("regexp_extract(ROW1, '[^.]*$')")} < DATE '2026-03-08', false)
"""

DELETE_LOADTEST_USERS_SQL = f"""
SELECT c.* FROM charge_store c
WHERE NOT EXISTS (SELECT 1 FROM reg_store r WHERE r.account = 'loadtest_bot' AND r.ROW1 = {_user('c.ROW1')})
"""

TABLES_EXIST_SQL = """
SELECT n.table_name,
       EXISTS (SELECT 1 FROM store_catalog k WHERE k.TABLE_NAME = n.table_name) AS "exists",
       NOT EXISTS (SELECT 1 FROM store_catalog k WHERE k.TABLE_NAME = n.table_name) AS created
FROM (VALUES ('stat_charge'), ('STAT_CHARGE'), ('stat_charge_active_reg'), ('stat_request'), ('"stat_request"'), ('stat_daily'))
     AS n(table_name)
"""

TABLES_PER_SCHEMA_SQL = """
SELECT TABLE_SCHEM AS schema, count(DISTINCT TABLE_NAME) AS n_tables, count(COLUMN_NAME) AS n_columns
FROM store_catalog GROUP BY TABLE_SCHEM
"""

REPORT_TABLE_COLUMNS_SQL = """
SELECT COLUMN_NAME, ORDINAL_POSITION, COLUMN_FAMILY, DATA_TYPE FROM store_catalog
WHERE TABLE_NAME = 'stat_charge_active_reg' AND COLUMN_NAME IS NOT NULL
"""

SHARED_DEVICES_SQL = f"""
SELECT deviceId, count(DISTINCT u) AS n_users, count(DISTINCT acc) AS n_accounts, count(DISTINCT d) AS n_days,
       min(d) AS first_seen, max(d) AS last_seen
FROM (SELECT deviceId, {_user('ROW1')} AS u, nullif(account, '') AS acc, left(optime, 10) AS d
      FROM active_store WHERE deviceId IS NOT NULL AND deviceId <> '')
GROUP BY deviceId HAVING count(DISTINCT u) >= 2
"""

RETENTION_COHORTS_SQL = f"""
WITH r AS (SELECT ROW1 AS u, {_date('left(optime, 10)')} AS cohort_date FROM reg_store),
     r2 AS (SELECT * FROM r WHERE cohort_date IS NOT NULL),
     sizes AS (SELECT cohort_date, count(DISTINCT u) AS cohort_size FROM r2 GROUP BY cohort_date),
     a AS (SELECT DISTINCT {_user('ROW1')} AS u, {_date('left(optime, 10)')} AS d FROM active_store),
     j AS (SELECT r2.cohort_date, r2.u, CAST(a.d - r2.cohort_date AS INTEGER) AS day_n
           FROM r2 JOIN a ON a.u = r2.u WHERE a.d IS NOT NULL)
SELECT j.cohort_date, j.day_n, s.cohort_size, count(DISTINCT j.u) AS retained,
       count(DISTINCT j.u) / s.cohort_size AS rate
FROM j JOIN sizes s ON s.cohort_date = j.cohort_date
WHERE j.day_n >= 0
GROUP BY j.cohort_date, j.day_n, s.cohort_size
"""

REVENUE_BY_CHANNEL_SQL = f"""
WITH amt AS (SELECT {_user('ROW1')} AS u, CAST(sum(coalesce({_long('sumcharge')}, 0)) AS BIGINT) AS amount
             FROM charge_store GROUP BY 1),
     paid AS (SELECT r.channelid AS channel, count(*) FILTER (WHERE amount > 0) AS payers,
                     CAST(sum(amount) AS BIGINT) AS revenue
              FROM amt LEFT JOIN reg_store r ON r.ROW1 = amt.u GROUP BY 1),
     reg AS (SELECT channelid AS channel, count(*) AS registered FROM reg_store GROUP BY 1)
SELECT coalesce(reg.channel, paid.channel) AS channel, coalesce(registered, 0) AS registered,
       coalesce(payers, 0) AS payers, coalesce(revenue, 0) AS revenue,
       CASE WHEN coalesce(payers, 0) > 0 THEN coalesce(revenue, 0) / payers END AS arppu
FROM reg FULL OUTER JOIN paid ON reg.channel IS NOT DISTINCT FROM paid.channel
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT coalesce(value, '')) = 1 AND count(DISTINCT value IS NULL) = 1 AS same_value
FROM event_lines GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""

PARTITION_SKEW_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM event_lines),
     k AS (SELECT topic, "partition", key, count(*) AS kn FROM r WHERE key IS NOT NULL GROUP BY ALL),
     base AS (SELECT topic, "partition", count(*) AS n, min("offset") AS mn, max("offset") AS mx,
                     count(*) FILTER (WHERE key IS NULL) AS null_keys FROM r GROUP BY ALL),
     nk AS (SELECT topic, "partition", count(*) AS n_keys FROM k GROUP BY ALL),
     tk AS (SELECT topic, "partition", key AS top_key, kn FROM k
            QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY kn DESC, key) = 1)
SELECT b.topic, b."partition", b.n, b.mn AS min_offset, b.mx AS max_offset, b.mx - b.mn + 1 - b.n AS holes,
       coalesce(nk.n_keys, 0) AS n_keys, b.null_keys, tk.top_key, tk.kn / b.n AS top_share
FROM base b LEFT JOIN nk ON nk.topic = b.topic AND nk."partition" = b."partition"
LEFT JOIN tk ON tk.topic = b.topic AND tk."partition" = b."partition"
"""
