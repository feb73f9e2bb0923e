import datetime as dt

from chargestream.functions import (
    epoch_deciseconds,
    field,
    has_field,
    is_event_time,
    is_object,
    java_string_hash,
    masked_java_hash,
    parse_object,
    route,
    strict_int,
    strict_long,
    user_part,
    days_between,
    first_token,
    text_date,
)
from tests.brute import masked_hash, java_hash, parse, route as brute_route


def test_java_hash_matches_known_and_reference(spark):
    texts = ["4_rtt_eee", "", "a", "é", "😀", "中文_s1_ü", "x" * 300, "1_s001_lt-0000001", "Aa", "BB"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.h, r.s) for r in df.select("t", masked_java_hash("t").alias("h"), java_string_hash("t").alias("s")).collect()}
    assert got["4_rtt_eee"][0] == 92150637
    assert got[""][0] == 0
    assert got["Aa"] == got["BB"]  # the classic Java collision
    for t in texts:
        signed = java_hash(t) - (1 << 32 if java_hash(t) >= 1 << 31 else 0)
        assert got[t] == (masked_hash(t), signed), t


def test_strict_int_refuses_what_a_strict_parser_refuses(spark):
    cases = {"5": 5, "+5": 5, "-5": -5, " 5 ": None, "5.0": None, "abc": None, "": None,
             "2147483647": 2147483647, "2147483648": None, "-2147483648": -2147483648, "007": 7, None: None, "1e3": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", strict_int("t").alias("v")).collect()}
    assert got == cases
    big = spark.createDataFrame([("2147483648",), ("9223372036854775808",)], "t string")
    assert [r.v for r in big.select(strict_long("t").alias("v")).collect()] == [2147483648, None]


# Made-up event messages covering the lenient and broken forms the router must handle.
ROUTE_CASES = [
    '{"oper":null}', '{"a":1}', "not json", "[1]", '[{"oper":"log"}]', "", "   ",
    '{"oper":"log"} tail', '{oper:"reg"}', "{'oper':'request'}", '{"oper":5}', '{"oper":"Opcharge"}',
    '{"oper":"opcharge"', "Logtbl|request|1_s1_u|2026-03-01 00:00:00", '{"oper":"opcharge","x":{"y":[1,2]}}',
]


def test_route_truth_table_matches_reference_parser(spark):
    df = spark.createDataFrame([(v,) for v in ROUTE_CASES], "value string")
    out = df.select("value", route(parse_object("value")).alias("r"), is_object(parse_object("value")).alias("o"))
    for r in out.collect():
        assert r.r == brute_route(parse(r.value)), r.value
        assert r.o == (parse(r.value) is not None), r.value


def test_missing_field_differs_from_null(spark):
    df = spark.createDataFrame([('{"oper":null}',), ('{"a":1}',), ("x",)], "value string")
    got = [tuple(r) for r in df.select(has_field(parse_object("value"), "oper"), field(parse_object("value"), "oper")).collect()]
    assert got == [(True, None), (False, None), (False, None)]


def test_numbers_arrive_as_their_text(spark):
    df = spark.createDataFrame([('{"charge":5}',), ('{"charge":5.0}',), ('{"charge":-7}',)], "value string")
    assert [r[0] for r in df.select(field(parse_object("value"), "charge")).collect()] == ["5", "5.0", "-7"]


def test_event_time_is_strict(spark):
    cases = {"2026-03-04 20:13:55": True, "2026-02-30 10:00:00": False, "2026-03-04T20:13:55": False,
             "2026/03/04 20:13:55": False, "2026-03-04": False, "2026-03-04 20:13": False, "": False, None: False,
             "2026-03-04 20:13:55 ": False, "1772655235000": False}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.ok for r in df.select("t", is_event_time("t").alias("ok")).collect()} == cases


def test_epoch_deciseconds_twelve_hour_quirk(spark):
    df = spark.createDataFrame([("2026-03-04 00:30:00",), ("2026-03-04 12:30:00",), ("2026-03-04 13:30:00",), ("bad",)], "t string")
    got = [tuple(r) for r in df.select(epoch_deciseconds("t"), epoch_deciseconds("t", twelve_hour=False)).collect()]
    base = int(dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc).timestamp()) * 10
    assert got[0] == (base + 1800 * 10, base + 1800 * 10)
    assert got[1] == (base + 1800 * 10, base + 45000 * 10)
    assert got[2] == (base + 48600 * 10, base + 48600 * 10)
    assert got[3] == (None, None)


def test_epoch_deciseconds_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("2026-03-04 00:00:00",)], "t string")
        assert df.select(epoch_deciseconds("t", twelve_hour=False)).first()[0] == 17725824000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_user_part_and_days(spark):
    df = spark.createDataFrame(
        [("1|a_b_c.2026-03-04", "2026-03-04 10:00:00", "2026-03-01 23:59:59"),
         ("1|a_b.c_d.2026-03-04", "2026/03/04 10:00:00", "2026-03-01"),
         ("noday", None, "2026-03-01")],
        "k string, l string, r string",
    )
    got = [tuple(x) for x in df.select(user_part("k"), days_between("l", "r"), first_token("l"), text_date(first_token("l"))).collect()]
    assert got[0] == ("1|a_b_c", 3, "2026-03-04", dt.date(2026, 3, 4))
    assert got[1] == ("1|a_b.c_d", None, "2026/03/04", None)
    assert got[2] == ("noday", None, None, None)


def test_oper_prefilter_keeps_escaped_and_quoted_charges(spark):
    from chargestream.operators.records import charge_records

    # Made-up messages: the same charge written plainly, with an escaped oper,
    # with single quotes and unquoted names, and two that are not charges.
    values = [
        '{"tbl":"Logtbl","oper":"opcharge","gid":"1","sid":"s1","usid":"u1","optime":"2026-03-01 10:00:00","charge":"6"}',
        '{"tbl":"Logtbl","oper":"op\\u0063harge","gid":"1","sid":"s1","usid":"u2","optime":"2026-03-01 10:00:00","charge":"6"}',
        "{tbl:'Logtbl',oper:'opcharge',gid:'1',sid:'s1',usid:'u3',optime:'2026-03-01 10:00:00',charge:'6'}",
        '{"tbl":"Logtbl","oper":"log","gid":"1","sid":"s1","usid":"u4","optime":"2026-03-01 10:00:00","charge":"6"}',
        '{"tbl":"Logtbl","oper":"Opcharge","gid":"1","sid":"s1","usid":"u5","optime":"2026-03-01 10:00:00","charge":"6"}',
    ]
    rows = [("t", 0, i, dt.datetime(2026, 3, 1, 11), None, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "topic string, partition int, offset long, kafka_ts timestamp, key string, value string")
    got = sorted(r.usid for r in charge_records(lines).select("usid").collect())
    assert got == ["u1", "u2", "u3"]


def test_utc_date_ignores_session_time_zone(spark):
    from chargestream.functions import utc_date

    df = spark.sql(
        "SELECT TIMESTAMP_LTZ'2026-03-01 23:30:00 UTC' AS t UNION ALL SELECT TIMESTAMP_LTZ'2026-03-02 00:30:00 UTC'"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = sorted(r.d for r in df.select(utc_date("t").alias("d")).collect())
            assert got == [dt.date(2026, 3, 1), dt.date(2026, 3, 2)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
