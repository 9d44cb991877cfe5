"""Tests for scalar functions on hand-picked edge cases. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest

from tests.support import evaluate_expression
from tillhouse.functions import json_text, numbers, places, times, urls
from tillhouse.functions.text import literal, lower_ascii

CASES = {
    "integer": (
        numbers.integer("text", "int"),
        {"+7": 7, "007": 7, "-2147483648": -(2**31), "2147483648": None},
    ),
    "no integer": (
        numbers.integer("text"),
        dict.fromkeys([" 3", "3\n", "1.0", "٣", "", "-"]),
    ),
    "decimal": (
        numbers.decimal("text"),
        {
            "-1.50": -1.5,
            "3": 3.0,
            "1.": None,
            ".5": None,
            "1e3": None,
            "NaN": None,
            "1,299.00": None,
            "": None,
        },
    ),
    "plain id": (
        numbers.parse_canonical_id("text"),
        {"7": 7, "0": 0, "007": None, "+7": None, "9" * 20: None, None: None},
    ),
    "time text": (
        times.parse_timestamp("text"),
        {
            "1970-01-02 00:00:01": 86401,
            "2024-03-10 02:30:00": 1710037800,
            "2023-02-29 00:00:00": None,
            "0000-00-00 00:00:00": None,
            "2024-03-10 24:00:00": None,
            "2024-3-10 02:30:00": None,
        },
    ),
    "log time": (
        times.format_epoch_seconds(times.parse_log_time("text")),
        {
            "05/Sep/2010:12:27:50 +0200": "2010-09-05 10:27:50",
            "31/Dec/2023:23:45:00 -0330": "2024-01-01 03:15:00",
            "10/Mar/2024:02:30:00 +0000": "2024-03-10 02:30:00",
            "31/Feb/2010:15:27:50 +0200": None,
            "05/sep/2010:12:27:50 +0200": None,
            "05/Sep/2010:12:27:50": None,
        },
    ),
    "epoch millis in a zone": (
        times.format_epoch_seconds(
            f"{times.parse_epoch_millis('text')} div 1000", "Asia/Shanghai"
        ),
        {"1704067200999": "2024-01-01 08:00:00", "-1": None, "253402300800000": None},
    ),
    "day": (
        times.epoch_to_date("bigint(text)"),
        {"-1": date(1969, 12, 31), "86399": date(1970, 1, 1)},
    ),
    "week": (
        times.truncate_to_week("bigint(text)"),
        {"1710115199": date(2024, 3, 4), "1710115200": date(2024, 3, 11)},
    ),
    "hour": (
        times.truncate_to_hour("bigint(text)"),
        {"-1": datetime(1969, 12, 31, 23)},
    ),
    "host": (
        urls.extract_url_host("text"),
        {
            "HTTPS://Seek.Test": "Seek.Test",
            "http://me:word@a.test:8080/x@y": "a.test",
            "app+x://a.test?q=a|b": "a.test",
            "http://[::1]:80#top": "[::1]",
            "https://": None,
            "/list?to=http://a.test": None,
        },
    ),
    "path": (urls.extract_url_path("text"), {"/a?b#c": "/a", "/a#b?c": "/a", "?x": ""}),
    "query": (
        urls.extract_url_query("text"),
        {"/a?b?c#d": "b?c", "/a#b?c": None, "/a?": "", "/a": None},
    ),
    "parameter": (
        urls.extract_query_parameter("text", "kw"),
        {
            "kw=a&kw=b+%2B=": "b +=",
            "kw=a&kw": "",
            "kw2=a&akw=b": None,
            "kw=%E4%B8%AD%FF": "中\ufffd",
            "kw=%+1": None,
        },
    ),
    "address": (
        places.parse_ipv4("text"),
        {
            "255.255.255.255": 2**32 - 1,
            "010.0.0.1": 167772161,
            "1.2.3.256": None,
            "1.2.3": None,
            "1.2.3.4:80": None,
        },
    ),
    "place": (
        f"array({places.extract_province('text')}, {places.extract_city('text')})",
        {
            "广东省深圳市": ["广东省", "深圳市"],
            "北京市海淀区": ["北京市", "海淀区"],
            "上海市": ["上海", ""],
            "广东省": ["广东省", ""],
            "广西南宁市青秀区": ["广西南宁市", "青秀区"],
            "甲省省乙": ["甲省", ""],
            "美国": ["美国", ""],
            "市": ["", ""],
            None: ["", ""],
        },
    ),
    "object": (
        f"{json_text.parse_json_object('text', {'a': 'string'})}.a",
        {
            ' {"a": 3} ': "3",
            '{"a":1,"a":2}': "2",
            '{"a": [1, "x"]}': '[1,"x"]',
            '{"A":1}': None,
            '{"a":1} more': None,
            '{"a":1},{"a":2}': None,
            '{"a":1}] more': None,
            '[{"a":1}]': None,
            "{'a':1}": None,
            '{"a":1,"b":NaN}': None,
            '{"a":1,}': None,
        },
    ),
    "list": (
        json_text.parse_json_array("text"),
        {'[1,"b"]': ["1", "b"], "[]": [], '["a"': None, '["a"]]': None, "{}": None},
    ),
    "lower case": (lower_ascii("text"), {"AÉz": "aÉz"}),
    "literal": (f"concat(text, {literal('''it's \\d''')})", {"": "it's \\d"}),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_scalar_function_returns_expected_values(spark, name, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expression, expected = CASES[name]
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(session, expression, list(expected)),
                strict=True,
            )
        )
        == expected
    )


def test_to_json_line_sorts_keys_and_omits_nulls(spark):
    df = spark.sql("SELECT 1 AS b, '' AS a, CAST(NULL AS string) AS c, '中/\"' AS Z")
    assert (
        df.selectExpr(json_text.to_json_line(df.columns)).first()[0]
        == '{"Z":"中/\\"","a":"","b":1}'
    )


def test_timestamps_without_offset_default_to_utc():
    assert (
        times.to_epoch_seconds("1970-01-02")
        == times.to_epoch_seconds("1970-01-02 08:00:00+08:00")
        == 86400
    )
