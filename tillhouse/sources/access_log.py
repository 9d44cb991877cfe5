"""Parsing of web server access logs.

The line format is ``user address logname [time] "request" status bytes`` followed by quoted request headers;
note that the user comes first. A *hit* is a line with the standard headers and a valid timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.frames import compute_once, extend, project
from tillhouse.functions.text import literal, regex_full_match
from tillhouse.functions.times import parse_log_time
from tillhouse.functions.urls import extract_url_path, extract_url_query

SHOP_HOST = "www.mall.example"

STANDARD_HEADERS = ("referer", "agent")
EXTENDED_HEADERS = (*STANDARD_HEADERS, "cookie", "addr")

# Patterns for the text before the request, the text after it, and the contents of a quoted field.
_CLIENT_AND_TIME = r"\S+ \S+ \S+ \[[^\]]+\] "
_RESPONSE = r" [0-9]{3} (?:[0-9]+|-) "
_QUOTED_TEXT = r'(?:[^"\\]++|\\.)*+'

# Cannot occur in any segment: quoted fields have no unescaped quotes, and the timestamp is followed by a space.
_SEPARATOR = '  ]"'
_ID = "[1-9][0-9]{0,17}"


def split_lines(
    messages_df: DataFrame, headers: Sequence[str] = STANDARD_HEADERS
) -> DataFrame:
    """Add a ``well_formed`` flag and a column per field and header. Parsed columns are null for malformed lines."""
    tokenized_df = compute_once(
        _with_parts(messages_df, len(headers)),
        _client="split(_parts[0], ' ', 4)",
        _request="split(_parts[1], ' ')",
    )
    is_valid_request = "size(_request) = 3 AND NOT array_contains(_request, '')"
    return project(
        tokenized_df,
        *messages_df.columns,
        well_formed="_parts IS NOT NULL",
        uid="_client[0]",
        address="_client[1]",
        logname="_client[2]",
        logged="substr(substring_index(_client[3], ']', 1), 2)",
        method=f"IF({is_valid_request}, _request[0], NULL)",
        url=f"IF({is_valid_request}, _request[1], NULL)",
        protocol=f"IF({is_valid_request}, _request[2], NULL)",
        status="int(substr(_parts[2], 2, 3))",
        bytes="rtrim(substr(_parts[2], 6))",
        **{header: f"_parts[{3 + 2 * index}]" for index, header in enumerate(headers)},
    )


def _with_parts(messages_df: DataFrame, header_count: int) -> DataFrame:
    """Add ``_parts``, the alternating unquoted and quoted segments of a well-formed line.

    In almost all lines, quotes appear only as field delimiters. Splitting on them and validating only
    the short unquoted segments is about three times as fast as a full-line regex, which is used
    as a fallback for lines with extra or escaped quotes.
    """
    unquoted_patterns = [_CLIENT_AND_TIME, _RESPONSE, *[" "] * (header_count - 1), ""]
    segment_count = 2 * len(unquoted_patterns) - 1
    segments = [f"_cuts[{index}]" for index in range(segment_count)]
    quote, backslash = literal('"'), literal("\\")

    use_fast_path = " AND ".join(
        [
            f"size(_cuts) = {segment_count}",
            *(f"NOT endswith({segment}, {backslash})" for segment in segments[1::2]),
        ]
    )
    is_well_formed = regex_full_match(
        f"concat_ws({quote}, {', '.join(segments[::2])})", '"'.join(unquoted_patterns)
    )

    line_pattern = "(?s)" + f'"({_QUOTED_TEXT})"'.join(
        f"({pattern})" for pattern in unquoted_patterns
    )
    replacement = _SEPARATOR.join(
        f"${group_number}" for group_number in range(1, segment_count + 1)
    )
    delimited_expr = f"regexp_replace(log_line, {literal(rf'\A{line_pattern}\z')}, {literal(replacement)})"
    parts_expr = f"""CASE WHEN size(_cuts) < {segment_count} THEN NULL
                     WHEN {use_fast_path} THEN IF({is_well_formed}, _cuts, NULL)
                     WHEN {regex_full_match("log_line", line_pattern)} THEN split({delimited_expr}, {literal(_SEPARATOR)}) END"""
    return compute_once(
        extend(messages_df, _cuts=f"split(log_line, {quote})"), _parts=parts_expr
    )


def parse_lines(messages_df: DataFrame) -> DataFrame:
    """Apply ``split_lines``, parse the timestamp into ``second``, and set ``reason`` and ``raw`` for invalid lines."""
    parsed_df = compute_once(split_lines(messages_df), second=parse_log_time("logged"))
    reason = (
        "CASE WHEN NOT well_formed THEN 'format' WHEN second IS NULL THEN 'time' END"
    )
    return extend(parsed_df, reason=reason, raw="IF(second IS NULL, log_line, NULL)")


def hits(messages_df: DataFrame) -> DataFrame:
    """Return hits with derived columns for traffic analysis.

    ``visitor`` is the user, or the client address for guests. ``userId`` is set if the user is signed in,
    and ``goodsId`` if the hit is a successful GET of a goods page.
    """
    return extend(
        compute_once(
            parse_lines(messages_df).filter("second IS NOT NULL"),
            path=extract_url_path("url"),
        ),
        visitor="IF(uid = '-', address, uid)",
        userId=_extract_id("u", "uid"),
        goodsId=f"IF(method = 'GET' AND status < 400, {_extract_id('/goods/', 'path')}, NULL)",
        query=extract_url_query("url"),
    )


def goods_views(messages_df: DataFrame) -> DataFrame:
    """Return the hits that are goods page views."""
    return hits(messages_df.filter("contains(log_line, 'GET /goods/')")).filter(
        "goodsId IS NOT NULL"
    )


def _extract_id(prefix: str, column: str) -> str:
    return f"IF({regex_full_match(column, prefix + _ID)}, bigint(substr({column}, {len(prefix) + 1})), NULL)"
