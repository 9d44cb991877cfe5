"""Click records and URL query parameters parsed from access log lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.frames import compute_once, extend, project, shape
from tillhouse.functions.text import literal, format_literals
from tillhouse.functions.times import HOUR, format_epoch_seconds
from tillhouse.functions.urls import url_decode, extract_url_host, extract_url_query
from tillhouse.operators.ranges import RangeIndex
from tillhouse.plans.lookups import with_client_location
from tillhouse.plans.screening import to_validated_messages
from tillhouse.schemas import WIDE_CLICK
from tillhouse.sources.access_log import EXTENDED_HEADERS, parse_lines, split_lines

# The query parameters whose values are URLs themselves.
URL_PARAMETERS = ("g", "r")

# The server logs missing values as a dash.
_FIELD_EXPRESSIONS = {
    "uid": "nullif(uid, '-')",
    "ip": "nullif(address, '-')",
    "logname": "nullif(logname, '-')",
    "requestTime": "logged",
    "requestMethod": "method",
    "requestUrl": "url",
    "requestProtocol": "protocol",
    "queryString": extract_url_query("url"),
    "responseStatus": "status",
    "responseBodyBytes": "IF(bytes = '-', '0', bytes)",
    "referer": "nullif(referer, '-')",
    "userAgent": "nullif(agent, '-')",
    "cookie": "nullif(cookie, '-')",
    "addr": "nullif(addr, '-')",
}
EXTENDED_FIELDS = tuple(_FIELD_EXPRESSIONS)


def status_and_time_columns(
    time_zone: str = "UTC", legacy: bool = False
) -> dict[str, str]:
    """Return the status and request time expressions. Legacy mode leaves the status at 0 and reads 12:xx as 00:xx."""
    epoch_seconds = (
        f"second - IF(substr(logged, 13, 2) = '12', {12 * HOUR}, 0)"
        if legacy
        else "second"
    )
    return {
        "responseStatus": "0" if legacy else "status",
        "requestDateTime": format_epoch_seconds(epoch_seconds, time_zone),
    }


def transform_clicks(
    messages: DataFrame,
    location_index: RangeIndex,
    time_zone: str = "UTC",
    legacy: bool = False,
) -> DataFrame:
    """Transform log lines into 14 output fields. Hits from unknown IPs are kept, with an empty province and city."""
    return to_validated_messages(
        with_client_location(parse_lines(messages), location_index, "address"),
        WIDE_CLICK,
        **_FIELD_EXPRESSIONS | status_and_time_columns(time_zone, legacy),
        referDomain=extract_url_host("referer"),
        province="client.province",
        city="client.city",
    )


def select_extended_fields(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select ``msg_id`` and the requested ``EXTENDED_FIELDS`` from split log lines."""
    if unknown := set(fields) - set(EXTENDED_FIELDS):
        raise ValueError(f"unknown log fields: {', '.join(sorted(unknown))}")
    return shape(lines, ["msg_id", *fields], **_FIELD_EXPRESSIONS)


def parse_extended_requests(
    messages: DataFrame, fields: Sequence[str] = EXTENDED_FIELDS
) -> DataFrame:
    """Parse extended-format log lines into ``msg_id`` and ``fields``, dropping malformed lines."""
    return select_extended_fields(
        split_lines(messages, EXTENDED_HEADERS).filter("well_formed"), fields
    )


def query_parameters(hits: DataFrame, name: str | None = None) -> DataFrame:
    """Return one row per hit and query parameter, optionally filtered to the parameter ``name``.

    A repeated parameter keeps its last value. Deduplicating within the row avoids shuffling every
    parameter of every request.
    """
    split_queries = project(
        hits.filter("query IS NOT NULL"), "msg_id", pieces="reverse(split(query, '&'))"
    )
    with_names = compute_once(
        split_queries,
        names="transform(pieces, piece -> substring_index(piece, '=', 1))",
    )
    parameters = extend(
        with_names, param_name="explode(array_remove(array_distinct(names), ''))"
    )
    if name is not None:
        parameters = parameters.filter(f"param_name = {literal(name)}")
    key_value_pair = (
        "element_at(pieces, CAST(array_position(names, param_name) AS int))"
    )
    encoded = extend(
        parameters, encoded=f"substr({key_value_pair}, length(param_name) + 2)"
    )
    decoded = project(
        encoded, "msg_id", "param_name", param_value=url_decode("encoded")
    )
    is_url_param = f"param_name IN ({format_literals(URL_PARAMETERS)})"
    return extend(
        decoded,
        target_host=f"IF({is_url_param}, {extract_url_host('param_value')}, NULL)",
    )
