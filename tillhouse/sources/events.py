"""Parsing of add-to-cart and review events from JSON messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.frames import compute_once, project
from tillhouse.functions.json_text import (
    restore_number_text,
    parse_json_object,
    may_contain_fraction,
    quote_numbers,
)
from tillhouse.functions.numbers import integer
from tillhouse.functions.times import parse_epoch_millis

CART_FIELDS = ("goodsId", "userId", "count", "guid", "addTime", "ip")
REVIEW_FIELDS = (
    "userId",
    "userName",
    "orderGoodsId",
    "starScore",
    "comments",
    "assetsViedoJSON",
    "goodsId",
    "timestamp",
)


def with_json_fields(
    df: DataFrame, column: str, field_names: Sequence[str]
) -> DataFrame:
    """Add a ``json`` struct of the given fields as strings, or null if ``column`` is not a JSON object.

    Producers quote numbers inconsistently, so every field is read as a string and validated later.
    """
    schema = dict.fromkeys(field_names, "string")
    parsed_expr = parse_json_object(column, schema)
    quoted_expr = parse_json_object(quote_numbers(column), schema)
    restored_fields = ", ".join(
        f"{restore_number_text(f'plain.{name}', f'quoted.{name}')} AS `{name}`"
        for name in field_names
    )
    merge_lambda = (
        f"(plain, quoted) -> IF(plain IS NULL, NULL, struct({restored_fields}))"
    )
    merged_expr = (
        f"zip_with(array({parsed_expr}), array({quoted_expr}), {merge_lambda})[0]"
    )
    return compute_once(
        df, json=f"IF({may_contain_fraction(column)}, {merged_expr}, {parsed_expr})"
    )


def parse_carts(messages_df: DataFrame) -> DataFrame:
    """Parse the six cart fields, with ``addTime`` in epoch milliseconds, and set ``reason`` for invalid rows."""
    typed_exprs = {
        "count": integer("json.count", "int"),
        "addTime": parse_epoch_millis("json.addTime"),
    }
    return _parse(
        messages_df,
        CART_FIELDS,
        typed_exprs,
        "addTime IS NULL OR (count IS NULL AND json.count IS NOT NULL)",
    )


def parse_reviews(messages_df: DataFrame) -> DataFrame:
    """Parse the eight review fields, with ``timestamp`` in epoch milliseconds, and set ``reason`` for invalid rows."""
    typed_exprs = {
        "starScore": integer("json.starScore", "int"),
        "timestamp": parse_epoch_millis("json.timestamp"),
    }
    return _parse(
        messages_df,
        REVIEW_FIELDS,
        typed_exprs,
        "starScore IS NULL OR timestamp IS NULL",
    )


def _parse(
    messages_df: DataFrame,
    field_names: Sequence[str],
    typed_exprs: dict[str, str],
    reject_condition: str,
) -> DataFrame:
    string_exprs = {
        name: f"json.{name}" for name in field_names if name not in typed_exprs
    }
    parsed_df = compute_once(
        with_json_fields(messages_df, "body", field_names), **typed_exprs
    )
    reason = (
        f"CASE WHEN json IS NULL THEN 'json' WHEN {reject_condition} THEN 'number' END"
    )
    raw = f"IF(json IS NULL OR {reject_condition}, body, NULL)"
    return project(
        parsed_df,
        "msg_id",
        "received_at",
        *typed_exprs,
        **string_exprs,
        reason=reason,
        raw=raw,
    )
