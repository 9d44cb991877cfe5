"""Decoding change records from JSON messages on the CDC topic."""

from pyspark.sql import DataFrame

from tillhouse.frames import compute_once, project
from tillhouse.functions.json_text import (
    restore_number_text,
    parse_json_object,
    may_contain_fraction,
    quote_numbers,
)
from tillhouse.functions.numbers import integer

_ENVELOPE = {
    "seq": "string",
    "tableName": "string",
    "eventType": "string",
    "columns": "map<string,string>",
}


def decode_json(messages_df: DataFrame, by_offset: bool = False) -> DataFrame:
    """Decode JSON objects with ``seq``, ``tableName``, ``eventType`` and ``columns`` into change records.

    With ``by_offset``, the message ID is used as the sequence number and ``seq`` is not required.

    Most messages are parsed once. If ``columns`` does not parse as a map, the message is reparsed with
    that field as a string to distinguish a missing value from one of the wrong type.
    """
    parsed_df = compute_once(
        messages_df,
        envelope=parse_json_object("body", _ENVELOPE),
        quoted=f"IF({may_contain_fraction('body')}, {parse_json_object(quote_numbers('body'), _ENVELOPE)}.columns, NULL)",
    )
    # Parsed maps retain duplicate keys. Search in reverse so the last occurrence takes precedence.
    has_duplicate_keys = (
        "size(array_distinct(map_keys(envelope.columns))) < size(envelope.columns)"
    )
    reversed_entries_df = compute_once(
        compute_once(
            parsed_df,
            untidy=f"IF(quoted IS NOT NULL OR {has_duplicate_keys}, envelope.columns, NULL)",
        ),
        names="reverse(map_keys(untidy))",
        texts=f"""reverse(zip_with(map_values(untidy), coalesce(map_values(quoted), array()),
                                   (text, digits) -> {restore_number_text("text", "digits")}))""",
        loose=f"IF(envelope.columns IS NULL, {parse_json_object('body', dict.fromkeys(_ENVELOPE, 'string'))}, NULL)",
    )
    entry_expr = "struct(name, element_at(texts, int(array_position(names, name))))"
    decoded_expr = f"""IF(loose.columns IS NOT NULL, NULL, struct(
        {"msg_id" if by_offset else integer("envelope.seq")} AS seq,
        envelope.tableName AS src_table,
        envelope.eventType AS event_type,
        coalesce(map_from_entries(transform(array_distinct(names), name -> {entry_expr})), envelope.columns) AS cols))"""
    reason = "IF(envelope IS NULL AND loose IS NULL, 'json', 'envelope')"
    return to_change_records(
        compute_once(reversed_entries_df, decoded=decoded_expr),
        raw="body",
        reason=reason,
    )


def to_change_records(decoded_df: DataFrame, raw: str, reason: str) -> DataFrame:
    """Flatten each message's ``decoded`` struct into a change record, using arrival time as ``commit_time``."""
    is_valid = "decoded.seq IS NOT NULL AND decoded.src_table IS NOT NULL AND decoded.event_type IS NOT NULL"
    return project(
        decoded_df,
        "msg_id",
        **{
            name: f"IF({is_valid}, decoded.{name}, NULL)"
            for name in ("seq", "src_table", "event_type", "cols")
        },
        commit_time="received_at",
        reason=f"IF({is_valid}, NULL, {reason})",
        raw=f"IF({is_valid}, NULL, {raw})",
    )
