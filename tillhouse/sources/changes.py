"""Routing, validation and type casting for change data capture (CDC) records.

A record is *valid* if its key and, except for deletes, all its numeric fields parse as their declared
numeric types. A *change* is a valid insert, update or delete.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.frames import compute_once, extend
from tillhouse.functions.numbers import DECIMAL_PATTERN, integer, number_pattern
from tillhouse.functions.text import (
    case_when,
    literal,
    format_literals,
    regex_full_match,
)
from tillhouse.schemas import SOURCE_TABLES, SourceTable

CHANGE_EVENTS = ("insert", "update", "delete")

# A record's fields as two arrays sorted by name, since maps cannot be compared or used as grouping keys.
_ENTRIES = "coalesce(sort_array(map_entries(cols)), array())"
FIELD_LISTS = {"field_names": f"{_ENTRIES}.key", "field_values": f"{_ENTRIES}.value"}

# Patterns for numbers short enough that they cannot overflow their type.
_SAFE_NUMBER_PATTERNS = {
    "int": r"[+-]?[0-9]{1,9}",
    "bigint": r"[+-]?[0-9]{1,18}",
    "double": DECIMAL_PATTERN,
}


def with_standard_names(df: DataFrame, source_tables: Mapping[str, str]) -> DataFrame:
    """Map source database table names to standard names. Unrecognized tables map to null."""
    if not source_tables:
        return df
    name_mapping = {
        source_tables.get(table.name, table.name): literal(table.name)
        for table in SOURCE_TABLES
    }
    return extend(df, src_table=case_when("src_table", name_mapping))


def as_decoded(df: DataFrame) -> DataFrame:
    """Add null message columns so that records needing no decoding match the decoded schema."""
    return extend(
        df,
        msg_id="CAST(NULL AS bigint)",
        reason="CAST(NULL AS string)",
        raw="CAST(NULL AS string)",
    )


def record_predicate(tables: Iterable[SourceTable], events: Sequence[str] = ()) -> str:
    """Build a predicate that matches ``tables`` and, if given, ``events``. Names must match exactly."""
    table_predicate = (
        f"src_table IN ({format_literals(table.name for table in tables)})"
    )
    return (
        f"({table_predicate} AND event_type IN ({format_literals(events)}))"
        if events
        else table_predicate
    )


def route(
    df: DataFrame, tables: Iterable[SourceTable], events: Sequence[str] = ()
) -> DataFrame:
    """Return the records that match ``record_predicate``."""
    return df.filter(record_predicate(tables, events))


def field_by_table(fields: Mapping[str, str]) -> str:
    """Build an expression for the string value of the field that ``fields`` specifies for the record's table."""
    return f"cols[{case_when('src_table', {table: literal(field) for table, field in fields.items()})}]"


def row_key(*tables: SourceTable) -> str:
    """Build an expression for the integer primary key of a record from any of ``tables``."""
    return integer(field_by_table({table.name: table.key for table in tables}))


def with_validity(df: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Add the validity flag ``sound``, which is false for records outside ``tables``."""
    numeric_checks = {}
    for table in tables:
        if _is_wide(table):
            predicate = f"{record_predicate([table])} AND ({_numeric_check_fast(table)} OR {_numeric_check_fallback(table)})"
            numeric_checks[table.name] = f"_{table.name}"
            df = compute_once(df, **{f"_{table.name}": predicate})
        else:
            numeric_checks[table.name] = _numeric_check(table)
    is_valid = f"{row_key(*tables)} IS NOT NULL AND (event_type = 'delete' OR {case_when('src_table', numeric_checks)} IS TRUE)"
    return compute_once(df, sound=is_valid).drop(
        *(f"_{table.name}" for table in tables)
    )


def filter_valid_records(
    df: DataFrame, tables: Sequence[SourceTable], events: Sequence[str] = CHANGE_EVENTS
) -> DataFrame:
    """Return the valid records for ``tables`` and ``events`` (inserts, updates and deletes by default)."""
    return (
        with_validity(route(df, tables, events), tables).filter("sound").drop("sound")
    )


def keyed_changes(df: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Return the changes for ``tables``, with the integer primary key in ``row_key``."""
    return extend(filter_valid_records(df, tables), row_key=row_key(*tables))


def field_text(table: SourceTable, name: str) -> str:
    """Build an expression for a field's string value. For wide tables, try the field's schema position first."""
    if not _is_wide(table):
        return f"cols['{name}']"
    index = list(table.fields).index(name)
    return f"IF(get(map_keys(cols), {index}) = '{name}', get(map_values(cols), {index}), cols['{name}'])"


def typed_fields(table: SourceTable) -> dict[str, str]:
    """Build expressions that cast a valid record's fields to their declared types."""
    return {
        name: f"try_cast({field_text(table, name)} AS {sql_type})"
        for name, sql_type in table.fields.items()
    }


def _is_wide(table: SourceTable) -> bool:
    """Return whether the table has enough fields for Spark's linear-time map lookups to be costly."""
    return len(table.fields) > 16


def _numeric_check(table: SourceTable) -> str:
    """Build a predicate that validates non-key numeric fields, concatenated so one regex match checks them all."""
    patterns = {
        f"cols['{name}']": number_pattern(sql_type)
        for name, sql_type in table.numbers.items()
        if name != table.key
    }
    concat_args = ", ',', ".join(patterns)
    return (
        regex_full_match(f"concat({concat_args})", ",".join(patterns.values()))
        if patterns
        else "true"
    )


def _numeric_check_fast(table: SourceTable) -> str:
    """Build a fast-path check that almost all valid records pass: fields in schema order, and short numbers."""
    field_names = list(table.fields)
    in_schema_order = f"slice(map_keys(cols), 1, {len(field_names)}) = array({format_literals(field_names)})"
    numeric_values = ", ".join(
        f"get(map_values(cols), {field_names.index(name)})" for name in table.numbers
    )
    concat_expr = f"array_join(array({numeric_values}), ',', '')"
    return f"{in_schema_order} AND {regex_full_match(concat_expr, ','.join(map(_SAFE_NUMBER_PATTERNS.get, table.numbers.values())))}"


def _numeric_check_fallback(table: SourceTable) -> str:
    """Build a fallback check that handles any record by counting valid numeric fields in its JSON representation."""
    entry_patterns = []
    for sql_type in dict.fromkeys(table.numbers.values()):
        name_pattern = "|".join(
            name for name in table.numbers if table.numbers[name] == sql_type
        )
        entry_patterns.append(f'[{{,]"(?:{name_pattern})":"{number_pattern(sql_type)}"')
    return f"regexp_count(to_json(cols), {literal('|'.join(entry_patterns))}) = {len(table.numbers)}"
