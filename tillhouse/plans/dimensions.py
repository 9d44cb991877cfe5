"""Dimension rows from snapshots, change records and key-value dumps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.frames import compute_once, extend, project, shape
from tillhouse.functions.json_text import to_json_line
from tillhouse.functions.numbers import format_double, parse_canonical_id, strict_cast
from tillhouse.functions.text import case_when, literal, format_literals
from tillhouse.operators.keyed import latest_per_key
from tillhouse.plans.screening import to_validated_records
from tillhouse.schemas import (
    DIMENSION_CHANGE,
    DIMENSION_KEY,
    DIMENSION_VALUES,
    DIMENSIONS,
    GOODS,
    GOODS_CATS,
    SHOP_CATS,
    Columns,
    Dimension,
    columns,
)
from tillhouse.sources.changes import (
    CHANGE_EVENTS,
    field_by_table,
    record_predicate,
    row_key,
    filter_valid_records,
    typed_fields,
    with_validity,
)
from tillhouse.sources.events import with_json_fields

DUMP_ROW = (
    columns("dim_name string, dim_key string, status string, id string")
    | DIMENSION_VALUES
)
DOCUMENT_CHANGE = columns(
    "seq bigint, dim_name string, dim_key string, action string, doc string"
)


def snapshot_rows(
    table: DataFrame, dimension: Dimension, position: int = 0
) -> DataFrame:
    """Convert a table snapshot to dimension changes at ``position``. Null numeric values default to 0."""
    fields = {
        field: column if sql_type == "string" else f"coalesce({column}, 0)"
        for (field, sql_type), column in zip(
            dimension.fields.items(), dimension.snapshot_columns, strict=True
        )
    }
    with_dim_name = extend(table, dim_name=literal(dimension.name))
    column_exprs = _common_schema_exprs(
        {dimension.name: _map_to_common_columns(dimension, fields)}, "dim_name"
    )
    return shape(
        with_dim_name,
        DIMENSION_CHANGE,
        **column_exprs,
        seq=f"{position}L",
        deleted="false",
    )


def dimension_changes(
    records: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return the valid changes to ``dimensions``. Inserts and updates upsert the full row; deletes remove it."""
    return shape(
        filter_valid_records(records, dimensions),
        DIMENSION_CHANGE,
        **_change_columns(dimensions),
    )


def transform_dimension_changes(feed: DataFrame) -> DataFrame:
    """Like ``dimension_changes`` for decoded messages, keeping ``msg_id``. Invalid or undecodable ones are rejects."""
    filtered = feed.filter(
        f"{record_predicate(DIMENSIONS, CHANGE_EVENTS)} OR reason IS NOT NULL"
    )
    validated = extend(
        with_validity(filtered, DIMENSIONS),
        reason="coalesce(reason, IF(sound, NULL, 'number'))",
    )
    source_metadata = {"position": "coalesce(seq, msg_id)", "raw": "raw"}
    return to_validated_records(
        validated,
        [*DIMENSION_CHANGE, "msg_id"],
        **_change_columns(DIMENSIONS),
        **source_metadata,
    )


def current_rows(changes: DataFrame) -> DataFrame:
    """Return the latest row per key, excluding deleted keys. ``changes`` may be in any order."""
    return (
        latest_per_key(changes, list(DIMENSION_KEY), "seq")
        .filter("NOT deleted")
        .drop("deleted")
    )


def to_source_schema(
    df: DataFrame, dimension: Dimension, *passthrough_cols: str
) -> DataFrame:
    """Convert one dimension's rows back to its source field names and types."""
    return shape(
        df,
        [*dimension.fields, *passthrough_cols],
        **_source_field_exprs(dimension, dimension.fields),
    )


def tree_nodes(df: DataFrame) -> DataFrame:
    """Return category or organisation rows as ``(tree, node, parent)``."""
    return project(
        df, tree="dim_name", node="dim_key", parent=parse_canonical_id("parentId")
    )


def encode_dump(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize dimension rows to ``passthrough_cols`` plus ``(dim_name, dim_key, doc)``. Inverse of ``decode_dump``."""
    docs = {}
    for dimension in DIMENSIONS:
        fields = _source_field_exprs(dimension, _document_types(dimension))
        docs[dimension.name] = to_json_line(fields, **fields)
    # Reformat the price, the last goods field: Spark's JSON writer may emit extra digits in scientific notation.
    reformatted = f"concat(regexp_replace({docs[GOODS.name]}, '[^:]*\\\\z', ''), {format_double('shopPrice')}, '}}')"
    docs[GOODS.name] = (
        f"IF(contains(string(shopPrice), 'E'), {reformatted}, {docs[GOODS.name]})"
    )
    return project(
        df,
        *passthrough_cols,
        "dim_name",
        dim_key="string(dim_key)",
        doc=case_when("dim_name", docs),
    )


def encode_changes(changes: DataFrame) -> DataFrame:
    """Encode dimension changes as ``DOCUMENT_CHANGE`` upserts and deletes for a key-value store."""
    action_exprs = {
        "action": "IF(deleted, 'delete', 'upsert')",
        "doc": "IF(deleted, NULL, doc)",
    }
    return shape(
        encode_dump(changes, "seq", "deleted"), DOCUMENT_CHANGE, **action_exprs
    )


def decode_dump(dump: DataFrame) -> DataFrame:
    """Parse ``(dim_name, dim_key, doc)`` into typed rows, where ``doc`` is a JSON-encoded row.

    ``status`` is ``default`` for a null document, which decodes to zeros and empty strings,
    ``rejected`` for malformed JSON or an invalid number, and otherwise ``ok``. Rejected rows have
    a ``reason`` and the original document in ``raw``.
    """
    field_names = list(
        dict.fromkeys(name for dimension in DIMENSIONS for name in dimension.fields)
    )
    filtered = dump.filter(
        f"dim_name IN ({format_literals(dimension.name for dimension in DIMENSIONS)})"
    )
    numeric_casts = {}
    validity_checks = {}
    exprs_by_dimension = {}
    for dimension in DIMENSIONS:
        types = _document_types(dimension)
        casts = {
            f"_{name}": strict_cast(f"json.{name}", sql_type)
            for name, sql_type in types.items()
            if sql_type != "string"
        }
        source_cols = {
            name: f"_{name}" if f"_{name}" in casts else f"json.{name}"
            for name in types
        }
        numeric_casts |= casts
        validity_checks[dimension.name] = " AND ".join(
            f"{column} IS NOT NULL" for column in ("json", *casts)
        )
        fields = {
            name: case_when(
                "status",
                {
                    "ok": source_cols[name],
                    "default": "''" if sql_type == "string" else "0",
                },
            )
            for name, sql_type in types.items()
        }
        exprs_by_dimension[dimension.name] = _map_to_common_columns(dimension, fields)
    status = f"CASE WHEN doc IS NULL THEN 'default' WHEN {case_when('dim_name', validity_checks)} THEN 'ok' ELSE 'rejected' END"
    validated = compute_once(
        compute_once(with_json_fields(filtered, "doc", field_names), **numeric_casts),
        status=status,
    )
    column_exprs = _common_schema_exprs(
        exprs_by_dimension, "dim_name", key_type="string"
    )
    reject_exprs = {
        "reason": "IF(status = 'rejected', IF(json IS NULL, 'json', 'number'), NULL)",
        "raw": "IF(status = 'rejected', doc, NULL)",
    }
    return shape(
        validated,
        [*DUMP_ROW, *reject_exprs],
        id=column_exprs.pop("dim_key"),
        **column_exprs,
        **reject_exprs,
    )


def _document_types(dimension: Dimension) -> Columns:
    """Return a dimension's field types in the key-value store, where ``catId`` is stored as a string."""
    return (
        {**dimension.fields, "catId": "string"}
        if dimension in (GOODS_CATS, SHOP_CATS)
        else dimension.fields
    )


def _source_field_exprs(dimension: Dimension, types: Columns) -> dict[str, str]:
    """Return expressions that read a dimension's source fields from the common schema."""
    column_mapping = {dimension.key: "dim_key", dimension.name_field: "name"}
    return {
        name: f"CAST({column_mapping.get(name, name)} AS {sql_type})"
        for name, sql_type in types.items()
    }


def _change_columns(dimensions: Sequence[Dimension]) -> dict[str, str]:
    exprs_by_dimension = {
        dimension.name: _map_to_common_columns(dimension, typed_fields(dimension))
        for dimension in dimensions
    }
    return _common_schema_exprs(exprs_by_dimension, "src_table") | {
        "dim_name": "src_table",
        "dim_key": row_key(*dimensions),
        "name": field_by_table(
            {dimension.name: dimension.name_field for dimension in dimensions}
        ),
        "deleted": "event_type = 'delete'",
    }


def _map_to_common_columns(
    dimension: Dimension, fields: Mapping[str, str]
) -> dict[str, str]:
    """Return a dimension's field expressions keyed by their column names in the common schema."""
    column_mapping = {dimension.key: "dim_key", dimension.name_field: "name"}
    return {column_mapping.get(name, name): sql for name, sql in fields.items()}


def _common_schema_exprs(
    exprs_by_dimension: Mapping[str, Mapping[str, str]],
    dimension_col: str,
    key_type: str = "bigint",
) -> dict[str, str]:
    """Build one expression per common column, selecting the value for the dimension named in ``dimension_col``."""
    column_exprs = {}
    for column, sql_type in {"dim_key": key_type, **DIMENSION_VALUES}.items():
        branches = {
            name: f"CAST({exprs[column]} AS {sql_type})"
            for name, exprs in exprs_by_dimension.items()
            if column in exprs
        }
        column_exprs[column] = (
            case_when(dimension_col, branches)
            if branches
            else f"CAST(NULL AS {sql_type})"
        )
    return column_exprs
