"""SQL expressions for parsing and serializing JSON messages."""

from collections.abc import Iterable, Mapping

from tillhouse.functions.text import literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_FRACTION_PATTERN = r":\s*+-?[0-9]++[.eE]"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _parse_single_value(
    text: str, sql_type: str, prefix: str, suffix: str, sentinel_expr: str
) -> str:
    """Parse ``text`` as ``sql_type``, returning null unless it is exactly one JSON value.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text
    is wrapped in an array, followed by a sentinel holding its checksum between ``prefix`` and
    ``suffix``. ``sentinel_expr`` finds that checksum at index 1 only if exactly one value precedes it.
    """
    checksum = f"CAST(xxhash64({text}) AS string)"
    wrapped = f"concat('[', {text}, ',{prefix}', {checksum}, '{suffix}]')"
    parsed = f"from_json({wrapped}, 'array<{sql_type}>', {_STRICT_JSON_OPTIONS})"
    return f"transform(array({parsed}), pair -> IF({sentinel_expr} = {checksum}, pair[0], NULL))[0]"


def parse_json_object(text: str, fields: Mapping[str, str]) -> str:
    """Parse one complete JSON object into a struct of ``fields``, returning null for any other input.

    Keys must match exactly, unknown keys are ignored and duplicate keys take the last value. A string
    field accepts any value, as its compact JSON text. The first field must be a string.
    """
    schema = ", ".join(f"`{name}`: {sql_type}" for name, sql_type in fields.items())
    first_field = next(iter(fields))
    return _parse_single_value(
        text,
        f"struct<{schema}>",
        f'{{"{first_field}":',
        "}",
        f"get(pair, 1).`{first_field}`",
    )


def parse_json_array(text: str) -> str:
    """Parse one complete JSON array into an array of strings, returning null for any other input."""
    return _parse_single_value(text, "array<string>", "[", "]", "get(get(pair, 1), 0)")


def may_contain_fraction(text: str) -> str:
    """Check whether any JSON field may be a number with a fraction or an exponent.

    Spark parses such numbers as doubles, so 12500000.50 becomes ``1.25000005E7``.
    Parsing the ``quote_numbers`` copy as well recovers the original digits.
    """
    return f"({text} RLIKE {literal(_FRACTION_PATTERN)})"


def quote_numbers(text: str) -> str:
    """Quote every numeric literal in the JSON text."""
    return f"""regexp_replace({text}, {literal(_NEXT_NUMBER_PATTERN)}, '$1"$2"')"""


def restore_number_text(value: str, quoted_value: str) -> str:
    """Return the parsed value, restoring a number's digits from the ``quote_numbers`` copy if available."""
    return f"IF({quoted_value} IS NULL OR left({value}, 1) IN ('{{', '['), {value}, {quoted_value})"


def to_json_line(columns: Iterable[str], /, **computed: str) -> str:
    """Serialize ``columns`` to a JSON object with sorted keys and no nulls, applying ``computed`` overrides."""
    fields = ", ".join(
        f"{computed.get(name, f'`{name}`')} AS `{name}`" for name in sorted(columns)
    )
    return f"to_json(struct({fields}), map('ignoreNullFields', 'true'))"
