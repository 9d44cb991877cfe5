"""SQL expression builders for strict parsing of numeric strings.

Spark's built-in casts accept padding, exponents and special values such as ``NaN``. In a CDC record
these indicate corrupt data, so strings are validated before they are cast.
"""

from tillhouse.functions.text import regex_full_match

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
CANONICAL_ID_PATTERN = r"0|-?[1-9][0-9]*"

_INTEGER_BITS = {"int": 32, "bigint": 64}


def integer(text: str, sql_type: str = "bigint") -> str:
    """Parse an optionally signed integer as ``sql_type``; null on invalid input or overflow."""
    return f"CASE WHEN {regex_full_match(text, INTEGER_PATTERN)} THEN try_cast({text} AS {sql_type}) END"


def decimal(text: str, sql_type: str = "double") -> str:
    """Parse a number with an optional sign and fraction as ``sql_type``; null on invalid input."""
    return f"CASE WHEN {regex_full_match(text, DECIMAL_PATTERN)} THEN try_cast({text} AS {sql_type}) END"


def strict_cast(text: str, sql_type: str) -> str:
    """Cast ``text`` to ``sql_type``, returning null for malformed numbers."""
    if sql_type == "string":
        return text
    return (
        integer(text, sql_type)
        if sql_type in _INTEGER_BITS
        else decimal(text, sql_type)
    )


def number_pattern(sql_type: str) -> str:
    """Build a regex matching exactly the strings that ``strict_cast`` accepts for a numeric ``sql_type``."""
    if sql_type not in _INTEGER_BITS:
        return DECIMAL_PATTERN
    limit = str(2 ** (_INTEGER_BITS[sql_type] - 1))
    below_limit_patterns = [f"[0-9]{{1,{len(limit) - 1}}}"] + [
        f"{limit[:index]}[0-{int(digit) - 1}][0-9]{{{len(limit) - index - 1}}}"
        for index, digit in enumerate(limit)
        if digit != "0"
    ]
    return f"(?:[+-]?(?:0(?=[0-9]))*+(?:{'|'.join(below_limit_patterns)})|-0*+{limit})"


def parse_canonical_id(text: str) -> str:
    """Parse an ID as a bigint; null for non-canonical forms such as ``007`` and ``+7``."""
    return f"CASE WHEN {regex_full_match(text, CANONICAL_ID_PATTERN)} THEN try_cast({text} AS bigint) END"


def floor_div(dividend: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) div {divisor})"


def format_double(number: str) -> str:
    """Format a double as the shortest decimal that round-trips. Java 17 prints 2e23 with extra digits."""
    candidates = [
        f"format_string('%.{precision}e', {number})" for precision in (14, 15, 16)
    ]
    shortest = f"CASE {' '.join(f'WHEN double({text}) = {number} THEN {text}' for text in candidates)} END"
    scientific = rf"regexp_replace({shortest}, '(\\.\\d+?)0*e\\+?(-?)0*', '$1E$2')"
    return f"IF(contains(string({number}), 'E'), {scientific}, string({number}))"
