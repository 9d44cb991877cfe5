"""SQL expression builders for string literals, regex matching and CASE expressions."""

from collections.abc import Iterable, Mapping


def literal(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_literals(values: Iterable[str]) -> str:
    """Format ``values`` as a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, values))


def regex_full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches the Java regex ``pattern``."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def extract_first_group(text: str, pattern: str) -> str:
    """Extract the first capture group; null if it is empty or the pattern does not match."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, 1), '')"


def case_when(expr: str, branches: Mapping[str, str]) -> str:
    """Build a CASE expression that selects the branch whose key equals ``expr``; null if none matches."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {value}" for key, value in branches.items()
    )
    return f"CASE {expr} {when_clauses} END"


def lower_ascii(text: str) -> str:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
