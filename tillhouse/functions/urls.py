"""SQL expression builders for extracting components of request URLs and referers.

``parse_url`` rejects any character that strict URI syntax forbids, but browsers routinely send such
characters, so components are extracted using only their delimiters.
"""

import re

from tillhouse.functions.text import extract_first_group, literal

_HOST_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)*+((?:[^/?#:]++|:(?![0-9]*+(?:[/?#]|\z)))*+)"
_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def extract_url_host(url: str) -> str:
    """Extract the host after ``scheme://`` without user info or port, preserving case; null if absent."""
    return extract_first_group(url, _HOST_PATTERN)


def extract_url_path(url: str) -> str:
    """Extract everything before the query string and fragment."""
    return f"substring_index(substring_index({url}, '#', 1), '?', 1)"


def extract_url_query(url: str) -> str:
    """Extract the raw query string between the first ``?`` and the fragment; null if there is no ``?``."""
    without_fragment = f"substring_index({url}, '#', 1)"
    return f"CASE WHEN contains({without_fragment}, '?') THEN substr({without_fragment}, instr({without_fragment}, '?') + 1) END"


def url_decode(text: str) -> str:
    """Decode form-encoded text once; null if any ``%`` is not followed by two hex digits."""
    return f"CASE WHEN NOT {text} RLIKE {literal(_INVALID_ESCAPE_PATTERN)} THEN url_decode({text}) END"


def extract_query_parameter(query: str, name: str) -> str:
    """Extract and decode the last value of the query parameter ``name``; null if absent."""
    pattern = rf"(?:\A|&){re.escape(name)}(?:=|(?=&|\z))([^&]*)"
    return url_decode(
        f"try_element_at(regexp_extract_all({query}, {literal(pattern)}, 1), -1)"
    )
