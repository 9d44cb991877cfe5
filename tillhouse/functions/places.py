"""SQL expression builders for parsing client IP addresses and geolocation strings."""

from tillhouse.functions.text import literal, regex_full_match

# Province and city name suffixes in Chinese location strings.
PROVINCE_SUFFIX = "省"
CITY_SUFFIX = "市"

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"


def parse_ipv4(address: str) -> str:
    """Parse a dotted IPv4 address as an unsigned integer; null on invalid input."""
    octets = " + ".join(
        f"CAST(substring_index(substring_index({address}, '.', {index}), '.', -1) AS bigint)"
        f" * {256 ** (4 - index)}"
        for index in (1, 2, 3, 4)
    )
    return f"CASE WHEN {regex_full_match(address, _IPV4_PATTERN)} THEN {octets} END"


def _parts(location: str, suffix: str) -> str:
    return f"split(trim(TRAILING {literal(suffix)} FROM coalesce({location}, '')), {literal(suffix)})"


def extract_province(location: str) -> str:
    """Extract the province, or the city for a province-level municipality; empty if unknown."""
    province_parts = _parts(location, PROVINCE_SUFFIX)
    city_parts = _parts(location, CITY_SUFFIX)
    return f"""CASE WHEN size({province_parts}) > 1 THEN concat({province_parts}[0], '{PROVINCE_SUFFIX}')
                    WHEN size({city_parts}) > 1 THEN concat({city_parts}[0], '{CITY_SUFFIX}')
                    ELSE {city_parts}[0] END"""


def extract_city(location: str) -> str:
    """Extract the part of a location that follows the province; empty if there is none."""
    return f"coalesce(get({_parts(location, PROVINCE_SUFFIX)}, 1), get({_parts(location, CITY_SUFFIX)}, 1), '')"
