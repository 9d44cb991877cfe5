"""Time conversions that are independent of the session time zone.

The library represents instants as integer Unix epoch seconds. Day, week and hour boundaries are in UTC.
"""

from datetime import UTC, datetime

from tillhouse.functions.numbers import INTEGER_PATTERN, floor_div
from tillhouse.functions.text import case_when, literal, regex_full_match

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MAX_EPOCH_MILLIS = 253_402_300_799_999
_MONTH_NAMES = "January February March April May June July August September October November December"
_MONTHS = {name[:3]: name for name in _MONTH_NAMES.split()}
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)"

# 2024-02-05 17:00:31
TIMESTAMP_PATTERN = rf"{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9] {_TIME_OF_DAY_PATTERN}"
# 05/Feb/2024:17:00:31 +0800
LOG_TIME_PATTERN = rf"[0-9][0-9]/(?:{'|'.join(_MONTHS)})/{_YEAR_PATTERN}:{_TIME_OF_DAY_PATTERN} {_UTC_OFFSET_PATTERN}"


def to_epoch_seconds(iso_timestamp: str) -> int:
    """Convert an ISO date or timestamp parameter to epoch seconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_timestamp)
    return int(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp())


def parse_timestamp(text: str) -> str:
    """Parse a UTC ``yyyy-MM-dd HH:mm:ss`` string to epoch seconds; null if the timestamp is invalid."""
    timestamp = f"try_cast(concat({text}, 'Z') AS timestamp_ltz)"
    return f"CASE WHEN {regex_full_match(text, TIMESTAMP_PATTERN)} THEN unix_seconds({timestamp}) END"


def parse_log_time(text: str) -> str:
    """Parse a web server log timestamp to epoch seconds; null if the timestamp is invalid."""
    month = f"(instr('{''.join(_MONTHS)}', substr({text}, 4, 3)) + 2) div 3"
    date = f"try_cast(concat(substr({text}, 8, 4), '-', {month}, '-', substr({text}, 1, 2)) AS date)"
    hours, minutes, seconds = (
        f"int(substr({text}, {start}, 2))" for start in (13, 16, 19)
    )
    local_seconds = f"unix_date({date}) * {DAY}L + {hours} * {HOUR} + {minutes} * {MINUTE} + {seconds}"
    return f"CASE WHEN {regex_full_match(text, LOG_TIME_PATTERN)} THEN {local_seconds} - 60 * {extract_log_offset_minutes(text)} END"


def extract_log_offset_minutes(text: str) -> str:
    """Extract the offset from a well-formed log timestamp, in minutes east of UTC."""
    hhmm = f"try_cast(substr({text}, 22) AS int)"
    return f"CAST({hhmm} div 100 * 60 + {hhmm} % 100 AS int)"


def extract_log_month_name(text: str) -> str:
    """Return the full English month name for a well-formed log timestamp."""
    return case_when(
        f"substr({text}, 4, 3)", {abbr: literal(name) for abbr, name in _MONTHS.items()}
    )


def parse_epoch_millis(text: str) -> str:
    """Parse an integer string as epoch milliseconds; null if invalid or outside the years 1970 to 9999."""
    millis = f"try_cast({text} AS bigint)"
    return f"IF({regex_full_match(text, INTEGER_PATTERN)} AND {millis} BETWEEN 0 AND {_MAX_EPOCH_MILLIS}, {millis}, NULL)"


def format_epoch_seconds(epoch_seconds: str, time_zone: str = "UTC") -> str:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in ``time_zone``."""
    wall_clock = (
        f"(TIMESTAMP_NTZ '1970-01-01' + INTERVAL '1' SECOND * ({epoch_seconds}))"
    )
    if time_zone != "UTC":
        wall_clock = f"convert_timezone('UTC', {literal(time_zone)}, {wall_clock})"
    return f"CAST({wall_clock} AS string)"


def epoch_to_date(epoch_seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return f"date_from_unix_date(CAST({floor_div(epoch_seconds, DAY)} AS int))"


def truncate_to_week(epoch_seconds: str) -> str:
    """Truncate epoch seconds to the start of the week (Monday), as a date."""
    return f"date_sub({epoch_to_date(epoch_seconds)}, weekday({epoch_to_date(epoch_seconds)}))"


def truncate_to_hour(epoch_seconds: str) -> str:
    """Truncate epoch seconds to the start of the hour, as a timestamp."""
    return f"timestamp_seconds(({epoch_seconds}) - pmod({epoch_seconds}, {HOUR}))"
