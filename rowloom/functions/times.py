"""UTC date and time expressions that do not depend on the session time zone."""

# Larger epoch values are assumed to be in another unit, such as milliseconds.
_MAX_EPOCH_SECONDS = 9_999_999_999
_MICROS_PER_DAY = 86_400_000_000


def epoch_seconds_or_null(seconds: str) -> str:
    """Return epoch seconds if non-negative and at most ten digits long, otherwise null."""
    return f"if({seconds} BETWEEN 0 AND {_MAX_EPOCH_SECONDS}, {seconds}, NULL)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    day_start_micros = f"({micros} - pmod({micros}, {_MICROS_PER_DAY}))"
    return f"date_from_unix_date(int({day_start_micros} DIV {_MICROS_PER_DAY}))"


def utc_month_start_micros(timestamp: str) -> str:
    """Return the start of a timestamp's UTC month in epoch microseconds."""
    return f"unix_date(trunc({utc_date(timestamp)}, 'MONTH')) * {_MICROS_PER_DAY}"
