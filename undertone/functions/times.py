"""SQL expression builders for dates and times, independent of the session time zone."""

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
COUNT_WINDOW = 5 * MINUTE


def period_index(timestamp: str, seconds: int) -> str:
    """Return the number of complete periods of length ``seconds`` between the epoch and ``timestamp``."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def period_start(timestamp: str, seconds: int) -> str:
    """Truncate ``timestamp`` to the start of its epoch-aligned period of length ``seconds``."""
    return f"timestamp_seconds({period_index(timestamp, seconds)} * {seconds})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(int({period_index(timestamp, DAY)}))"


def format_utc(timestamp: str) -> str:
    """Format ``timestamp`` as ISO 8601 in UTC, e.g. ``2024-03-01T08:05:00.250000Z``."""
    micros = f"pmod(unix_micros({timestamp}), {DAY * 1_000_000})"
    fields = (
        f"{micros} DIV {HOUR * 1_000_000}",
        f"{micros} DIV {MINUTE * 1_000_000} % 60",
        f"{micros} DIV 1000000 % 60",
        f"{micros} % 1000000",
    )
    return f"string({utc_date(timestamp)}) || format_string('T%02d:%02d:%02d.%06dZ', {', '.join(fields)})"
