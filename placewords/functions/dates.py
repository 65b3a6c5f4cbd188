"""UTC calendar arithmetic that does not depend on the session's time zone."""

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    midnight_micros = f"({micros} - pmod({micros}, {_MICROS_PER_DAY}))"
    return f"date_from_unix_date(int({midnight_micros} div {_MICROS_PER_DAY}))"


def utc_week_start(timestamp: str) -> str:
    """Return the Monday that starts a timestamp's UTC week."""
    return f"date_sub(next_day({utc_date(timestamp)}, 'Monday'), 7)"
