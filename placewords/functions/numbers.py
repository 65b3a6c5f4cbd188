"""SQL expressions for numeric validation, parsing, formatting and fixed-point arithmetic."""

# Grids use fixed-point units of 10 ** -scale, with the scale chosen per grid so that its largest
# bound has this many digits. One digit below Spark's maximum precision leaves headroom for sums.
UNIT_DIGITS = 37
UNITS_TYPE = "decimal(38, 0)"

_DECIMAL_NUMBER = (
    r"\A *+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+) *+\z"
)
# One required decimal place, and enough optional ones for the smallest double.
_PLAIN_FORMAT = "0.0" + "#" * 340


def double_literal(value: float) -> str:
    """Format a finite Python number as a SQL double literal."""
    return f"({float(value)!r}D)"


def all_finite(*values: str) -> str:
    """Check that no value is NaN or infinite. A null value makes the result null."""
    return "(" + " AND ".join(f"abs({value}) < double('inf')" for value in values) + ")"


def to_units(value: str, scale: str = "scale") -> str:
    """Scale a double's decimal string form by `10 ** scale` and round it. Null on overflow."""
    mantissa = f"substring_index(string({value}), 'E', 1)"
    exponent = f"int(split_part(string({value}) || 'E0', 'E', 2))"
    scaled = f"try_cast({mantissa} || 'E' || ({exponent} + {scale}) AS {UNITS_TYPE})"
    return f"if({value} = 0, 0BD, {scaled})"


def from_units(units: str, scale: str = "scale") -> str:
    """Convert fixed-point units to the nearest double."""
    return f"double(string({units}) || 'E' || -({scale}))"


def units_between(start: str, end: str) -> str:
    """Compute `end - start` in fixed-point units, so that 41.4 - 41.1 is exactly 0.3."""
    return f"({to_units(end)} - {to_units(start)})"


def parse_number(text: str) -> str:
    """Parse a decimal number with optional sign, exponent and padding; invalid input gives null.

    This is stricter than a cast, which would accept `nan`, `inf` and `12d`. An exponent that is
    too large still overflows to infinity.
    """
    return f"try_cast(regexp_extract({text}, r'{_DECIMAL_NUMBER}', 1) AS double)"


def plain_decimal(value: str) -> str:
    """Format a double in its shortest form, with at least one decimal place and no exponent."""
    return f"format_number({value}, '{_PLAIN_FORMAT}')"
