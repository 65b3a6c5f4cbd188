"""Axis-aligned rectangles in a coordinate system where `y` increases upwards.

A rectangle is stored as the four `BOUNDS` columns: its top-left and bottom-right corners. Rows
that pair a requested rectangle with a stored one use `OLD_BOUNDS` for the stored rectangle.
"""

import math
from dataclasses import astuple, dataclass

from placewords.functions.numbers import double_literal

BOUNDS = ("tlx", "tly", "brx", "bry")
OLD_BOUNDS = ("old_tlx", "old_tly", "old_brx", "old_bry")
BOUNDS_AS_OLD = tuple(f"{name} AS old_{name}" for name in BOUNDS)
BOUNDS_SCHEMA = "tlx double, tly double, brx double, bry double"

INTERSECTION_BOUNDS = (
    "greatest(tlx, old_tlx)",
    "least(tly, old_tly)",
    "least(brx, old_brx)",
    "greatest(bry, old_bry)",
)

# True if two valid rectangles intersect with positive area; touching edges do not count.
OVERLAP_CONDITION = (
    "(tlx < old_brx AND old_tlx < brx AND bry < old_tly AND old_bry < tly)"
)

# Only cells in a grid's first column include their left edge, and only those in the first row
# include their top edge. Two cells therefore cover the same points only if these flags also match.
CELL_GEOMETRY_COLUMNS = (*BOUNDS, "owns_left", "owns_top")
OWNS_POINT = "((owns_left OR x > tlx) AND (owns_top OR y < tly))"


def holds_point(tlx: str, tly: str, brx: str, bry: str) -> str:
    """Check whether the rectangle contains the point `x, y`, boundary included."""
    return f"(x >= {tlx} AND x <= {brx} AND y >= {bry} AND y <= {tly})"


def length(start: str, end: str) -> str:
    """Compute `end - start` as a double.

    For bounds with few decimal places, equal lengths compare equal regardless of position.
    """
    lower, upper = (f"try_cast({value} AS decimal(36, 18))" for value in (start, end))
    return f"ifnull(if({end} - {start} > 1e-6D, double({upper} - {lower}), NULL), {end} - {start})"


def rectangle_area(tlx: str, tly: str, brx: str, bry: str) -> str:
    """Compute the area of a rectangle from its bounds."""
    return f"({length(tlx, brx)} * {length(bry, tly)})"


def overlap_fraction(bounds: tuple[str, ...]) -> str:
    """Divide the intersection area of two overlapping rectangles by the area of `bounds`."""
    return (
        f"try_divide({rectangle_area(*INTERSECTION_BOUNDS)}, {rectangle_area(*bounds)})"
    )


@dataclass(frozen=True)
class Area:
    """A job's bounding box, with inclusive bounds and a positive width and height."""

    tlx: float
    tly: float
    brx: float
    bry: float

    def __post_init__(self) -> None:
        if not all(map(math.isfinite, astuple(self))):
            raise ValueError(f"The corners must be finite: {self}")
        if self.tlx >= self.brx or self.bry >= self.tly:
            raise ValueError(f"The area is flat or inverted: {self}")

    @property
    def literals(self) -> tuple[str, ...]:
        """The four bounds as SQL double literals."""
        return tuple(map(double_literal, astuple(self)))

    @property
    def columns(self) -> list[str]:
        """The four bounds as constant columns."""
        return [f"{value} AS {name}" for value, name in zip(self.literals, BOUNDS)]

    @property
    def holds_point(self) -> str:
        """A bounding-box predicate on `x, y` that supports pushdown. Rejects nulls and NaNs."""
        return holds_point(*self.literals)
