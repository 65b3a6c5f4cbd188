"""Grids of square cells, with ids in row-major order starting from 0 at the top left.

Cell bounds are inclusive, and a point on a shared edge is assigned to the lowest cell id: the left
or upper cell. Edges are computed exactly from the decimal form of the arguments, so 41.1 to 41.4
at step 0.1 has three columns, where floating-point arithmetic would give two.
"""

import math
from dataclasses import astuple, dataclass
from fractions import Fraction
from typing import Literal

from placewords.functions.numbers import (
    UNIT_DIGITS,
    double_literal,
    from_units,
    to_units,
)
from placewords.functions.rectangles import Area

# Cell ids and row and column indices must fit in a 64-bit integer.
MAX_CELLS = 9 * 10**18

# Floating-point error can only misassign a point this close to an edge, relative to the magnitude
# of its coordinates.
_EDGE_TOLERANCE = "1e-14D"


def edge_coordinate(
    origin: str, steps: str, side: str = "side", scale: str = "scale"
) -> str:
    """Return the double nearest to `origin + steps * side`, so adjacent cells share exact edges."""
    return from_units(f"{to_units(origin, scale)} + ({steps}) * {side}", scale)


def _axis_index(
    origin: str,
    coord: str,
    sign: str,
    side: str,
    scale: str,
    used_step: str,
    axis_size: str,
) -> str:
    """Return a coordinate's column (`sign` is +) or row (-) index, relative to the grid `origin`.

    Decimal arithmetic is slow, so it is only used for points on or near an edge.
    """
    steps = f"({sign}({coord} - {origin}) / {used_step})"
    nearest = f"bigint(rint({steps}))"
    tolerance = f"{_EDGE_TOLERANCE} * (abs({origin}) + abs({coord}))"
    is_past_edge = (
        f"{sign}{coord} > {sign}{edge_coordinate(origin, sign + nearest, side, scale)}"
    )
    return f"""CASE
        WHEN abs({steps} - {nearest}) * {used_step} > {tolerance} THEN floor({steps})
        WHEN {is_past_edge} THEN least({nearest}, {axis_size} - 1)
        ELSE greatest({nearest} - 1, 0)
    END"""


def cell_of_point(
    tlx: str = "tlx",
    tly: str = "tly",
    side: str = "side",
    scale: str = "scale",
    used_step: str = "used_step",
    n_cols: str = "n_cols",
    n_rows: str = "n_rows",
    x: str = "x",
    y: str = "y",
) -> str:
    """Return the id of the cell containing `x, y`. The point must lie within the grid.

    `side` is the cell side length in units of `10 ** -scale`; `used_step` is that length as a
    double.
    """
    row = _axis_index(tly, y, "-", side, scale, used_step, n_rows)
    column = _axis_index(tlx, x, "+", side, scale, used_step, n_cols)
    return f"({row} * {n_cols} + {column})"


def _to_fraction(value: float) -> Fraction:
    return Fraction(repr(float(value)))


@dataclass(frozen=True)
class Grid:
    """A grid that divides an area into square cells of side `min(step, width, height)`.

    `partial` controls incomplete cells along the right and bottom edges: `drop` excludes their
    points, and `clip` keeps the cells, clipped to the area.
    """

    area: Area
    step: float
    partial: Literal["drop", "clip"] = "drop"

    def __post_init__(self) -> None:
        if not 0 < self.step < math.inf:
            raise ValueError(
                f"The step must be a finite number above zero, not {self.step}"
            )
        if self.partial not in ("drop", "clip"):
            raise ValueError(f"partial must be 'drop' or 'clip', not {self.partial!r}")
        exact_values = [*map(_to_fraction, astuple(self.area)), self.side]
        if self.n_cells >= MAX_CELLS or any(
            self._in_units(value) % 1 for value in exact_values
        ):
            raise ValueError(
                f"The grid has too many cells or digits for exact edges: {self}"
            )

    @property
    def _scale(self) -> int:
        return (
            UNIT_DIGITS - 1 - math.floor(math.log10(max(map(abs, astuple(self.area)))))
        )

    def _in_units(self, value: Fraction) -> Fraction:
        return value * Fraction(10) ** self._scale

    @property
    def side_and_scale(self) -> tuple[str, str]:
        """The cell side length in fixed-point units and its scale, as SQL literals."""
        return f"{self._in_units(self.side)}BD", f"({self._scale})"

    @property
    def _width(self) -> Fraction:
        return _to_fraction(self.area.brx) - _to_fraction(self.area.tlx)

    @property
    def _height(self) -> Fraction:
        return _to_fraction(self.area.tly) - _to_fraction(self.area.bry)

    @property
    def side(self) -> Fraction:
        return min(_to_fraction(self.step), self._width, self._height)

    def _lanes(self, length: Fraction) -> int:
        cell_count = length / self.side
        return (
            math.ceil(cell_count) if self.partial == "clip" else math.floor(cell_count)
        )

    @property
    def n_cols(self) -> int:
        return self._lanes(self._width)

    @property
    def n_rows(self) -> int:
        return self._lanes(self._height)

    @property
    def n_cells(self) -> int:
        return self.n_cols * self.n_rows

    @property
    def covered(self) -> Area:
        """The part of the area covered by cells."""
        area = self.area
        right = float(_to_fraction(area.tlx) + self.n_cols * self.side)
        bottom = float(_to_fraction(area.tly) - self.n_rows * self.side)
        return Area(area.tlx, area.tly, min(right, area.brx), max(bottom, area.bry))

    def zoomed(self, levels: int) -> "Grid":
        """Return a finer grid by subdividing every cell into quadrants `levels` times."""
        if self.partial != "drop":
            raise ValueError("Only a grid of whole cells can be zoomed")
        return Grid(self.covered, float(self.side / 2**levels))

    @property
    def cell_of_point(self) -> str:
        """SQL expression for the cell id of `x, y`. The point must lie in the covered area."""
        tlx, tly, _, _ = self.area.literals
        dimensions = double_literal(self.side), f"{self.n_cols}L", f"{self.n_rows}L"
        return cell_of_point(tlx, tly, *self.side_and_scale, *dimensions)

    @property
    def cell_or_null(self) -> str:
        """Like `cell_of_point`, but evaluates to null for points outside the covered area."""
        return f"if({self.covered.holds_point}, {self.cell_of_point}, NULL)"

    @property
    def cell_shape(self) -> list[str]:
        """SQL expressions that derive a cell's bounds and edge ownership flags from `cell_id`."""
        tlx, tly, brx, bry = self.area.literals
        side_and_scale = self.side_and_scale
        row = f"(cell_id div {self.n_cols})"
        column = f"(cell_id % {self.n_cols})"
        return [
            f"{edge_coordinate(tlx, column, *side_and_scale)} AS tlx",
            f"{edge_coordinate(tly, f'-{row}', *side_and_scale)} AS tly",
            f"least({edge_coordinate(tlx, f'{column} + 1', *side_and_scale)}, {brx}) AS brx",
            f"greatest({edge_coordinate(tly, f'-{row} - 1', *side_and_scale)}, {bry}) AS bry",
            f"{column} = 0 AS owns_left",
            f"{row} = 0 AS owns_top",
        ]
