"""Validation and grid generation for requests and runs.

Requests and runs carry the same arguments: `dataset_id`, `k`, the bounds of an area and a `step`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewords.functions import wide_grids
from placewords.functions.grid import MAX_CELLS, cell_of_point, edge_coordinate
from placewords.functions.numbers import (
    UNIT_DIGITS,
    UNITS_TYPE,
    all_finite,
    from_units,
    to_units,
)
from placewords.functions.rectangles import BOUNDS
from placewords.functions.text import Tokenizer
from placewords.operators.joins import salted_join
from placewords.operators.ranking import top_k_with_group_limits, get_max_k
from placewords.operators.term_pyramid import TermPyramid
from placewords.operators.terms import top_terms
from placewords.session import get_parallelism
from placewords.storage import materialize

# Stored results can only be reused for requests that match on these columns.
ANALYSIS_KEY = ("dataset_id", "k")

_VERDICT_EXPR = f"""CASE
    WHEN dataset_id IS NULL OR k IS NULL OR {all_finite(*BOUNDS, "step")} IS NOT TRUE THEN 'missing'
    WHEN tlx >= brx OR bry >= tly THEN 'bad_area'
    WHEN step <= 0 THEN 'bad_step'
    WHEN k < 1 THEN 'bad_k'
    ELSE 'ok'
END"""

CELL_COUNT_FITS_BIGINT = "try_multiply(n_cols, n_rows) IS NOT NULL"

# Large grids are generated in parallel, in square blocks with this many cells per side.
_BLOCK_SIZE = 64


def with_verdict(requests: DataFrame) -> DataFrame:
    """Add a validation `verdict` column: `missing`, `bad_area`, `bad_step`, `bad_k` or `ok`."""
    return requests.withColumn("verdict", F.expr(_VERDICT_EXPR))


def filter_valid(requests: DataFrame) -> DataFrame:
    """Return the requests or runs whose arguments pass validation."""
    return requests.where(f"{_VERDICT_EXPR} = 'ok'")


def _decimal_with_fallback(decimal_expr: str, fraction_fallback: Column) -> Column:
    return F.when(F.isnull("wide"), F.expr(decimal_expr)).otherwise(fraction_fallback)


def measure_grids(requests: DataFrame, percent: str = "100") -> DataFrame:
    """Add `used_step`, `n_cols` and `n_rows` to each valid request, exact for any finite input.

    The cell side length is `percent` percent of `min(step, width, height)`. Counts that overflow
    64 bits are null. Requests with the same area and `cut_step` have identical cells.

    Nearly all grids use decimal arithmetic, with `side` in units of `10 ** -scale`. Grids that
    exceed decimal precision have a null `side` and store their parameters in `wide` instead.
    """
    max_abs_bound = f"greatest({', '.join(f'abs({name})' for name in BOUNDS)})"
    scale = f"try_cast({UNIT_DIGITS - 1} - floor(log10({max_abs_bound})) AS int)"
    unit_columns = {
        f"{name}_units": F.expr(to_units(name)) for name in (*BOUNDS, "step")
    }
    # A step that overflows when converted to units is larger than the area, so it can be ignored.
    conditions = [
        *(
            f"({from_units(f'{name}_units')} = {name}) IS NOT FALSE"
            for name in (*BOUNDS, "step")
        ),
        f"({percent} = 100 OR full_side % 100 = 0)",
        f"double(greatest(width, height)) < {MAX_CELLS}D * double(side)",
    ]
    one_percent = f"cast(string(full_side) || 'E-2' AS {UNITS_TYPE})"
    target_side = (
        f"if({percent} = 100, full_side, try_multiply({one_percent}, {percent}))"
    )
    wide_params = f"array({', '.join(BOUNDS)}, step, double({percent}))"
    decimal_expr = f"""struct(
        {from_units("side")} AS used_step, width div side AS n_cols, height div side AS n_rows,
        full_side < least(width, height) AS is_own_step)"""
    dimensions = _decimal_with_fallback(decimal_expr, wide_grids.measures("wide"))
    return (
        filter_valid(requests)
        .withColumn("scale", F.expr(scale))
        .withColumns(unit_columns)
        .selectExpr(
            "*", "brx_units - tlx_units AS width", "tly_units - bry_units AS height"
        )
        .selectExpr("*", "least(step_units, width, height) AS full_side")
        .selectExpr("*", f"least({target_side}, width, height) AS side")
        .selectExpr("*", f"if({' AND '.join(conditions)}, NULL, {wide_params}) AS wide")
        # The generator blocks predicate pushdown, which would repeat the arithmetic in each filter.
        .select("*", F.inline(F.array(dimensions)))
        .selectExpr(
            *requests.columns,
            "scale",
            "if(wide IS NULL, side, NULL) AS side",
            "wide",
            "used_step",
            "n_cols",
            "n_rows",
            "if(is_own_step, step, double('inf')) AS cut_step",
        )
    )


def with_grid(requests: DataFrame, percent: str = "100") -> DataFrame:
    """Apply `measure_grids` and drop requests whose cell count overflows 64 bits."""
    return measure_grids(requests, percent).where(CELL_COUNT_FITS_BIGINT)


def explode_grid_cells(grids: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per grid cell: `cell_id, cell_row, cell_col`, its bounds and edge flags."""

    def edges_expr(start_col: str, count_col: str, origin: str, sign: str) -> str:
        indices = (
            f"sequence({start_col}, least({start_col} + {_BLOCK_SIZE}, {count_col}))"
        )
        return f"transform({indices}, lane -> {edge_coordinate(origin, sign + 'lane')})"

    xs = edges_expr("first_col", "n_cols", "tlx", "+")
    ys = edges_expr("first_row", "n_rows", "tly", "-")
    wide_edges = wide_grids.edges("wide", "first_col", "first_row", F.lit(_BLOCK_SIZE))
    blocks = (
        grids.select(
            *keep_cols, "tlx", "tly", "scale", "side", "wide", "n_cols", "n_rows"
        )
        .selectExpr(
            "*", f"explode(sequence(0L, n_rows - 1, {_BLOCK_SIZE})) AS first_row"
        )
        .selectExpr(
            "*", f"explode(sequence(0L, n_cols - 1, {_BLOCK_SIZE})) AS first_col"
        )
        .repartition(
            get_parallelism(grids.sparkSession), *keep_cols, "first_row", "first_col"
        )
        .select(
            "*",
            F.inline(
                F.array(
                    _decimal_with_fallback(
                        f"struct({xs} AS xs, {ys} AS ys)", wide_edges
                    )
                )
            ),
        )
    )
    cells_expr = """flatten(transform(sequence(0, size(ys) - 2), r ->
        transform(sequence(0, size(xs) - 2), c -> struct(
            (first_row + r) * n_cols + first_col + c AS cell_id,
            try_cast(first_row + r AS int) AS cell_row,
            try_cast(first_col + c AS int) AS cell_col,
            xs[c] AS tlx, ys[r] AS tly, xs[c + 1] AS brx, ys[r + 1] AS bry,
            first_col + c = 0 AS owns_left,
            first_row + r = 0 AS owns_top))))"""
    return blocks.selectExpr(*keep_cols, f"inline({cells_expr})")


class DistinctRequests:
    """A deduplicated request log, so that identical requests are computed only once.

    `distinct` has a `question_id` and the columns in `argument_cols`.
    """

    def __init__(self, requests: DataFrame, argument_cols: Sequence[str]) -> None:
        self._requests = requests.select("request_id", *argument_cols)
        self._arguments = list(argument_cols)
        self._counted = materialize(
            requests.groupBy(*argument_cols).agg(
                F.expr("min(request_id) AS question_id"), F.expr("count(*) AS count")
            )
        )
        self.distinct = self._counted.drop("count")

    def answer(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Join `results`, keyed by `question_id`, back to each original `request_id`."""
        join = partial(salted_join, spread_by=["request_id"], key_counts=self._counted)
        matched_requests = join(self._requests, self.distinct, self._arguments)
        id_mapping = matched_requests.select("request_id", "question_id")
        return join(id_mapping, results, ["question_id"], how=how).drop("question_id")


def top_terms_per_request(
    requests: DataFrame, documents: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return the top `k` terms by count per cell, using each valid request's dataset and grid."""
    deduplicated = DistinctRequests(requests, [*ANALYSIS_KEY, *BOUNDS, "step"])
    last_edges = wide_grids.edges("wide", "n_cols", "n_rows", F.lit(0))
    bottom_right = {
        "brx": _decimal_with_fallback(
            edge_coordinate("tlx", "n_cols"), last_edges.xs[0]
        ),
        "bry": _decimal_with_fallback(
            edge_coordinate("tly", "-n_rows"), last_edges.ys[0]
        ),
    }
    # Materialize so that pushed-down filters do not each repeat the grid arithmetic.
    grids = materialize(with_grid(deduplicated.distinct).withColumns(bottom_right))
    pyramid = TermPyramid(documents, tokenizer)
    pieces = pyramid.pieces(
        grids, lambda x, y: f"if(wide IS NULL, {cell_of_point(x=x, y=y)}, NULL)"
    )
    cell_id = _decimal_with_fallback(
        cell_of_point(), wide_grids.cell_of_point("wide", "x", "y")
    )
    cell_key = ["question_id", "k", "cell_id"]
    counts = pyramid.term_counts(pieces.withColumn("cell_id", cell_id), cell_key)
    ranked_terms = top_k_with_group_limits(
        counts,
        get_max_k(deduplicated.distinct),
        partial(top_terms, group=cell_key),
        "term_rank",
    )
    return deduplicated.answer(ranked_terms.drop("k"))
