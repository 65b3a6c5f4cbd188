"""Map extent and default settings shared by the predefined queries."""

from pyspark.sql import DataFrame

from placewords.functions.grid import Grid
from placewords.functions.rectangles import Area
from placewords.functions.text import Charset
from placewords.operators.cells import assign_cells
from placewords.operators.lda import LdaSettings
from placewords.operators.terms import term_counts, with_terms
from placewords.sources.tables import Tables

MAP_EXTENT = Area(0, 100, 100, 0)
# The densest sixteenth of the map.
CENTRE_AREA = Area(25, 75, 50, 50)

K = 5
CELL_LDA_SETTINGS = LdaSettings(k=K)
CORPUS_LDA_SETTINGS = LdaSettings(k=20)


def build_map_grid(step: float) -> Grid:
    """Build a grid over the full map extent with cell size `step`."""
    return Grid(MAP_EXTENT, step)


def read_cell_documents(tables: Tables, step: float) -> DataFrame:
    """Read the documents within the map grid, adding `cell_id`."""
    return assign_cells(tables.read_texts("geo_documents"), build_map_grid(step))


def read_cell_terms(tables: Tables, step: float) -> DataFrame:
    """Read the documents within the map grid that have terms, adding `cell_id` and `terms`."""
    return with_terms(read_cell_documents(tables, step), tables.tokenizer())


def count_cell_terms(
    tables: Tables, step: float, charset: Charset = "ascii"
) -> DataFrame:
    """Count the occurrences of each term per map cell."""
    return term_counts(read_cell_documents(tables, step), tables.tokenizer(charset))
