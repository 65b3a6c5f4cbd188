"""Spatial topic modelling of geotagged text on Apache Spark."""

import sys

from pyspark import cloudpickle

from placewords.functions.grid import Grid
from placewords.functions.rectangles import Area
from placewords.functions.text import Tokenizer

__all__ = ["Area", "Grid", "Tokenizer"]

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
