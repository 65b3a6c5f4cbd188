"""Operators that prepare a text corpus for training a language model.

Operators take and return DataFrames; `queries` applies each to a directory of tables. A corpus has
the columns `doc_id` and `text`. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* extra columns of any name are ignored, or passed through when the operator returns documents;
* empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
