"""Row-level expressions. These never read data, shuffle or trigger a Spark job.

Helpers take and return Spark SQL expression strings for use in `where`, `selectExpr` or `expr`.
This keeps long formulas readable and plans quick to build. Only `web`, which needs a pandas UDF,
uses the Column API.
"""
