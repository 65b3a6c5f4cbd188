"""Predefined queries that run the library's jobs with the service's default parameters.

Each takes a session and a folder of input tables (see `sources.tables`) and returns a DataFrame.
Output is written to a new scratch folder under `spark.checkpoint.dir`, which exists for the lifetime
of the application. To keep outputs or change parameters, call the underlying job directly.

Where a query can be expressed in plain SQL, `sql/` contains the reference statement used in tests.
"""
