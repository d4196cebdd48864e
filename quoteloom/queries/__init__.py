"""Every job and report as a function of `(spark, folder)` that returns a DataFrame.

`folder` holds the tables of a `Dataset` and is treated as read-only. Jobs that modify tables work on copies in a
new workspace inside the shared folder, and streaming jobs replay their input table in batches. The modules named
`..._sql` define the equivalent queries in DuckDB SQL; the tests compare the two.
"""
