"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take DataFrames with a `text` column and, where a row identifier is needed, an integer `doc_id`. Unless
documented otherwise:

* null text is treated as empty, and long text is never truncated;
* other columns pass through, but a column with the same name as an output column is overwritten;
* empty input returns an empty result with the usual output schema.

Intermediate results are checkpointed to `spark.checkpoint.dir`, so jobs can recover from executor loss.
"""
