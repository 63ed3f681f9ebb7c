"""Operators that prepare a text corpus for language model training.

Documents are rows with `doc_id` and `text`. Annotation operators preserve all rows and columns,
except that an output column overwrites an input column of the same name. Null text is treated as
empty unless documented otherwise. Empty input produces empty output.

Operators that run Python set `spark.sql.execution.arrow.maxBytesPerBatch` to 4 MB unless it is
already set in the session. The setting is not restored because their results are evaluated lazily.
"""
