"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. Its operators share these conventions:

- A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty.
- Rows that match on both columns are duplicates of one document. Rows with different text are
  distinct documents, even if their ids are equal or null.
- Other columns never affect a result, whatever their names. When an operator adds a column to the
  input rows, it overwrites any existing column of the same name.
- Results are deterministic and independent of row order and partitioning, so task retries give the
  same output. Intermediate tables are written to the directory set by ``spark.checkpoint.dir``.
"""

from medley.shipping import pickle_module_by_value

pickle_module_by_value(__name__)
