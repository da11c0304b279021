"""Operators that turn a text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

* NULL text is treated as empty. Input text is never truncated.
* Every input row counts as a document, even if its id is NULL or the row is a duplicate.
* Extra columns are never read, regardless of their names. Filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Intermediate results are checkpointed to ``spark.checkpoint.dir``, so only the current step is recomputed if an executor is lost.
"""
