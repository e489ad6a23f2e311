"""Operators that turn a text corpus into training data for language models.

A document table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* Null text is treated as empty. Text is never truncated, regardless of length.
* Each row is a separate document, even if its ``doc_id`` is null or duplicated.
* Empty input produces an empty result with the usual schema.
* Extra columns do not affect the result. If an operator passes them through, result columns
  overwrite any with the same name.
"""
