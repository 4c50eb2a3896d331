"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Spark handles partitioning, shuffles and
joins; within each task, NumPy processes text in batches of a few megabytes. Nothing else in the library depends on this
package.
"""
