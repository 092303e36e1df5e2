"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``lang``,
``source``); ``jobs`` applies them to whole tables. Rows with a null text count as empty,
extra input columns are ignored, and intermediate tables go below ``spark.checkpoint.dir``.
"""
