"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and a query ``(spark, folder) -> DataFrame``
that applies it to the folder's whole table. Documents have a key ``doc_id`` and a ``text``.
"""
