"""Operators that prepare text corpora for training language models, on Spark.

Each module holds one operator over a documents table (``doc_id``, ``text``, ``source``, ...), an
embeddings table or a conversations table, and the job that applies it to a folder of tables.
Words are runs of characters other than space, tab, newline, vertical tab, form feed and return.
"""
