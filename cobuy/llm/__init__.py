"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator with a general interface, and the function
``(spark, source_dir)`` that applies it to a whole table of a corpus folder.
"""
