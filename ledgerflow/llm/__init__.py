"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators take DataFrames with fixed
column names (`doc_id` and `text` for documents) and ignore other columns unless otherwise noted.
"""
