"""Preparing text corpora for language-model training: tokens, packing, duplicates, secrets, languages.

Every operator takes and returns DataFrames (or columns); the ``*_of_tables`` functions apply one
to a folder of tables.
"""
