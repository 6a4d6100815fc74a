"""Preparing text corpora for training language models.

Every operator takes and returns DataFrames; :mod:`mrrkit.llm.jobs` applies
them to a folder of tables. Nothing else in the library imports this package.
"""
