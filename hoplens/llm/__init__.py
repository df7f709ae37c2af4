"""Operators that prepare text for language-model training.

Every operator takes a DataFrame and returns one; per-batch numeric work runs
on Arrow columns inside Spark tasks. The operators read only the columns they
name, so further columns of any name do no harm. A null text counts as empty.
"""
