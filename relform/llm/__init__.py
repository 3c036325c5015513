"""Operators for preparing text corpora: filtering, deduplication, mixing, scoring, extraction.

Every operator takes DataFrames and returns a DataFrame; the rest of the library
does not depend on this package.
"""
