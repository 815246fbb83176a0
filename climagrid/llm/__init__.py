"""Corpus preparation for language models: deduplication, filtering, mixing and packing.

Operators take and return DataFrames; ``queries`` applies them to a folder of tables.
"""
