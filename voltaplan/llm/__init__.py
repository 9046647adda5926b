"""Preparation of training text on Spark: sharding, fingerprints, filters, tokens, packing, scoring.

Nothing outside this subpackage imports it. Each module holds one operator that takes
DataFrames, and a ``run_...`` function that applies it to the landed tables of a folder.
"""
