"""Operators for preparing large text corpora: search, sharding, packing, deduplication,
personal data, fingerprints, mixing and language identification.

Each module holds one operator with its own interface. ``queries`` applies them to the corpus
tables with production parameters.
"""
