"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

Each module provides one operator that takes and returns DataFrames, and ``reports`` applies them
to stored tables. Nothing else in the library depends on this package.
"""
