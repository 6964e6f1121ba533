"""Statistical models fitted across places.

Spark aggregates the rows into fixed-size sums or bounded-size blocks, and NumPy handles the
remaining small-scale linear algebra. All randomness is seeded, so results are reproducible.
"""
