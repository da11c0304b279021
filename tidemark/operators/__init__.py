"""Storage-agnostic DataFrame transformations.

Every Column operation takes several JVM calls, and a streaming query rebuilds its plans for each
micro-batch. Columns are immutable, so the functions that build the largest expressions are cached.
"""
