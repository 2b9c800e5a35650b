"""Analytical transforms and named queries.

Functions with verb names are DataFrame transforms. Functions that take ``(spark, data_dir)``
are the named queries: they apply those transforms to the standard tables in a data directory.
"""
