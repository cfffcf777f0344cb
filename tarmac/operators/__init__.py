"""Storage-agnostic DataFrame transformations.

Most are lazy and only build a query plan. Those that iterate, or that first measure one side of a
join, run that step eagerly and materialize the result in the shared scratch directory.
"""
