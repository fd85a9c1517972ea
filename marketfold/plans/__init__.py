"""Jobs of the workload.

Each public job takes ``(spark, root)``, reads the raw tables under ``root``
and returns its result as a lazy DataFrame. The pure transformations they are
built from take and return DataFrames, so they can be reused on any input.
"""
