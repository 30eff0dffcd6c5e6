"""Member analyses. Each takes DataFrames and returns a DataFrame with no guaranteed row order.

A ``weight`` argument names a column holding the number of members each row represents, so that an analysis
can also run on pre-aggregated counts.
"""
