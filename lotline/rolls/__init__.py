"""County-specific transformations from raw text tables to typed rolls and enrichment tables.

Input DataFrames must match their layout and have a ``row_no`` column giving the input order.
Columns outside the layout pass through. Where a function takes ``scope``, those columns identify each
source within a DataFrame. They are part of every key, so any number of sources share one query plan.
"""
