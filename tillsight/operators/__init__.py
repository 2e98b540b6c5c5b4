"""DataFrame transformations that are independent of paths and table names.

By convention, ``rows`` holds raw daily sales rows, and ``days`` holds those rows with the totals
added by :mod:`tillsight.operators.enrich`. ``by`` lists the grouping columns, such as the outlet
key; if it is empty, the result covers the whole portfolio.

Any key may be heavily skewed. Window functions therefore run only on data already reduced to one
row per calendar day or month, and joins on such keys go through
:mod:`tillsight.operators.skew`.
"""
