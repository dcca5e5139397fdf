"""DataFrame-to-DataFrame transformations.

By convention, ``raw`` holds typed, uncleaned invoice lines and ``sales`` holds the output of
``cleaning.clean_sales``. Monetary amounts are returned as exact decimals.
"""
