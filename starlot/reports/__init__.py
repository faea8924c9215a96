"""Reports on the cleaned sales and the stored star schema.

Each report aggregates before ranking or comparing, so a high-volume dealer does not cause skew.
"""
