"""DataFrame operators: star builds, keys and guards, audits and analytics.

Every operator takes DataFrames and returns a lazy DataFrame; none writes.
"""
