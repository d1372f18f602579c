"""Column expressions: event fields, time, distance and map grids.

Long formulas take column names and are written as SQL strings, which need a single JVM call
instead of the hundreds needed for the equivalent tree of `Column` operators.
"""
