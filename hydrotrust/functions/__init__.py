"""Column-level building blocks: text folding, periods, red flags and row arithmetic.

Every function here maps Columns to a Column with built-in Spark expressions, so
it runs inside whole-stage code generation and never calls back into Python.
"""
