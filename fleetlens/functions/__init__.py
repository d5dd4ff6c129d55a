"""Column expressions: payload decoding and encoding, time conversions and geodesy.

Everything here returns `Column`s built from Spark's built-in functions, so it runs inside
whole-stage code generation with no Python in the data path.
"""
