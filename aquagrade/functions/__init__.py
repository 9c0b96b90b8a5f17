"""Scalar expression builders.

Most take and return Spark SQL strings for `selectExpr` and `F.expr`, so a whole expression needs
one JVM call instead of one per operator. Strings from the data are never interpolated into SQL; they
are passed through `literals.array_literal`.
"""
