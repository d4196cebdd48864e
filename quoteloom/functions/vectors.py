"""Vector operations on short arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, zip_with


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two arrays of the same size."""
    return norm(zip_with(left, right, lambda x, y: x - y))
