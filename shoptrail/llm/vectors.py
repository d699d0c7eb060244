"""Column expressions for embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and every component is finite. Never returns null."""
    return coalesce(forall(vector, lambda value: F.abs(value) < math.inf), lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector fails ``is_finite``."""
    doubles = vector.cast("array<double>")
    return when(
        is_finite(doubles), transform(doubles, lambda value: floor(value * scale))
    )
