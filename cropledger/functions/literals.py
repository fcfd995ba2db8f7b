"""Literal expressions for query plans."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a constant numeric array from a single string, avoiding one JVM call per element."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )
