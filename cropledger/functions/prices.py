"""Price predicates and transformations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds for a plausible modal price per quintal.
MIN_NORMAL_PRICE = 10
MAX_NORMAL_PRICE = 100_000


def prices_in_order() -> Column:
    """Check that min_price <= modal_price <= max_price. Never true if any price is null."""
    return F.col("modal_price").between(F.col("min_price"), F.col("max_price"))


def prices_valid() -> Column:
    """Check that 0 < min_price <= modal_price <= max_price. Never true if any price is null."""
    return (F.col("min_price") > 0) & prices_in_order()


def to_log_price(price: Column | str) -> Column:
    """Convert a price to the log scale used for training, where errors are relative to price."""
    return F.log1p(price)


def from_log_price(log_price: Column) -> Column:
    """Convert a log-scale prediction back to a price, clipping at zero and preserving nulls."""
    return F.when(log_price <= 0, 0.0).otherwise(F.expm1(log_price))
