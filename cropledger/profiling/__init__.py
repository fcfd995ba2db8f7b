"""Coverage, price distributions and outliers of the price archive."""
