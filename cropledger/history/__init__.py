"""Monthly price series and the lagged features built from them."""
