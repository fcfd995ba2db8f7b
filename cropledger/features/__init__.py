"""Calendar features, time-based splits, sampling and categorical encodings."""
