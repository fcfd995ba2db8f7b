"""Trimming and normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property. Spark's trim() only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    text = F.col(text) if isinstance(text, str) else text
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII characters.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def strip_to_null(text: Column | str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return null_to_empty(strip(text)) == ""


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def normalize_name(text: Column | str) -> Column:
    """Trim and lowercase a name, so comparisons ignore case and surrounding whitespace."""
    return F.lower(strip(text))
