"""Column expressions that extract URL components. Malformed URLs yield nulls, never errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^#]*)"

# Second-level domains commonly used under country-code TLDs, as in co.uk or gov.br.
_SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "gob", "gov", "net", "org")
_PUBLIC_SUFFIX_PATTERN = (
    rf"(?:(?:{'|'.join(_SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}|[a-z][a-z0-9-]*)"
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host, without user info, port or trailing dot."""
    return _empty_to_null(
        F.rtrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))
    )


def extract_path(url: Column | str) -> Column:
    """Return the path and query string, without the fragment."""
    return F.regexp_extract(url, _URL_PATTERN, 2)


def extract_public_suffix(host: Column | str) -> Column:
    """Return the host's public suffix, such as ``fr`` or ``co.uk``."""
    return _empty_to_null(F.regexp_extract(host, rf"\.({_PUBLIC_SUFFIX_PATTERN})$", 1))


def extract_registered_domain(host: Column | str) -> Column:
    """Return the public suffix plus one label, or the host itself if it has no public suffix."""
    return F.coalesce(
        _empty_to_null(
            F.regexp_extract(host, rf"(?:^|\.)([^.]+\.{_PUBLIC_SUFFIX_PATTERN})$", 1)
        ),
        host,
    )


def _empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
