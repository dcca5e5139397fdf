"""Column expressions that normalise URLs into sort keys that keep related pages adjacent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture groups: host, port, and path including the query string.
_URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:]*)(:[0-9]*)?([^#]*)"
)


def reversed_host(url: Column) -> Column:
    """Reverse the lowercased host, dropping ``www``: ``blog.example.com`` -> ``com,example,blog``."""
    host = F.regexp_replace(F.lower(_extract_url_part(url, 1)), r"^www\.|\.$", "")
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def sort_key(url: Column) -> Column:
    """``com,example)/a?b`` for ``https://example.com/a?b#c``; a null URL counts as empty.

    The scheme, login, usual ports and fragment go. A key has no spaces or control characters.
    """
    port = F.regexp_replace(_extract_url_part(url, 2), r"^:(80|443)?$", "")
    path = F.regexp_replace(_extract_url_part(url, 3), r"^/?", "/")
    return F.concat(reversed_host(url), F.lit(")"), port, path)


def _extract_url_part(url: Column, group: int) -> Column:
    text = F.trim(F.make_valid_utf8(F.coalesce(url, F.lit(""))))
    return F.regexp_extract(
        F.regexp_replace(text, r"[\x00-\x20]", "%20"), _URL_PATTERN, group
    )
