"""Column expressions for parsing URLs.

The warehouse identifies a site by the URL's *raw host*, exactly as it was sent, so that
every event maps to a dimension member. ``real_host`` and ``canonical_host`` return the
normalized hostname for jobs that need one name per site.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    instr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    when,
)

_HOSTNAME_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def text_before(text: Column | str, separator: str) -> Column:
    """Return the text before the first separator, or the whole string if there is none."""
    return substring_index(text, separator, 1)


def text_after(text: Column | str, separator: str) -> Column:
    """Return the text after the first separator, or null if there is none."""
    position = instr(text, separator)
    return when(position > 0, substr(text, position + len(separator)))


def url_host(url: Column | str) -> Column:
    """Return the raw host (the third ``/``-separated segment, possibly empty), or null if absent."""
    url_prefix = substring_index(url, "/", 3)
    has_host = substring_index(url, "/", 2) != url_prefix
    return when(has_host, substring_index(url_prefix, "/", -1))


def top_level_domain(host: Column | str) -> Column:
    """Return the top-level domain: the last ``.``-separated label of a host."""
    return substring_index(host, ".", -1)


def url_domain(url: Column | str) -> Column:
    """Return the top-level domain of the URL's raw host."""
    return top_level_domain(url_host(url))


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return text_before(text_before(url, "?"), "#")


def split_query_params(url: Column | str) -> Column:
    """Split the query string on ``&`` into distinct, non-empty parameters without decoding them."""
    query = text_after(text_before(url, "#"), "?")
    return array_distinct(array_remove(split(query, "&"), ""))


def real_host(url: Column | str) -> Column:
    """Extract the URL's lowercase hostname, without user info, port or trailing dot."""
    return _normalize_hostname(regexp_extract(url, _HOSTNAME_PATTERN, 1))


def canonical_host(raw_host: Column | str) -> Column:
    """Extract the normalized hostname from a raw host returned by ``url_host``."""
    host_and_port = substring_index(strip_query_and_fragment(raw_host), "@", -1)
    return _normalize_hostname(text_before(host_and_port, ":"))


def _normalize_hostname(hostname: Column) -> Column:
    return nullif(regexp_replace(lower(hostname), r"\.\z", ""), lit(""))
