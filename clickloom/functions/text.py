"""Column functions for strings and the event property map."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    translate,
    trim,
)


def url_prefix(url: str) -> Column:
    """Return the URL's first line up to and including its last slash, or null if that line has no slash."""
    return expr(url_prefix_sql(url))


def url_path(url: Column | str) -> Column:
    """Strip the scheme and host from a URL so that the same page matches across hosts."""
    return regexp_replace(url, "^[A-Za-z]+://[^/]*", "")


def slash_count(text: str) -> Column:
    """Count the slashes in a string."""
    return octet_length(text) - octet_length(replace(text, lit("/")))


def is_blank(text: str) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return isnull(text) | (trim(text) == "")


def loose_spelling(text: str) -> Column:
    """Normalize a string by trimming spaces and lowercasing ASCII letters. Other letters keep their case."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def map_json(properties: str) -> Column:
    """Serialize a string map as compact JSON with sorted keys and no null values. A null map becomes ``null``.

    Equal maps produce identical JSON regardless of entry order.
    """
    return expr(map_json_sql(properties))


def url_prefix_sql(url: str) -> str:
    return f"regexp_substr({url}, '^.*/')"


def map_json_sql(properties: str) -> str:
    entries = f"sort_array(filter(map_entries({properties}), entry -> entry.value IS NOT NULL))"
    return f"coalesce(to_json(map_from_entries({entries})), 'null')"
