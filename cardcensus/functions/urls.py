"""URL parsing and resolution with native Spark expressions.

``parse_url`` rejects the spaces and non-ASCII characters that the site leaves unencoded, so these
functions split URLs using the generic syntax of RFC 3986 and never encode or decode anything.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    when,
)

# Capture groups: scheme with its colon, authority with its slashes, path, and query plus fragment.
_URL_PARTS_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(.*)"


def resolve_url(href: Column | str, origin: str) -> Column:
    """Resolve ``href`` to an absolute URL against an origin such as ``https://host`` (RFC 3986, section 5.2)."""
    scheme, authority, path, suffix = (
        regexp_extract(href, _URL_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    is_relative = (scheme == "") & (authority == "")
    prefix = when(is_relative, origin).otherwise(
        concat(
            when(scheme == "", origin.partition("//")[0]).otherwise(scheme), authority
        )
    )
    absolute_path = when(
        is_relative, regexp_replace(path, r"\A(?=[^/])", "/")
    ).otherwise(path)
    return concat(prefix, _remove_dot_segments(absolute_path), suffix)


def extract_authority(url: Column | str) -> Column:
    """Return an absolute URL's authority as written, including the port; null if absent, as in ``mailto:``."""
    authority = regexp_extract(url, _URL_PARTS_PATTERN, 2)
    return when(authority != "", substr(authority, lit(3)))


def extract_request_host(url: Column | str) -> Column:
    """Return the request host: the authority after the first ``://``, or an empty string if there is none."""
    return regexp_extract(url, "://([^/?#]*)", 1)


def strip_query(url: Column | str) -> Column:
    return substring_index(url, "?", 1)


def strip_fragment(url: Column | str) -> Column:
    return substring_index(url, "#", 1)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    # A final dot segment refers to a directory, so the result must keep a trailing slash.
    padded_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    resolved = aggregate(
        split(substr(padded_path, lit(2)), "/"), lit(""), apply_segment
    )
    return when(path.rlike(r"(?s)\A(?=/).*/\.\.?(/|\z)"), resolved).otherwise(path)
