"""Point-in-time filtering of captured URLs against the blocklists and allowlists in effect at fetch time.

A list's history is a table of dated entries: ``list_name``, ``pattern``, ``action``, ``dated_at`` and,
optionally, ``expires_at``. A pattern is a domain, which also matches its subdomains, with an optional path,
which also matches its subpaths. A pattern with a query matches URLs with exactly that path and all of its parameters.

URLs are normalized the way browsers parse them. Case, scheme, user, port, fragment, repeated slashes, tabs, line
breaks and leading or trailing control characters are ignored. Backslashes are treated as slashes, percent escapes
and dot segments are resolved, and hosts are compared in their ASCII (IDNA) form.
"""

import re
import stringprep
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_sort,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    split_part,
    struct,
    substring_index,
    timestamp_micros,
    transform,
    translate,
    try_url_decode,
    unix_micros,
    when,
)

from cardcensus.functions.values import bind_once
from cardcensus.operators.ordered import SortedRows
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.sparse_join import sparse_left_join, split_by_bloom_filter
from cardcensus.sources.scratch import materialize

# In ascending order of priority. 'remove' ends the list's previous entry for a pattern.
ACTIONS = ("remove", "allow", "block")

_MAX_TIMESTAMP = 2**63 - 1
_IGNORED_CHARS_PATTERN = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z|[\t\n\r]"
_SCHEME_PATTERN = r"(?:https?:/*+|(?:[a-z][a-z0-9+.-]*:)?//)?"
_HOST_PATH_QUERY_PATTERN = (
    rf"^{_SCHEME_PATTERN}(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)\??([^#]*)"
)
_LISTING_KEY_COLUMNS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, the normalized ``pattern``, ``action``, ``valid_from`` and the exclusive ``valid_to``.

    An entry is valid until it expires or a later entry for the same list and pattern supersedes it; if
    neither happens, ``valid_to`` is null. Entries with the same timestamp are deduplicated by highest
    action priority, then latest expiry. Entries without a host, date or known action are ignored. A null
    list name is treated as the empty string.
    """
    expiry = (
        _to_epoch_micros("expires_at") if "expires_at" in entries.columns else lit(None)
    )
    parts = col("pattern")
    parsed = entries.withColumn("pattern", _parse_url_parts(parts)).filter(
        size(parts.labels) > 0
    )
    normalized = parsed.select(
        coalesce("list_name", lit("")).alias("list_name"),
        _build_url_pattern(parts.labels, parts.segments, parts.parameters).alias(
            "pattern"
        ),
        _to_epoch_micros("dated_at").alias("start"),
        _action_priority(lower("action")).alias("strength"),
        coalesce(expiry, lit(_MAX_TIMESTAMP)).alias("expiry"),
    )
    valid_entries = normalized.filter(col("start").isNotNull() & (col("strength") > 0))
    changes = valid_entries.groupBy(*_LISTING_KEY_COLUMNS, "start").agg(
        F.max(struct("strength", "expiry")).alias("entry")
    )
    with_next_start = SortedRows(
        changes, [desc("start")], _LISTING_KEY_COLUMNS
    ).with_earlier(maxima={"minus_next": -col("start")})
    end = least("entry.expiry", -col("minus_next"))
    return with_next_start.filter(
        (col("entry.strength") > 1) & (col("start") < end)
    ).select(
        *_LISTING_KEY_COLUMNS,
        element_at(lit(list(ACTIONS)), col("entry.strength")).alias("action"),
        timestamp_micros("start").alias("valid_from"),
        when(end < _MAX_TIMESTAMP, timestamp_micros(end)).alias("valid_to"),
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``rule``, the validity interval that applies, and ``blocked`` to ``captures`` (``url``, ``fetched_at``).

    Among the entries that match the URL and were valid at fetch time, precedence goes to the longest
    domain, then the longest path, the most parameters, 'block' over 'allow', and the last list name in
    sort order. If none matches, as with a null timestamp or a null or hostless URL, ``rule`` is null and
    the capture isn't blocked. All input rows are preserved, including duplicates.
    """
    intervals = materialize(build_validity_intervals(entries))
    join_key = struct(
        col("url").cast("string").alias("url"),
        _to_epoch_micros("fetched_at").alias("time"),
    )
    lookups = _match_listings(
        captures.select(join_key.alias("key"))
        .filter(col("key.time").isNotNull())
        .distinct(),
        intervals,
    )
    precedence = struct("depth", _action_priority(col("rule.action")), "list_name")
    rules = (
        _as_of_join(lookups, intervals)
        .groupBy("key")
        .agg(max_by("rule", precedence).alias("note"))
    )
    with_rules = sparse_left_join(captures, join_key, materialize(rules), "rule")
    return with_rules.withColumn("blocked", col("rule.action").eqNullSafe("block"))


def _match_listings(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per capture and matching listing, regardless of time, with the pattern's ``depth``.

    A pattern with a query uses its longest parameter in the join key; the others are checked after the join.
    """
    host_path = substring_index("pattern", "?", 1)
    query = split_part("pattern", lit("?"), lit(2))
    required_params = array_remove(split(query, "&"), "")
    longest_param = array_max(
        transform(
            required_params, lambda param: struct(length(param), param.alias("own"))
        )
    ).own
    n_labels = size(split(substring_index(host_path, "/", 1), r"\."))
    derived_columns = {
        "sought": concat_ws("?", host_path, longest_param),
        "required": required_params,
        "depth": array(
            n_labels, size(split(host_path, "/")) - 1, size(required_params)
        ),
    }
    listings = materialize(
        intervals.select(*_LISTING_KEY_COLUMNS).distinct().withColumns(derived_columns)
    )
    max_depths = listings.agg(*(F.max(col("depth")[i]) for i in range(3))).first()

    parsed = captures.select("key", _parse_url_parts(col("key.url")).alias("parts"))
    candidates = parsed.select(
        "key",
        "parts.parameters",
        explode(_candidate_patterns(col("parts"), *max_depths)).alias("sought"),
    )
    prefiltered = materialize(
        split_by_bloom_filter(candidates, col("sought"), listings.select("sought"))[0]
    )
    matched = lookup_join(prefiltered, listings, ["sought"], "inner")
    return matched.filter(size(array_except("required", "parameters")) == 0).select(
        "key", *_LISTING_KEY_COLUMNS, "depth"
    )


def _candidate_patterns(
    parts: Column,
    max_labels: int | None,
    max_segments: int | None,
    max_parameters: int | None,
) -> Column:
    """Combine each host suffix with each path prefix and each query parameter, up to the maximum pattern depth."""

    def patterns_for_suffix(n_labels: Column) -> Column:
        labels = F.slice(parts.labels, -n_labels, n_labels)
        depths = sequence(lit(0), least(size(parts.segments), lit(max_segments or 0)))
        path_patterns = transform(
            depths,
            lambda depth: _build_url_pattern(labels, F.slice(parts.segments, 1, depth)),
        )
        query_patterns = transform(
            parts.parameters,
            lambda param: _build_url_pattern(labels, parts.segments, array(param)),
        )
        return (
            concat(path_patterns, query_patterns) if max_parameters else path_patterns
        )

    suffix_lengths = sequence(lit(1), least(size(parts.labels), lit(max_labels or 1)))
    return when(
        size(parts.labels) > 0, flatten(transform(suffix_lengths, patterns_for_suffix))
    )


def _as_of_join(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the lookups whose listing was valid at the lookup time, with the matching interval as ``rule``.

    Both inputs are unioned into one sorted timeline per listing, in which each lookup takes the latest
    preceding interval. The timelines are partitioned evenly, so a hot domain or a long history causes no skew.
    """
    start_event = struct(
        _to_epoch_micros("valid_from").alias("time"), struct("*").alias("rule")
    )
    start_events = intervals.select(
        *_LISTING_KEY_COLUMNS,
        _to_epoch_micros("valid_from").alias("time"),
        start_event.alias("opening"),
    )
    timeline = start_events.unionByName(
        lookups.withColumn("time", col("key.time")), allowMissingColumns=True
    )
    sorted_timeline = SortedRows(
        timeline, ["time", asc_nulls_first("key")], _LISTING_KEY_COLUMNS
    )
    matched = sorted_timeline.with_earlier(
        maxima={"latest": col("opening")}
    ).withColumn("rule", col("latest.rule"))
    still_valid = col("time") < coalesce(
        _to_epoch_micros("rule.valid_to"), lit(_MAX_TIMESTAMP)
    )
    return matched.filter(
        col("key").isNotNull() & col("rule").isNotNull() & still_valid
    )


def _parse_url_parts(url: Column) -> Column:
    """Parse a URL into its host ``labels``, path ``segments`` and sorted query ``parameters``.

    A part with a malformed escape is left undecoded, and an escaped '?' or '&' never becomes a separator.
    """
    cleaned_url = translate(
        lower(regexp_replace(url, _IGNORED_CHARS_PATTERN, "")), "\\", "/"
    )

    def extract_and_decode(group: int) -> Column:
        def decode(raw: Column) -> Column:
            escaped = regexp_replace(
                replace(raw, lit("+"), lit("%2b")), "%(?=3f|26)", "%25"
            )
            return coalesce(lower(try_url_decode(escaped)), raw)

        return bind_once(
            regexp_extract(cleaned_url, _HOST_PATH_QUERY_PATTERN, group), decode
        )

    def split_non_empty(text: Column, separator: str) -> Column:
        return array_remove(split(text, separator), "")

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(concat(acc, array(segment)))

    def resolve_dot_segments(segments: Column) -> Column:
        resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
        return when(array_contains(segments, ".."), resolved).otherwise(segments)

    return struct(
        split_non_empty(
            arrow_udf(_idna_encode_hosts, "string")(
                make_valid_utf8(extract_and_decode(1))
            ),
            r"\.",
        ).alias("labels"),
        bind_once(
            array_remove(split_non_empty(extract_and_decode(2), "/"), "."),
            resolve_dot_segments,
        ).alias("segments"),
        array_sort(array_distinct(split_non_empty(extract_and_decode(3), "&"))).alias(
            "parameters"
        ),
    )


def _idna_encode_hosts(hosts: pa.Array) -> pa.Array:
    """Encode hosts in the ASCII form used by DNS. Only non-ASCII hosts are converted to Python objects."""
    is_non_ascii = pc.fill_null(pc.invert(pc.string_is_ascii(hosts)), False)
    encoded = [
        _idna_encode_host(host) for host in hosts.filter(is_non_ascii).to_pylist()
    ]
    return pc.replace_with_mask(hosts, is_non_ascii, pa.array(encoded, hosts.type))


def _idna_encode_host(host: str) -> str:
    cleaned_host = "".join(char for char in host if not stringprep.in_table_b1(char))
    labels = re.split(
        "[.\N{IDEOGRAPHIC FULL STOP}]",
        unicodedata.normalize("NFKC", cleaned_host).lower(),
    )
    # Skip labels over 63 characters: they are invalid in DNS, and Punycode encoding takes quadratic time.
    encoded = (
        (
            label
            if label.isascii() or len(label) > 63
            else f"xn--{label.encode('punycode').decode()}"
        )
        for label in labels
    )
    return ".".join(encoded)


def _build_url_pattern(
    labels: Column, segments: Column, parameters: Column | None = None
) -> Column:
    host_path = concat_ws("/", array_join(labels, "."), segments)
    if parameters is None:
        return host_path
    return concat_ws(
        "?", host_path, when(size(parameters) > 0, array_join(parameters, "&"))
    )


def _action_priority(action: Column) -> Column:
    return array_position(lit(list(ACTIONS)), action).cast("int")


def _to_epoch_micros(col_name: str) -> Column:
    return unix_micros(col(col_name).cast("timestamp"))
