"""Compression-based secret detection.

An identifier, a placeholder or a word from the surrounding text adds few bytes to the compressed
output because it repeats known content. A real key compresses as poorly as random characters.
Zstandard is primed with a dictionary of identifiers and with each candidate's context, and the
candidate's marginal compressed size is compared with that of a random string of the same length
and character classes.
"""

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrow_udf,
    col,
    concat_ws,
    desc,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from cardcensus.llm.arrays import NON_ALPHANUMERIC, split_words
from cardcensus.llm.corpus import limit_batch_bytes, sanitized_text

# Reported regardless of novelty score. Maps kind to (regex capturing the secret, minimum secret length).
KNOWN_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
NOVEL_KIND = "novel"

# Shorter strings save too few bytes under compression to be distinguished from random ones.
_CANDIDATE_RE = re.compile(r"(?a)[\w+/][\w+/.-]{14,}[\w+/]={0,2}")
# A candidate is sensitive if it closely follows a keyword or a URL username on the same line ...
_SENSITIVE_CONTEXT_RE = re.compile(
    r"(?ai)pass(?:w|phrase)|pwd|secret|token|key|credential|auth|bearer|signature|session|cookie|://\w+:"
)
_CONTEXT_CHARS = 48
# ... or starts with the token prefix of a well-known service ...
_TOKEN_PREFIX_RE = re.compile(r"gh[oprsu]_|glpat-|xox[abprs]-|sk[-_]|AIza|eyJ")
# ... or is inside a key block, whose headers and body may be quoted, commented out or truncated ...
_KEY_BLOCK_RE = re.compile(
    r"(?as)BEGIN (?=[\w ]{0,40}(?i:key))(?![\w ]{0,40}PUBLIC)[\w ]{3,60}-{4,5}+"
    r"(?:(?:(?!-{4,5} ?(?:BEGIN|END) ).)*+(?=-+ ?END )"
    r"|(?:\\[nr]|[\w-]{1,40}: [^\n\\]*|[\w+/]{16,}|\W|[\w+/]+=*(?=\r?\n|\Z))*+)"
)
# ... or is inside a value that starts below a keyword's line and may continue as a list or a wrapped string.
_OPEN_ASSIGNMENT_RE = re.compile(
    r"""(?ai)[\w. -]{0,48}+["'\]]{0,2}[ \t]*+"""
    r"""(?:[:=][^\w\n#]*+(?:\d|bearer|basic)?[ \t\r]*+(?:#.*+)?(?:\n|\Z)|,?\r?\n\s*+["']?value["']? ?:)"""
    r"(?:\s*+#.*+)*+"
)
_VALUE_LINES_RE = re.compile(
    r"""(?a)[\s\[(-]*+(?![\w.-]+["']?(?::\s| =))\S++"""
    r"(?:[ \t\r\\+]*+\n[ \t+-]*+\S++(?<!:)(?=[ \t\r\\+]*+(?:\n|\Z)))*"
)
_ESCAPED_NEWLINE_RE = re.compile(r"\\[nr]")
# If the last line of a key is too short to score, it is merged with the previous line.
_KEY_LINE_RE = re.compile(
    r"(?a)[\w+/]{16,}={0,2}(?:[^\w\n]*+\n[^\w+/]*+(?=[+/]*\w)[\w+/]{1,15}+={0,2}(?=[^\w\n]*(?:\n|\Z)))?"
)

# A value assigned to a keyword is also scored as a whole, including symbols. 'author' is not a keyword here.
_ASSIGNED_VALUE_RE = re.compile(
    r"""(?a)(?i:ord|d|orization)?s?(?![a-z])[\w.-]{0,48}+["'\]]{0,2}[ \t]*+(?::=|=>|[:=](?!=))"""
    r"\s*+(?i:bearer |basic )?"
    r"""(?:(["'`])(?i:bearer |basic )?(?P<quoted>(?:\\.|(?!\1).)*+)\1"""
    r"""|(?P<bare>(?:(?![&;]\w+=|[,;.]?(?:\s|\Z))[^"'`])++))"""
)
# A short or unquoted value must contain a symbol, as the score alone can't distinguish it from an identifier
# or an expression. Variable references and masked values such as '******' are excluded.
_VALUE_WITH_SYMBOL_RE = re.compile(
    r"(?![$%]?[{(<].*[})>]s?\Z|\$[A-Z_]+\Z|(.)\1*+\Z)(?=.*[!#$%&*?@^~|]).{6}"
)
_MIN_SCORABLE_CHARS = 16

_SURROUNDING_CHARS = 512
_COMPRESSION_LEVEL = 19
_DICTIONARY_WORD_PATTERN = "^[a-z]{4,12}$"
# Words commonly found in placeholders and config key names.
_PLACEHOLDER_WORDS = """
    access account admin application authorization bearer change changeme client config credentials database
    default development dummy environ environment example getenv header insert local manager password placeholder
    private process production provider public redacted refresh replace request required response sample secret
    service session settings string testing token undefined username value variable your_api_key goes_here
""".split()

_SPAN_FIELDS = [(name, pa.int32()) for name in ("start", "end")]
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            *_SPAN_FIELDS,
            ("novelty", pa.float64()),
            ("match_start", pa.int32()),
        ]
    )
)


def scan_secrets(
    docs: DataFrame, dictionary: bytes | None = None, min_novelty: float = 0.85
) -> DataFrame:
    """Add ``secrets``, an ``array<struct<kind, start, end, novelty, match_start>>`` ordered by start and then kind.

    Spans are code point offsets, end exclusive, and cover the secret without the name it is assigned to.
    ``match_start`` is the start of the full match: that name's offset for the kind 'assign', otherwise ``start``.
    All matches of ``KNOWN_SECRET_PATTERNS`` are reported without scoring. Any other string of 16 or more token
    characters in a sensitive context is reported as 'novel' if its novelty is at least ``min_novelty``; novelty is
    about 1 for random characters and near 0 for content the compressor has already seen. Sensitive contexts include
    values on the lines below their key and the lines of a key block. A value assigned to a keyword is scored as a
    whole if it contains a symbol, or is quoted and has at least 16 characters. ``dictionary`` defaults to
    ``build_compression_dictionary(docs)``.

    Each row is scanned in full and independently, regardless of its id. Null and empty texts have no findings.
    """
    limit_batch_bytes(docs.sparkSession)
    dictionary = dictionary or build_compression_dictionary(docs)

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = NoveltyScorer(dictionary)
        for texts in batches:
            yield pa.array(
                [_scan_text(text, scorer, min_novelty) for text in texts.to_pylist()],
                _FINDINGS_TYPE,
            )

    return docs.withColumn("secrets", find_secrets(sanitized_text()))


def build_compression_dictionary(
    docs: DataFrame, max_words: int = 4096, min_count: int = 10
) -> bytes:
    """Build a Zstandard dictionary from the ``max_words`` most frequent corpus words and common placeholder words.

    A word must occur at least ``min_count`` times; otherwise fragments of secrets would be included on a small corpus.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"], NON_ALPHANUMERIC)
            batch_counts = pa.record_batch(
                {"word": words.vocabulary, "uses": np.bincount(words.codes)}
            )
            yield batch_counts.filter(
                pc.match_substring_regex(words.vocabulary, _DICTIONARY_WORD_PATTERN)
            )

    limit_batch_bytes(docs.sparkSession)
    counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_words, "word string, uses long"
    )
    frequent_words = (
        counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .where(col("uses") >= min_count)
    )
    top_words = frequent_words.orderBy(desc("uses"), "word").limit(max_words)
    # Back-references to the end of the dictionary are cheapest, so the most useful words go last.
    corpus_words = " ".join(row.word for row in reversed(top_words.collect()))
    snake_case = "_".join(_PLACEHOLDER_WORDS)
    camel_case = "".join(map(str.title, _PLACEHOLDER_WORDS))
    return " ".join(
        [
            corpus_words,
            camel_case,
            snake_case.replace("_", "-"),
            snake_case.upper(),
            snake_case,
        ]
    ).encode()


def expand_to_full_matches(secrets: Column) -> Column:
    """Expand each finding's span to its full match, and sort by the new start and then kind."""
    kinds = array(*map(lit, [*KNOWN_SECRET_PATTERNS, NOVEL_KIND]))

    def with_sort_key(span: Column) -> Column:
        expanded = span.withField("start", span.match_start).alias("span")
        return struct(
            span.match_start.alias("start"),
            array_position(kinds, span.kind).alias("rank"),
            expanded,
        )

    return sort_array(transform(secrets, with_sort_key))["span"]


def format_spans(secrets: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


class NoveltyScorer:
    """Scores a substring by how much it adds to the compressed size of its context."""

    def __init__(self, dictionary: bytes) -> None:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(level=_COMPRESSION_LEVEL)
        self._compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_content_size=False
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the marginal compressed size of ``text[start:end]`` relative to that of a random baseline."""
        candidate = text[start:end]
        context = (
            text[end : end + _SURROUNDING_CHARS]
            + text[max(0, start - _SURROUNDING_CHARS) : start]
        )
        # Remove other occurrences so that a repeated secret doesn't compress against itself.
        context = context.replace(candidate, "")
        context_size = self._size(context)
        cost, baseline_cost = (
            self._size(context + suffix) - context_size
            for suffix in (candidate, _generate_random_baseline(candidate))
        )
        return max(cost, 0) / max(baseline_cost, 1)

    def _size(self, text: str) -> int:
        return len(self._compressor.compress(text.encode()))


def _generate_random_baseline(candidate: str) -> str:
    """Generate a deterministic pseudorandom string with the candidate's length and character classes."""
    used_chars = set(candidate)
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    char_classes = (string.digits, lower[:6], lower[6:], upper[:6], upper[6:])
    alphabet = used_chars.union(
        *(chars for chars in char_classes if not used_chars.isdisjoint(chars))
    )
    return "".join(
        random.Random(len(candidate)).choices(sorted(alphabet), k=len(candidate))
    )


def _scan_text(text: str, scorer: NoveltyScorer, min_novelty: float) -> list[tuple]:
    findings = [
        (kind, *match.span(1), None, match.start())
        for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    covered = bytearray(len(text))
    for _, start, end, *_ in findings:
        covered[start:end] = b"\1" * (end - start)
    for start, end in _find_sensitive_candidates(text):
        if (
            0 in covered[start:end]
            and (novelty := scorer.novelty(text, start, end)) >= min_novelty
        ):
            findings.append((NOVEL_KIND, start, end, novelty, start))
            covered[start:end] = b"\1" * (end - start)
    return sorted(findings, key=lambda finding: finding[1])


def _find_sensitive_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans to score. A full value is yielded before its substrings."""
    key_lines = dict(_find_key_block_lines(text))
    yield from key_lines.items()
    keyword_ends = [match.end() for match in _SENSITIVE_CONTEXT_RE.finditer(text)]
    if not (keyword_ends or _TOKEN_PREFIX_RE.search(text)):
        return
    yield from _find_assigned_values(text, keyword_ends)
    yield from _find_multiline_values(text, keyword_ends)
    for match in _CANDIDATE_RE.finditer(text):
        context = text[
            max(0, match.start() - _CONTEXT_CHARS) : match.start()
        ].rpartition("\n")[2]
        # Skip key lines after an escaped newline, which would otherwise match again with a leading 'n'.
        if match.start() + 1 not in key_lines and (
            _SENSITIVE_CONTEXT_RE.search(context) or _TOKEN_PREFIX_RE.match(match[0])
        ):
            yield match.span()


def _find_key_block_lines(text: str) -> Iterator[tuple[int, int]]:
    for block in _KEY_BLOCK_RE.finditer(text):
        body = _ESCAPED_NEWLINE_RE.sub(" \n", block[0])
        for line in _KEY_LINE_RE.finditer(body):
            yield block.start() + line.start(), block.start() + line.end()


def _find_assigned_values(
    text: str, keyword_ends: list[int]
) -> Iterator[tuple[int, int]]:
    cursor = 0
    for keyword_end in keyword_ends:
        if keyword_end >= cursor and (
            match := _ASSIGNED_VALUE_RE.match(text, keyword_end)
        ):
            cursor = match.end()
            if (
                _VALUE_WITH_SYMBOL_RE.match(match[match.lastgroup])
                or len(match["quoted"] or "") >= _MIN_SCORABLE_CHARS
            ):
                yield match.span(match.lastgroup)


def _find_multiline_values(
    text: str, keyword_ends: list[int]
) -> Iterator[tuple[int, int]]:
    cursor = 0
    for keyword_end in keyword_ends:
        if keyword_end >= cursor and (
            assignment := _OPEN_ASSIGNMENT_RE.match(text, keyword_end)
        ):
            cursor = (_VALUE_LINES_RE.match(text, assignment.end()) or assignment).end()
            yield from (
                match.span()
                for match in _CANDIDATE_RE.finditer(text, assignment.end(), cursor)
            )
