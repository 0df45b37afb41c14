"""Line-level deduplication: remove the blocks of lines that a document shares with an earlier one.

For each line that is rare or part of a block, a document is paired only with the first document containing it.
A line too short to be a block or a passage also pairs it with the first documents containing the shortest ones that
start or end at that line, so there are at most five pairs per line. Pairs are aligned in full on line hashes,
with the shorter document shuffled to the longer one. Text is only moved when it needs to be edited.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    arrow_udf,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardcensus.functions.values import bind_once
from cardcensus.llm.corpus import document_key, limit_batch_bytes, sanitized_text
from cardcensus.llm.patience import (
    LineSignatures,
    find_aligned_blocks,
    find_moved_blocks,
)
from cardcensus.operators.skew import MAX_HOT_KEYS, MIN_ROWS_PER_SALT, lookup_join
from cardcensus.operators.sparse_join import sparse_left_join, temp_column_name
from cardcensus.operators.stack import union_by_name
from cardcensus.sources.scratch import materialize

_PADDING_CHARS = " \t\r"
# A document's shorter candidates are aligned in groups of about this many lines, or its own line count if larger.
LINES_PER_GROUP = 20_000


def dedup_lines(
    docs: DataFrame, drop_emptied: bool = True, **thresholds: int
) -> DataFrame:
    """Remove the lines that ``find_duplicate_lines`` reports for the given ``thresholds``.

    ``n_chars`` is updated if the column exists. With ``drop_emptied``, documents left with only blank
    lines are dropped. Rows without duplicate lines, including null and empty texts, are unchanged.
    """
    deletions_col = temp_column_name()
    edits = materialize(find_duplicate_lines(docs, **thresholds).toDF("key", "note"))
    joined = sparse_left_join(docs, document_key(), edits, deletions_col)
    is_unchanged = col(deletions_col).isNull()
    edited = joined.withColumn(
        "text",
        when(is_unchanged, col("text")).otherwise(_remove_lines(col(deletions_col))),
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        edited = edited.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    if drop_emptied:
        edited = edited.filter(
            is_unchanged | (btrim("text", lit(_PADDING_CHARS + "\n")) != "")
        )
    return edited.drop(deletions_col)


def find_duplicate_lines(
    docs: DataFrame,
    max_frequency: int = 20,
    min_block_bytes: int = 40,
    passage_bytes: int = 160,
) -> DataFrame:
    """Return ``key`` (see ``document_key``) and the zero-based ``lines`` to delete for each document with duplicates.

    The document with the lower id is the earlier one; lines are trimmed before comparison.
    Two documents overlap if they share a rare line, meaning one that occurs at most ``max_frequency``
    times. More frequent lines also count, regardless of frequency, if they reach ``min_block_bytes``
    alone or in a run, or make up a whole document.

    An aligned block is removed if it reaches ``min_block_bytes`` or is the whole document; a moved or
    repeated block is removed if it reaches ``passage_bytes``. The first document containing a line always keeps it.
    Rows with a null id are ignored. Duplicate rows count as one document and get the same edits; texts
    that share an id are ordered by hash.
    """
    limit_batch_bytes(docs.sparkSession)

    @arrow_udf("array<array<int>>")
    def find_deletions(groups: pa.Array) -> pa.Array:
        deletions = [
            _find_group_deletions(group, min_block_bytes)
            for group in _unpack_groups(groups, passage_bytes)
        ]
        return pa.array(deletions, pa.list_(pa.list_(pa.int32())))

    signatures = materialize(_build_line_signatures(docs))
    pairs = materialize(
        _find_candidate_pairs(signatures, max_frequency, min_block_bytes, passage_bytes)
    )
    aligned = _build_alignment_groups(pairs, signatures).select(
        col("party.key").alias("key"), find_deletions("party").alias("lines")
    )
    duplicates = aligned.select(inline(arrays_zip("key", "lines"))).select(
        "key", explode("lines").alias("line")
    )
    return duplicates.groupBy("key").agg(sort_array(collect_set("line")).alias("lines"))


def _build_line_signatures(docs: DataFrame) -> DataFrame:
    """Compute the hash and byte size of every line in each document."""
    lines = transform(
        split(sanitized_text(), "\n"), lambda line: btrim(line, lit(_PADDING_CHARS))
    )
    split_docs = docs.filter(col("doc_id").isNotNull()).select(
        document_key().alias("key"), lines.alias("lines")
    )
    return split_docs.select(
        "key",
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines", lambda line: octet_length(line)).alias("sizes"),
    ).distinct()


def _find_candidate_pairs(
    signatures: DataFrame, max_frequency: int, min_block_bytes: int, passage_bytes: int
) -> DataFrame:
    """Return the pairs to align: keys and line counts of the longer (``host``) and shorter (``guest``) document."""
    numbered = transform(
        "sizes", lambda size, index: struct(get("hashes", index), size, index)
    )
    non_blank = F.filter(
        numbered.cast("array<struct<hash: long, size: int, place: int>>"),
        lambda line: line.size > 0,
    )
    with_length = signatures.select(
        "key", F.size("sizes").alias("length"), non_blank.alias("written")
    )
    exploded = with_length.select(
        "key", "length", F.size("written").alias("n_lines"), posexplode("written")
    )
    lines = exploded.select("key", "length", "n_lines", "pos", "col.*")
    repeated = _with_first_occurrence(lines).repartition("key")

    seen_earlier = col("first.key") != col("key")
    row_number = F.row_number().over(
        Window.partitionBy("key", seen_earlier).orderBy("pos")
    )
    runs = repeated.withColumn("run", when(seen_earlier, col("pos") - row_number))
    is_rare = col("frequency") <= max_frequency
    in_block = F.sum("size").over(Window.partitionBy("key", "run")) >= min_block_bytes
    all_lines_seen = count("run").over(Window.partitionBy("key")) == col("n_lines")
    flagged = runs.withColumn(
        "telling", seen_earlier & (is_rare | in_block | all_lines_seen)
    )
    with_blocks = _with_block_hashes(flagged, min_block_bytes, passage_bytes)
    candidates = with_blocks.filter(col("telling") | (F.size("blocks") > 0))
    by_line = materialize(
        candidates.select("key", "length", "first", "telling", "blocks")
    )
    by_block = _with_first_occurrence(
        by_line.select("key", "length", "telling", explode("blocks").alias("hash"))
    )

    anchors = union_by_name([by_line, by_block]).filter(col("telling") & seen_earlier)
    sides = struct("length", "key"), struct("first.length", "first.key")
    longer = greatest(*sides)
    shorter = least(*sides)
    pairs = anchors.select(
        longer["key"], shorter["key"], longer["length"], shorter["length"]
    )
    return pairs.toDF("host", "guest", "host_length", "guest_length").distinct()


def _with_first_occurrence(df: DataFrame) -> DataFrame:
    """Keep rows with a duplicated ``hash``, adding its ``frequency`` and the ``first`` document containing it."""
    hash_stats = df.groupBy("hash").agg(
        count("*").alias("frequency"), F.min(struct("key", "length")).alias("first")
    )
    repeated = materialize(hash_stats.filter(col("frequency") > 1))
    # The frequencies already identify the skewed hashes. Broadcast those so their rows join without a shuffle.
    skewed = repeated.filter(col("frequency") > MIN_ROWS_PER_SALT).orderBy(
        desc("frequency"), "hash"
    )
    hot_keys = broadcast(materialize(skewed.limit(MAX_HOT_KEYS)))
    return df.join(hot_keys, "hash").unionByName(
        df.join(hot_keys, "hash", "left_anti").join(repeated, "hash")
    )


def _with_block_hashes(lines: DataFrame, *min_sizes: int) -> DataFrame:
    """Add ``blocks``: for each minimum size above a line's own, hash the shortest blocks that start or end there."""

    def is_block(span: Column, min_size: int) -> Column:
        n_lines = F.size(span)
        size = aggregate(span["size"], lit(0), lambda acc, x: acc + x)
        is_contiguous = span[n_lines - 1].pos - span[0].pos == n_lines - 1
        return (
            (n_lines > 1)
            & is_contiguous
            & ((size >= min_size) | (n_lines == col("n_lines")))
        )

    def hash_span(span: Column) -> Column:
        # Relative line offsets account for the blank lines in between.
        return xxhash64(
            transform(span, lambda line: xxhash64(line.hash, line.place - col("place")))
        )

    def build_spans(min_size: int) -> list[Column]:
        neighbours = collect_list(struct("pos", "place", "hash", "size"))
        max_offset = max(min_size - 1, 0)
        forward = neighbours.over(
            doc_window.orderBy("begin").rangeBetween(0, max_offset)
        )
        backward = neighbours.over(
            doc_window.orderBy("end").rangeBetween(-max_offset, 0)
        )
        return [
            struct(span.alias("lines"), lit(min_size).alias("least"))
            for span in (forward, backward)
        ]

    doc_window = Window.partitionBy("key")
    with_end = lines.withColumn("end", F.sum("size").over(doc_window.orderBy("pos")))
    with_offsets = with_end.withColumn("begin", col("end") - col("size"))
    with_spans = with_offsets.withColumn(
        "blocks",
        array(*(span for min_size in min_sizes for span in build_spans(min_size))),
    )
    blocks = F.filter("blocks", lambda span: is_block(span.lines, span.least))
    return with_spans.withColumn(
        "blocks",
        array_distinct(transform(blocks, lambda block: hash_span(block.lines))),
    )


def _build_alignment_groups(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Build groups (``party``) of a host's line signatures followed by its guests'. Skewed hosts get several groups."""
    group_lines = greatest(F.max("host_length"), lit(LINES_PER_GROUP))
    hosts = materialize(
        pairs.groupBy("host").agg(
            ceil(F.sum("guest_length") / group_lines).alias("parties")
        )
    )
    with_group_counts = lookup_join(
        pairs.select("host", "guest"),
        materialize(hosts.filter("parties > 1")),
        ["host"],
    )
    salt = pmod(xxhash64("guest"), coalesce("parties", lit(1))).alias("number")

    def select_signatures(key_col: str) -> DataFrame:
        return signatures.select(
            col("key").alias(key_col), struct("key", "hashes", "sizes").alias("outline")
        )

    salted_pairs = lookup_join(
        with_group_counts.select("host", "guest", salt),
        select_signatures("guest"),
        ["guest"],
        "inner",
    )
    guest_signature = col("outline").withField("is_later", col("guest") > col("host"))
    guests = salted_pairs.groupBy("host", "number").agg(
        collect_list(guest_signature).alias("guests")
    )
    salts = explode(sequence(lit(0).cast("long"), col("parties") - 1))
    groups = (
        hosts.join(select_signatures("host"), "host")
        .withColumn("number", salts)
        .join(guests, ["host", "number"])
    )
    host_signature = col("outline").withField("is_later", lit(False))
    return groups.select(concat(array(host_signature), "guests").alias("party"))


def _unpack_groups(
    groups: pa.Array, passage_bytes: int
) -> Iterator[list[tuple[LineSignatures, bool]]]:
    """Yield each group as a list of (line signatures, whether the document is later than the host)."""
    members = pc.list_flatten(groups)
    columns = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("hashes", "sizes", "is_later")
    )
    entries = (
        (LineSignatures(hashes.tolist(), sizes.tolist(), passage_bytes), is_later)
        for hashes, sizes, is_later in zip(*columns)
    )
    return (
        list(islice(entries, size)) for size in pc.list_value_length(groups).to_pylist()
    )


def _find_group_deletions(
    group: list[tuple[LineSignatures, bool]], min_block_bytes: int
) -> list[list[int]]:
    """Return the lines to delete per member, comparing the host to earlier guests and later guests to the host."""
    (host, _), *guests = group
    host_deletions = _find_common_lines(
        [guest for guest, is_later in guests if not is_later], host, min_block_bytes
    )
    return [
        host_deletions,
        *(
            _find_common_lines([host], guest, min_block_bytes) if is_later else []
            for guest, is_later in guests
        ),
    ]


def _find_common_lines(
    earlier_docs: list[LineSignatures], later: LineSignatures, min_block_bytes: int
) -> list[int]:
    min_size = min(min_block_bytes, later.size())
    aligned = [
        block
        for earlier in earlier_docs
        for block in find_aligned_blocks(earlier, later)
        if later.size(block) >= min_size
    ]
    # Blocks can overlap heavily, so merge them instead of listing a line once per block.
    common = []
    for block in sorted(
        aligned + find_moved_blocks(earlier_docs, later), key=lambda block: block.start
    ):
        common += range(max(block.start, common[-1] + 1 if common else 0), block.stop)
    return common


def _remove_lines(deleted_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), F.size(lines) - 1), deleted_indices)
        return array_join(transform(remaining, lambda index: lines[index]), "\n")

    return bind_once(split(sanitized_text(), "\n"), join_remaining)
