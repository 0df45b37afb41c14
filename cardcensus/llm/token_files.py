"""Flat token files: raw little-endian ids, with a separator after each document and no index.

Spark lists the files and distributes their blocks across tasks. Tasks read and write byte ranges through
PyArrow, so the directory must be on a file system that both can access: a shared mount, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from cardcensus.llm.arrays import build_list_array, to_utf8_bytes
from cardcensus.llm.bpe import BpeCodec, Vocabulary
from cardcensus.llm.corpus import limit_batch_bytes, sanitized_text
from cardcensus.operators.ordered import SortedRows
from cardcensus.sources.files import HadoopFolder
from cardcensus.sources.scratch import materialize

END_OF_TEXT = "<|endoftext|>"
BLOCK_TOKENS = 2**21


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in the token files under ``path``, whose ids have NumPy dtype ``id_type``.

    Returns ``file``, the document's zero-based ``ordinal`` and token ``offset`` in that file, ``n_tokens``
    excluding the separator, and ``terminated``. Files are scanned in independent blocks of ``block_tokens``,
    and a prefix scan over the block summaries resolves documents that cross block boundaries.

    Two consecutive separators delimit an empty document. Tokens after a file's last separator form
    an unterminated document; trailing bytes that don't make up a full token are ignored. Empty files
    and directories produce no rows.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    files = listing.select(
        col("path").alias("file"),
        expr(f"length div {np.dtype(id_type).itemsize}").alias("size"),
    )
    starts = explode(sequence(lit(0), col("size") - 1, lit(block_tokens)))
    blocks = files.filter(col("size") > 0).withColumn("start", starts)

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                ends = _find_document_ends(
                    **block,
                    block_tokens=block_tokens,
                    separator=separator,
                    id_type=id_type,
                )
                yield batch.slice(row_idx, 1).append_column(
                    "ends", build_list_array(ends, np.array([0, len(ends)]))
                )

    # Each block row is tiny but represents megabytes of I/O, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "file string, size long, start long, ends array<long>"
    scanned = materialize(
        blocks.repartition(num_partitions, "file", "start").mapInArrow(
            find_separators, schema
        )
    )

    summaries = scanned.select(
        "file", "start", F.size("ends").alias("count"), array_max("ends").alias("last")
    )
    running_stats = SortedRows(summaries, ["start"], ["file"]).with_earlier(
        sums={"ended_before": col("count")}, maxima={"last_before": col("last")}
    )
    first_offset = coalesce(col("last_before") + 1, lit(0))
    spans = transform(
        "ends",
        lambda end, index: struct(
            (coalesce("ended_before", lit(0)) + index).alias("ordinal"),
            coalesce(get("ends", index - 1) + 1, first_offset).alias("offset"),
            end.alias("end"),
        ),
    )
    documents = scanned.join(running_stats, ["file", "start"]).select(
        "file", "size", inline(spans)
    )
    length = col("end") - col("offset")
    terminated = col("end") < col("size")
    return documents.select(
        "file",
        "ordinal",
        "offset",
        length.alias("n_tokens"),
        terminated.alias("terminated"),
    )


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, separator: str = END_OF_TEXT
) -> DataFrame:
    """Tokenize every row and write it to the new directory ``path``, one file per partition.

    Returns each document's location as ``doc_id``, ``file`` and ``ordinal``. Null and empty texts become empty
    documents. Special token strings in the input are encoded as ordinary text, so they can't end a document early.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    parent_dir = HadoopFolder(docs.sparkSession, parent or ".")
    if parent_dir.has(name):
        raise FileExistsError(path)
    output_uri = parent_dir.uri_of(name)
    fs, output_dir = _resolve_filesystem(output_uri)
    fs.create_dir(output_dir)
    separator_bytes = np.array(
        [vocabulary.specials[separator]], vocabulary.id_type
    ).tobytes()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(vocabulary, plain=True)
        rows_written = 0
        file = f"part-{TaskContext.get().partitionId():05d}.bin"
        # Spark ignores files starting with '_', so partial output from a failed task attempt is never read.
        temp_path = f"{output_dir}/_{file}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for batch in batches:
                encoded = (
                    codec.encode(text).astype(vocabulary.id_type)
                    for text in to_utf8_bytes(batch["text"])
                )
                stream.write(
                    b"".join(ids.tobytes() + separator_bytes for ids in encoded)
                )
                files, ordinals = pa.repeat(
                    f"{output_uri}/{file}", len(batch)
                ), rows_written + np.arange(len(batch))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "file": files, "ordinal": ordinals}
                )
                rows_written += len(batch)
        fs.move(temp_path, f"{output_dir}/{file}")

    limit_batch_bytes(docs.sparkSession)
    # Sort within partitions so that task retries write identical files.
    texts = docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    return materialize(
        texts.mapInArrow(write_partition, "doc_id long, file string, ordinal long")
    )


def _find_document_ends(
    file: str, size: int, start: int, block_tokens: int, separator: int, id_type: str
) -> np.ndarray:
    """Return a block's separator offsets, plus the end-of-file offset if it is the last block and is unterminated."""
    fs, path = _resolve_filesystem(file)
    itemsize = np.dtype(id_type).itemsize
    stop = min(start + block_tokens, size)
    with fs.open_input_file(path) as source:
        ids = np.frombuffer(
            source.read_at((stop - start) * itemsize, start * itemsize), id_type
        )
    ends = start + np.flatnonzero(ids == separator)
    return np.append(ends, size) if stop == size and ids[-1] != separator else ends


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop URI to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )
