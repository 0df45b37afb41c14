"""CLI for the corpus operators. Each command reads Parquet and writes its output to a new directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardcensus.llm import jaccard_join, sharding
from cardcensus.llm.bpe import Vocabulary
from cardcensus.llm.chunked_bpe import encode
from cardcensus.llm.decontamination import drop_contaminated
from cardcensus.llm.fingerprints import fingerprint
from cardcensus.llm.hard_negatives import build_sorted_lists, mine_hard_negatives
from cardcensus.llm.line_dedup import dedup_lines
from cardcensus.llm.respelling import normalize_spelling
from cardcensus.llm.secret_scan import scan_secrets
from cardcensus.llm.spelling import count_words, group_variants, extract_words
from cardcensus.llm.token_files import count_tokens
from cardcensus.llm.toxicity import score_toxicity, train_toxicity
from cardcensus.llm.training_examples import build_training_examples
from cardcensus.llm.url_filter import classify_captures
from cardcensus.llm.vector_approximation import build_approximations, search_top_k
from cardcensus.llm.vectors import SCALE, PagedIndex
from cardcensus.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    handler, source, output_path = map(options.pop, ("handler", "source", "out"))
    result = handler(spark, source, **options)
    if handler is _shard:
        sharding.write_shards(result, output_path)
    else:
        result.write.parquet(output_path)


def _secrets(spark: SparkSession, source: str, min_novelty: float = 0.85) -> DataFrame:
    """Add the spans of likely credentials to each document."""
    return scan_secrets(spark.read.parquet(source), min_novelty=min_novelty)


def _toxicity(spark: SparkSession, source: str, labels: str) -> DataFrame:
    """Train on the labelled documents and add a toxicity score to every document."""
    docs = spark.read.parquet(source)
    return score_toxicity(docs, train_toxicity(docs, spark.read.parquet(labels)))


def _dedup_lines(
    spark: SparkSession, source: str, max_frequency: int = 20
) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return dedup_lines(spark.read.parquet(source), max_frequency=max_frequency)


def _dedup(
    spark: SparkSession,
    source: str,
    shingle_words: int = jaccard_join.SHINGLE_WORDS,
    threshold: float = jaccard_join.THRESHOLD,
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(
        spark.read.parquet(source), shingle_words, threshold
    )


def _decontaminate(
    spark: SparkSession, source: str, benchmark: str, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(
        spark.read.parquet(source), spark.read.parquet(benchmark), window, slop
    )


def _fingerprint(spark: SparkSession, source: str, unspaced: str = "") -> DataFrame:
    """Add a bottom-k sketch to each document. Unspaced scripts, such as Han,Thai, are shingled by character."""
    return fingerprint(
        spark.read.parquet(source), unspaced=unspaced.replace(",", " ").split()
    )


def _encode(spark: SparkSession, source: str, tokenizer: str) -> DataFrame:
    """Add token ids using a byte-level BPE tokenizer loaded from its JSON file."""
    return encode(spark.read.parquet(source), Vocabulary.load(tokenizer))


def _shard(
    spark: SparkSession,
    source: str,
    target_bytes: int = 2**30,
    by: str = "source,lang,n_chars",
) -> DataFrame:
    """Write the documents as shards of equal byte size, clustered by metadata."""
    return sharding.assign_shards(
        spark.read.parquet(source), None, target_bytes, by.split(",")
    )


def _filter_urls(spark: SparkSession, source: str, entries: str) -> DataFrame:
    """Flag captures that were blocked by the list entries in effect at fetch time."""
    return classify_captures(spark.read.parquet(source), spark.read.parquet(entries))


def _count_tokens(
    spark: SparkSession, source: str, separator: int, id_type: str = "<u2"
) -> DataFrame:
    """List the documents in a directory of flat token files, with their token counts."""
    return count_tokens(spark, source, separator, id_type)


def _approximate(
    spark: SparkSession, source: str, scale: float = SCALE, bits: int = 6
) -> DataFrame:
    """Build a reusable search index of the embeddings and their approximations."""
    return build_approximations(spark.read.parquet(source), scale, bits).to_rows()


def _search(spark: SparkSession, source: str, queries: str, k: int = 5) -> DataFrame:
    """Find the exact top-k embeddings by inner product for each query."""
    return search_top_k(
        _load_or_build_index(spark, source, build_approximations),
        spark.read.parquet(queries),
        k,
    )


def _spellings(
    spark: SparkSession, source: str, min_length: int = 7, min_ratio: int = 10
) -> DataFrame:
    """List the words in the documents, each with the much more frequent word at edit distance one."""
    return group_variants(
        count_words(extract_words(spark.read.parquet(source), min_length), min_length),
        min_ratio,
    )


def _respell(spark: SparkSession, source: str, variants: str) -> DataFrame:
    """Replace spelling variants with the canonical forms listed by 'spellings'."""
    return normalize_spelling(spark.read.parquet(source), spark.read.parquet(variants))


def _sort_lists(spark: SparkSession, source: str, scale: float = SCALE) -> DataFrame:
    """Build a reusable index of labelled embeddings and their sorted lists for hard negative mining."""
    return build_sorted_lists(spark.read.parquet(source), scale).to_rows()


def _negatives(
    spark: SparkSession,
    source: str,
    anchors: str,
    positives: int = 5,
    negatives: int = 3,
) -> DataFrame:
    """Mine hard negatives from labelled embeddings for each anchor's top positives."""
    index = _load_or_build_index(spark, source, build_sorted_lists)
    return mine_hard_negatives(index, spark.read.parquet(anchors), positives, negatives)


def _examples(spark: SparkSession, source: str, documents: str) -> DataFrame:
    """Build training examples by joining mined negatives to their document texts."""
    return build_training_examples(
        spark.read.parquet(source), spark.read.parquet(documents)
    )


def _load_or_build_index(
    spark: SparkSession, source: str, build_index: Callable[[DataFrame], PagedIndex]
) -> PagedIndex:
    """Load the index stored at ``source``, or build one if ``source`` contains raw embeddings."""
    df = spark.read.parquet(source)
    return (
        build_index(df) if "embedding" in df.columns else PagedIndex.read(spark, source)
    )


_COMMANDS: tuple[Callable[..., DataFrame], ...] = (
    _secrets,
    _toxicity,
    _dedup_lines,
    _dedup,
    _decontaminate,
    _fingerprint,
    _encode,
    _shard,
    _filter_urls,
    _count_tokens,
    _approximate,
    _search,
    _spellings,
    _respell,
    _sort_lists,
    _negatives,
    _examples,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per handler and an option for each handler parameter after ``source``."""
    parser = argparse.ArgumentParser(
        prog="cardcensus.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True)
    for handler in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__[1:].replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("source", help="the file or folder to read")
        subparser.add_argument("out", help="the new folder to write")
        for name, parameter in list(inspect.signature(handler).parameters.items())[2:]:
            optional_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else optional_kwargs
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=parameter.annotation, **kwargs
            )
    return parser
