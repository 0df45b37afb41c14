"""Normalize texts to the canonical spellings chosen by ``spelling.group_variants``.

The vocabulary can be arbitrarily large, so it is joined with the words of the texts. Each document then carries only
its own replacements, and texts with no replacements are never sent to the Python worker.
"""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, collect_set, length, when

from cardcensus.llm.corpus import document_key, limit_batch_bytes, sanitized_text
from cardcensus.llm.spelling import LETTERS, extract_words
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.sparse_join import (
    sparse_left_join,
    prefilter_by_keys,
    temp_column_name,
)
from cardcensus.sources.scratch import materialize

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ASCII_UPPER_TABLE = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
_REPLACEMENT_RESULT_TYPE = pa.struct({"text": pa.string(), "count": pa.int64()})


def normalize_spelling(
    docs: DataFrame, variants: DataFrame, letters: str = LETTERS
) -> DataFrame:
    """Replace each whole ``word`` from ``variants`` in ``text`` with its ``root``, and add the count as ``n_respelt``.

    Words are tokenized as in ``extract_words``. Replacements preserve all-caps and initial capitalization.
    Everything else is unchanged, including null and empty texts. Texts are rewritten in full regardless of length, and
    rows with null or duplicate ids each keep their own text. Variants containing a null are ignored; if a word has
    several roots, the lexicographically smallest is used. Replacements are not applied transitively.
    """
    limit_batch_bytes(docs.sparkSession)
    non_canonical = variants.filter(col("word") != col("root"))
    roots = materialize(non_canonical.groupBy("word").agg(F.min("root").alias("root")))
    min_length = roots.agg(F.min(length("word"))).first()[0] or 1
    words = extract_words(
        docs.select(document_key().alias("doc_id"), "text"), min_length, letters
    )
    matches = lookup_join(
        prefilter_by_keys(words, roots, ["word"]), roots, ["word"], "inner"
    )
    replacements = matches.groupBy(col("doc_id").alias("key")).agg(
        collect_set(array("word", "root")).alias("note")
    )

    @arrow_udf("struct<text: string, count: long>")
    def rewrite(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        word_pattern = re.compile(f"([{letters}]+)")
        for texts, pairs in batches:
            rows = zip(texts.to_pylist(), pairs.to_pylist())
            yield pa.array(
                [
                    _replace_words(word_pattern.split(text), dict(doc_pairs or ()))
                    for text, doc_pairs in rows
                ],
                _REPLACEMENT_RESULT_TYPE,
            )

    temp_col = temp_column_name()
    joined = sparse_left_join(docs, document_key(), materialize(replacements), temp_col)
    text_to_rewrite = when(col(temp_col).isNotNull(), sanitized_text()).otherwise("")
    rewritten = joined.withColumn(temp_col, rewrite(text_to_rewrite, temp_col))
    count = col(temp_col)["count"]
    text = when(count > 0, col(temp_col)["text"]).otherwise(col("text"))
    return rewritten.withColumns({"text": text, "n_respelt": count}).drop(temp_col)


def _replace_words(tokens: list[str], roots: dict[str, str]) -> tuple[str, int]:
    """Replace the words at the odd indices of ``tokens``; return the joined text and the replacement count."""
    count = 0
    for i in range(1, len(tokens), 2):
        if (root := roots.get(tokens[i].translate(_ASCII_LOWER_TABLE))) is not None:
            tokens[i], count = _match_case(tokens[i], root), count + 1
    return "".join(tokens), count


def _match_case(word: str, root: str) -> str:
    if word.translate(_ASCII_LOWER_TABLE) != word == word.translate(_ASCII_UPPER_TABLE):
        return root.translate(_ASCII_UPPER_TABLE)
    return (
        root[:1].translate(_ASCII_UPPER_TABLE) + root[1:]
        if word[0] in string.ascii_uppercase
        else root
    )
