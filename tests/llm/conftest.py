import os
from pathlib import Path

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from cardcensus.llm import vectors
from cardcensus.llm.bpe import DEFAULT_TOKENIZER, Vocabulary
from cardcensus.session import session_settings

# Disable Hypothesis deadlines: background Spark load makes test timings unreliable.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture
def tiny_batches(spark):
    """Limit the Arrow batch size so that every partition and group spans many batches."""
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "500"}):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    """Load the reference tokenizer from the ``tokenizers`` library, which provides the expected ids."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    )


@pytest.fixture
def many_tiles(spark, as_if_large, monkeypatch):
    """Lower the tiling limits so that a few hundred vectors span many pages, stripes and query groups."""
    monkeypatch.setattr(vectors, "_PAGE_ROWS", 16)
    monkeypatch.setattr(vectors, "_PAGES_PER_STRIPE", 4)
    monkeypatch.setattr(vectors, "_COMPONENTS_PER_GROUP", 1000)
    monkeypatch.setattr(vectors, "_QUERIES_AT_ONCE", 7)
