"""Byte-level BPE vocabularies, loaded from a tokenizer's JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from cardcensus.llm.arrays import sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern for byte-level BPE. Whitespace is matched 1,000 characters at a time, which
# produces the same splits as \s+ but avoids overflowing the regex engine's stack on very long runs.
_SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{1000})*\s{1,1000}(?!\S)|\s+"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token, indexed by id, and the ids of the special tokens."""

    pieces: list[bytes]
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        Only the driver needs the file. Raises ValueError for unsupported settings that would change the token ids.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unicode_to_byte = _byte_level_alphabet()
        pieces = {token_id: text.encode() for text, token_id in special_tokens.items()}
        for token, token_id in config["model"]["vocab"].items():
            if token not in special_tokens:
                pieces[token_id] = token.translate(unicode_to_byte).encode("latin-1")
        return cls(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
            special_tokens,
        )

    @property
    def id_type(self) -> str:
        """The narrowest NumPy dtype that fits every token id."""
        return "<u2" if len(self.pieces) <= 2**16 else "<u4"


class BpeCodec:
    """BPE encoder and decoder for a vocabulary. With ``plain``, special tokens are encoded as ordinary text."""

    def __init__(self, vocabulary: Vocabulary, plain: bool = False) -> None:
        pieces = vocabulary.pieces
        special_tokens = vocabulary.specials
        ranks = {
            piece: token_id
            for token_id, piece in enumerate(pieces)
            if piece and token_id not in special_tokens.values()
        }
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={} if plain else special_tokens,
        )
        # A space followed by a visible character always starts a pre-token, and no merge crosses that boundary.
        ambiguous_bytes = (
            bytes(range(33))
            + _UNICODE_SPACE_LEAD_BYTES
            + b"".join(text.encode()[:1] for text in special_tokens)
        )
        self.opens_word = np.array(
            [
                piece[:1] == b" " and piece[1:2] not in ambiguous_bytes
                for piece in pieces
            ]
        )

    def encode(self, text: bytes) -> np.ndarray:
        return self._encoding.encode_to_numpy(text.decode(), allowed_special="all")

    def bytes_of(self, ids: np.ndarray) -> bytes:
        return self._encoding.decode_bytes(ids.tolist())


def decode_id_lists(pieces: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = pieces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(pieces))))
    _, token_offsets, data = tokens.buffers()
    row_offsets = np.frombuffer(token_offsets, np.int32)[
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    buffer = memoryview(data or b"")
    return pa.array(
        [
            str(buffer[start:end], "utf-8", "replace")
            for start, end in zip(row_offsets, row_offsets[1:])
        ],
        pa.string(),
    )


def _byte_level_alphabet() -> dict[int, int]:
    """Map code points from U+0100 up to the bytes they escape in vocabulary files. Printable bytes are not escaped."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=256))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = "dropout", "continuing_subword_prefix", "end_of_word_suffix"
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or config.get("normalizer")
    ):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    for token in config["added_tokens"]:
        if " " in token["content"] or any(
            map(token.get, ("lstrip", "rstrip", "single_word"))
        ):
            return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))
