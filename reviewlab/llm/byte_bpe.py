"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists byte strings in the order in which they were merged. Sentencepiece
merges the neighbours whose joint piece scores highest, so pieces scored by their
negative rank merge in the same order. Bytes are written as one printable character
each, and normalisation is off, so that any text passes unchanged.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.strings import blocks
from reviewlab.llm.tables import documents

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How a text is split before merging, published with the rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pre-tokens whose ids a task remembers.
REMEMBERED = 500_000

#: One printable character for every byte.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank. The file is small and read on the driver."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in ranked]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the tokens' ranks.

    The unknown piece, which sentencepiece demands, follows the last rank.
    """
    pieces = [_field(1, _field(1, "".join(BYTE_CHARS[b] for b in token).encode()) + _field(2, -float(rank))) for rank, token in enumerate(tokens)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    none = (1 << 64) - 1
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens)) + b"".join(_field(k, none) for k in (41, 42, 43))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes texts to ids, pre-token by pre-token, and decodes them."""

    def __init__(self, tokens: list[bytes]):
        import regex
        import sentencepiece

        self.tokens = tokens
        self.ids = {token: np.uint32(rank).tobytes() for rank, token in enumerate(tokens)}
        self.split = regex.compile(SPLIT).findall
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of pre-tokens: a token's own, else what merging its bytes leaves."""
        written = []
        for part in parts:
            raw = part.encode()
            self.known[part] = self.ids.get(raw, b"")
            written.append("" if raw in self.ids else "".join([BYTE_CHARS[b] for b in raw]))
        for part, ids in zip(parts, self.pieces.encode(written, num_threads=1)):
            if ids:
                self.known[part] = np.array(ids, np.uint32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [self.split(text) for text in texts]
        self._learn(list({part for parts in split for part in parts}.difference(self.known)))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[k] for k in np.frombuffer(ids, "<u4").tolist()])


def _encoded(batches: Iterator[pa.RecordBatch], tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
    codec = Codec(tokens)
    for batch in batches:
        for part in blocks(batch):
            ids = codec.encode([text or "" for text in part.column("text").to_pylist()])
            decoded = pa.array([codec.decode(x) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()), decoded], names=["doc_id", "ids", "decoded"])


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode every text by byte-level BPE, without special tokens, and decode the ids again.

    Returns doc_id, ids (little-endian unsigned 32-bit integers) and decoded (bytes), a row
    for each row of ``docs``; null text counts as empty and has no ids. ``rank_file`` is a
    path on the driver; by default the multilingual file in the folder TOKENIZER_DIR.
    """
    tokens = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return docs.select("doc_id", "text").mapInArrow(partial(_encoded, tokens=tokens), "doc_id long, ids binary, decoded binary")


def token_digest(encoded: DataFrame) -> DataFrame:
    """Number of tokens and hashes of the ids and of the decoded bytes."""
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """What byte-level BPE makes of every document, as hashes."""
    return token_digest(encode_documents(documents(spark, data_dir)))
