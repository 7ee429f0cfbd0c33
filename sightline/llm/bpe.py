"""Byte-level BPE with sentencepiece as the merge engine.

A rank file (token bytes and rank per line) is written out as a sentencepiece
BPE model: each token becomes a piece whose characters stand for its bytes,
scored by its negative rank, with identity normalisation.  Texts are split by
the vocabulary's pattern and every part is encoded separately; decoding maps
ids back to the tokens' bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import text_or_empty
from sightline.session import ship_package

# How the vocabulary splits texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts repeat their words: parts seen before are looked up.  Emptied when full.
REMEMBERED_PARTS = 200_000

# Each byte as a character of its own that is no white space or control character.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Token bytes in rank order from a rank file beside the driver: base64 token and rank per line."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, float or whole number."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """The tokens as a serialised sentencepiece BPE model; ids are ranks, and one unknown piece follows them."""
    pieces = [
        _field(1, _field(1, "".join(BYTE_CHARS[b] for b in token).encode()) + _field(2, float(-rank)))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normalizer)


class Encoder:
    """Encodes texts with a model made by ``sentencepiece_model``."""

    def __init__(self, tokens: list[bytes], model: bytes, pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        self.parts = regex.compile(pattern)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ranks = {token: (rank,) for rank, token in enumerate(tokens)}
        self.known: dict[str, tuple[int, ...]] = {}

    def part(self, part: str) -> tuple[int, ...]:
        data = part.encode()
        # A part that is a token is that token, however its merges would go.
        ids = self.ranks.get(data) or tuple(self.pieces.encode("".join(map(BYTE_CHARS.__getitem__, data))))
        if len(self.known) >= REMEMBERED_PARTS:
            self.known.clear()
        if len(part) <= 64:
            self.known[part] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        known = self.known.get
        for match in self.parts.finditer(text):
            part = match[0]
            ids += known(part) or self.part(part)
        return ids


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, carried: tuple[str, ...] = ()) -> DataFrame:
    """doc_id and the token ids of each text, then the ``carried`` columns; null and empty texts have no ids.

    Every row is encoded by itself and in its place, so repeated rows repeat
    their ids and sorted rows stay sorted.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokens = read_ranks(ranks_path)
    shared = spark.sparkContext.broadcast((tokens, sentencepiece_model(tokens)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value, pattern)
        for batch in batches:
            # A few texts at a time bound the memory that their ids take.
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                ids = pa.array([encoder.encode(text.as_py()) for text in some.column(1)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([some.column(0), ids, *some.columns[2:]], ["doc_id", "ids", *carried])

    kinds = {name: docs.schema[name].dataType.simpleString() for name in ("doc_id", *carried)}
    schema = ", ".join([f"doc_id {kinds['doc_id']}", "ids array<int>", *[f"{name} {kinds[name]}" for name in carried]])
    return docs.select("doc_id", text_or_empty().alias("text"), *carried).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, ids and the bytes that the ids stand for; null ids decode to nothing."""
    spark = encoded.sparkSession
    shared = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            data = [b"".join(map(token, ids.values.to_numpy(zero_copy_only=False).tolist())) if ids.is_valid else b"" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(data, pa.binary())], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Round trip of every text: token count, and SHA-256 of the ids (as decimals) and of the decoded bytes."""
    decoded = decode_ids(encode_texts(docs, ranks_path), ranks_path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
