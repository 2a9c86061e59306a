"""Byte-level BPE with sentencepiece: the model is written straight from a rank file, so
nothing is trained and the ids are those of the rank file's own tokenizer."""

import base64
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the public rank files split a text; each match is encoded for itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces are text, so each byte stands as one visible character: itself where it is
#: visible in Latin-1, else the next free one from U+0100 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
HIDDEN = [b for b in range(256) if b not in VISIBLE]
BYTE_CHARS = {b: chr(b) for b in VISIBLE} | {b: chr(256 + i) for i, b in enumerate(HIDDEN)}
CHAR_BYTES = {c: b for b, c in BYTE_CHARS.items()}
AS_CHARS = str.maketrans({chr(b): c for b, c in BYTE_CHARS.items() if chr(b) != c})

#: No match of SPLIT reaches across the start of such a chunk: a run of anything but white
#: space with the blank before it, or what else there is of white space. Chunks are quick
#: to find and come up again and again, so their ids are remembered.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Chunks that a worker process remembers; beyond it, it starts afresh.
REMEMBERED = 200_000
#: Texts whose new chunks are encoded in one call.
TOGETHER = 64


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message: bytes, a float or a small whole number."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + _varint(n >> 7)


def sentencepiece_model(rank_file: str) -> bytes:
    """Serialise a sentencepiece BPE model from lines "base64 of the token, rank", ranks
    counting from 0. A piece scores the negative of its rank, so the best pair to merge is
    the one of lowest rank, and its id is its rank. Text is not normalised in any way."""
    with open(rank_file, "rb") as lines:
        tokens = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in tokens] != list(range(len(tokens))):
        raise ValueError(f"the ranks of {rank_file} do not count from 0 without a gap")
    pieces = [_field(1, "".join(map(BYTE_CHARS.get, token)).encode()) + _field(2, float(-rank)) for rank, token in tokens]
    unknown = _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)
    bpe = _field(3, 2)
    untouched = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in [*pieces, unknown]) + _field(2, bpe) + _field(3, untouched)


class Encoder:
    """Encodes texts and remembers the ids of chunks for the texts to come."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunks, self.matches = re.compile(CHUNK).findall, regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for i in range(0, len(texts), TOGETHER):
            split = [self.chunks(text or "") for text in texts[i:i + TOGETHER]]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self._learn(list(set().union(*split).difference(self.known)))
            for chunks in split:
                yield b"".join(map(self.known.__getitem__, chunks))

    def _learn(self, chunks: list[str]) -> None:
        matches = [self.matches(chunk) for chunk in chunks]
        pieces = [_as_piece(match) for found in matches for match in found]
        ids = iter(self.processor.encode(pieces, num_threads=1))
        for chunk, found in zip(chunks, matches):
            own = list(chain.from_iterable(islice(ids, len(found))))
            self.known[chunk] = struct.pack(f"<{len(own)}I", *own)


def _as_piece(match: str) -> str:
    if match.isascii() and match.isprintable():
        return match.replace(" ", BYTE_CHARS[32])
    return match.encode().decode("latin-1").translate(AS_CHARS)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in smaller parts, so that a worker holds few texts and ids at once."""
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, max(1, len(batch)), rows))


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """One per worker process, which runs many tasks."""
    return Encoder(model)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids) for every row of (doc_id, text): ids packed as little-endian
    unsigned 32-bit integers, ready for a token shard. Null text counts as empty and has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary, not data: about 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids = list(_encoder(shared.value).encode(batch["text"].to_pylist()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add `decoded`, the bytes that the ids stand for, to rows of (doc_id, ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _encoder(shared.value).processor
        piece = [bytes(map(CHAR_BYTES.get, processor.id_to_piece(i))) for i in range(processor.get_piece_size() - 1)]
        for batch in _slices(batches):
            decoded = [b"".join(map(piece.__getitem__, memoryview(ids.as_buffer()).cast("I"))) for ids in batch["ids"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": pa.array(decoded, pa.binary())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
