"""Group near-duplicate documents by 64-bit similarity hashes, found through Golay codes."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtally.llm.common import identified, join_documents, staged
from qtally.llm.components import connected_components

SHINGLE, SEED = 3, 42
#: Fingerprints that differ in no more bits are linked. The search below finds all of them.
MAX_BITS = 2

#: The binary Golay code of 23 bits: multiples of this polynomial over two elements. Every
#: 23-bit word is at most 3 bits from exactly one of the 4096 codewords.
GOLAY = 0b110001110101


def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and of the high 11 bits of a word, and by syndrome the
    patterns that lead to the codewords at most 4 bits away, the nearest first. A word 3
    bits from its codeword is 4 bits from five others; any other word is from none."""
    remainder = [1]
    for _ in range(22):
        shifted = remainder[-1] << 1
        remainder.append(shifted ^ GOLAY if shifted >> 11 else shifted)
    syndromes = [np.zeros(1, np.int32), np.zeros(1, np.int32)]
    for side, bits in enumerate((remainder[:12], remainder[12:])):
        for r in bits:
            syndromes[side] = np.concatenate([syndromes[side], syndromes[side] ^ r])
    patterns: list = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= remainder[bit]
            patterns[syndrome].append(sum(1 << bit for bit in bits))
    return *syndromes, np.array([(p + p[:1] * 5)[:6] for p in patterns], np.int64)


LOW, HIGH, PATTERNS = _golay_tables()


def nearby_codewords(segment: np.ndarray) -> np.ndarray:
    """Six codeword numbers of 12 bits for each 23-bit segment: the nearest codeword, then
    those 4 bits away, the nearest again where there are none. If two segments differ in
    one bit, the nearest codeword of either is among those of the other."""
    syndrome = LOW[segment & 4095] ^ HIGH[segment >> 12]
    return (segment[:, None] ^ PATTERNS[syndrome]) >> 11


def search_keys(fingerprints: np.ndarray, asking: bool) -> np.ndarray:
    """Keys of each fingerprint, a row each. If two fingerprints differ in at most 2 bits, a
    key of the one that asks is a key of the other one, which answers.

    With segments a and b of 23 bits and c of 18, both errors fall in one segment, and the
    other two agree; or in two segments with one error each, where a Golay codeword stands
    in for the segment and the third agrees."""
    bits = fingerprints.view(np.uint64)
    a, b, c = ((bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64)[:, None] for at, n in ((0, 23), (23, 23), (46, 18)))
    near_a, near_b = nearby_codewords(a[:, 0]), nearby_codewords(b[:, 0])
    many_a, many_b = (near_a[:, :1], near_b) if asking else (near_a, near_b[:, :1])
    few = 1 if asking else 6
    kinds = [
        b << 18 | c, a << 18 | c, a << 23 | b,
        (many_a << 12 | many_b) << 18 | c, near_a[:, :few] << 23 | b, near_b[:, :few] << 23 | a,
    ]
    return np.hstack([np.int64(number) << 50 | kind for number, kind in enumerate(kinds)])


def fingerprint(text: str) -> int:
    """One bit per position that is set in over half of the hashes of all shingles of the
    text's words, A-Z lower-cased. A short text is one shingle, one without words has 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - SHINGLE + 1)].tolist()
    ends, hashed = ends[min(SHINGLE, len(words)) - 1:].tolist(), xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[i:j], SEED) for i, j in zip(starts, ends)), np.uint64, len(starts))
    # sums of 255 bits fit in a byte, which is the quick way to add up columns of bits
    padded = np.zeros(-(-len(hashes) // 255) * 255, "<u8")
    padded[: len(hashes)] = hashes
    ones = np.zeros(64, np.int64)
    for i in range(0, len(padded), 255 * 256):  # a bit takes a byte here, so a few at a time
        bits = np.unpackbits(padded[i:i + 255 * 256].view(np.uint8), bitorder="little").reshape(-1, 255, 64)
        ones += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([fingerprint(text) for text in batch["text"].to_pylist()], pa.int64())
        yield pa.record_batch({"doc": batch["doc"], "version": batch["version"], "fingerprint": found})


def _with_keys(firsts: DataFrame, asking: bool) -> DataFrame:
    """A row (key, fingerprint, first) for each different search key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.sort(search_keys(batch["fingerprint"].to_numpy(), asking), axis=1)
            row, column = np.nonzero(np.diff(keys, axis=1, prepend=-1))
            yield pa.record_batch([pa.array(keys[row, column]), batch["fingerprint"].take(pa.array(row)), batch["first"].take(pa.array(row))],
                                  names=["key", "fingerprint", "first"])

    return firsts.mapInArrow(run, "key long, fingerprint long, first struct<doc: long, version: long>")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc, version, fingerprint, component, component_version) for every row of (doc_id,
    text): the last two name the document with the smallest id that links of at most
    MAX_BITS differing bits reach, its own included; of equal ids, the smallest version.

    Documents without words link with each other and with near-zero fingerprints. Missing
    ids stand after all others, see `identified`. Different texts are linked by their
    fingerprints only, never by a missing or repeated id that they share. Equal fingerprints
    are searched for once, so copies add nothing to the search however many there are."""
    prints = staged(identified(docs).mapInArrow(_fingerprints, "doc long, version long, fingerprint long"), "fingerprints")
    firsts = staged(prints.groupBy("fingerprint").agg(F.min(F.struct("doc", "version")).alias("first")), "firsts")
    asking = _with_keys(firsts, True)
    answering = _with_keys(firsts, False).toDF("key", "other", "other_first")
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    links = asking.join(answering, "key").where(apart.between(1, MAX_BITS))
    groups = connected_components(links, "first", "other_first")
    groups = firsts.join(groups, firsts["first"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("least"))
    return prints.join(groups, "fingerprint").select(
        "doc", "version", "fingerprint", F.col("least.doc").alias("component"), F.col("least.version").alias("component_version"))


def unique_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs without near duplicates: of each group the document with the
    smallest id stays. Rows that repeat both its id and its text stay with it. Different
    texts without an id, or with the same one, are different documents."""
    kept = near_duplicate_groups(docs).where("doc = component and version = component_version").select("doc", "version").distinct()
    return join_documents(docs, kept, "left_semi")
