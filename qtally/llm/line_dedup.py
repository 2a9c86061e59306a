"""Drop lines that an earlier document has already, by probing perfect-hash arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtally.llm.common import identified, join_documents, staged

#: Lines shorter than this, in code points without the white space around, are kept.
LEAST_CHARS = 10
#: Each shard of the index goes to at least so many groups of lines.
LANES = 32
#: Lines that one group probes, on average. A shard with more lines has more groups, which
#: share out the occurrences of a line that very many documents have.
GROUP_LINES = 50_000

BLANKS = " \t\n\x0b\x0c\r"


class PerfectHash:
    """Numbers a fixed set of 128-bit keys from 0 without a gap (Limasset et al., "Fast and
    Scalable Minimal Perfect Hashing for Massive Key Sets", 2017). Each level is an array
    of bits: a key that has a slot to itself is numbered there, the others go on to the
    next level. A key outside the set gets some number or -1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        levels: list = []
        while len(keys):
            slots = cls._slots(keys, len(levels), 2 * len(keys) + 1)
            alone = np.bincount(slots, minlength=2 * len(keys) + 1) == 1
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(levels)

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys[:, 0] + keys[:, 1] * np.uint64(2 * level + 1)
        mixed = (mixed ^ mixed >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
        return ((mixed ^ mixed >> np.uint64(33)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        numbers, left, numbered = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, alone in enumerate(self.levels):
            slots = self._slots(keys[left], level, len(alone))
            here = alone[slots]
            numbers[left[here]] = numbered + np.cumsum(alone)[slots[here]] - 1
            left, numbered = left[~here], numbered + np.count_nonzero(alone)
        return numbers


def _keys(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[c].to_numpy().view(np.uint64) for c in ("key", "fingerprint")])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line that is long enough: its place and 128 bits of hash."""
    for batch in batches:
        row, place, digests = [], [], []
        for i, text in enumerate(batch["text"].to_pylist()):
            for n, line in enumerate(text.split("\n")):
                if len(line := line.strip(BLANKS)) >= LEAST_CHARS:
                    row.append(i)
                    place.append(n)
                    digests.append(xxhash.xxh3_128_digest(line.encode().lower()))
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        take = pa.array(row, pa.int64())
        yield pa.record_batch({
            "doc": batch["doc"].take(take), "version": batch["version"].take(take), "line": pa.array(place, pa.int32()),
            "key": np.ascontiguousarray(halves[:, 0]), "fingerprint": np.ascontiguousarray(halves[:, 1])})


def _build_shard(table: pa.Table) -> pa.Table:
    keys = _keys(table)
    perfect = PerfectHash.of(keys)
    order = np.argsort(perfect.find(keys))
    column = lambda name: [table[name].to_numpy()[order].tobytes()]
    return pa.table({
        "shard": table["shard"][:1], "levels": pa.array([[np.packbits(alone).tobytes() for alone in perfect.levels]], pa.list_(pa.binary())),
        "sizes": [[len(alone) for alone in perfect.levels]],
        "fingerprints": column("fingerprint"), "owners": column("owner"), "counts": column("count")})


def _probe_shard(index: pa.Table, lines: pa.Table) -> pa.Table:
    """The lines that another document owns, with how often the corpus has them."""
    if not len(index) or not len(lines):
        return lines.select(["doc", "version", "line"]).slice(0, 0).append_column("count", pa.array([], pa.int64()))
    shard = index.to_pylist()[0]
    perfect = PerfectHash([
        np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool) for bits, size in zip(shard["levels"], shard["sizes"])])
    fingerprints, owners, counts = (np.frombuffer(shard[c], np.int64) for c in ("fingerprints", "owners", "counts"))
    numbers = perfect.find(_keys(lines))
    known = (numbers >= 0) & (fingerprints[numbers] == lines["fingerprint"].to_numpy())
    dropped = known & (owners[numbers] != lines["doc"].to_numpy())
    return lines.select(["doc", "version", "line"]).filter(pa.array(dropped)).append_column("count", pa.array(counts[numbers[dropped]]))


def deal_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines (doc, version, line, key, fingerprint) with their shard and their lane in it,
    and (shard, n_lanes)."""
    n_shards = 1 + lines.count() // (LANES * GROUP_LINES)
    sharded = lines.withColumn("shard", F.pmod("key", F.lit(n_shards)))
    n_lanes = F.greatest(F.lit(LANES).cast("long"), F.ceil(F.count("*") / GROUP_LINES))
    lanes = staged(sharded.groupBy("shard").agg(n_lanes.alias("n_lanes")), "lanes")
    # one row per shard, of which there is one for LANES * GROUP_LINES lines
    dealt = sharded.join(F.broadcast(lanes), "shard").withColumn("lane", F.pmod(F.xxhash64("doc", "version", "line"), "n_lanes"))
    return dealt.drop("n_lanes"), lanes


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, version, line, count) for every line of (doc_id, text) whose key a document
    with a smaller id has too: its place in the text, and how often the corpus has it.

    A line's key is the line without white space around it, A-Z lower-cased. The keys that
    several documents have are cut into shards. For each, a minimal perfect hash numbers
    the keys, and arrays in that order hold fingerprint, first document and count. Lines
    meet the arrays of their shard rather than each other, so a line that very many
    documents share costs each of them one look-up."""
    lines = staged(identified(docs).mapInArrow(_lines, "doc long, version long, line int, key long, fingerprint long"), "lines")
    dealt, n_lanes = deal_lines(lines)
    shared = (
        dealt.groupBy("shard", "key", "fingerprint").agg(F.min("doc").alias("owner"), F.max("doc").alias("last"), F.count("*").alias("count"))
        .where("owner < last").select("shard", "key", "fingerprint", "owner", "count")
    )
    index = staged(shared.groupBy("shard").applyInArrow(
        _build_shard, "shard long, levels array<binary>, sizes array<long>, fingerprints binary, owners binary, counts binary"), "line_index")
    lanes = index.join(F.broadcast(n_lanes), "shard").withColumn(
        "lane", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_lanes") - 1))).drop("n_lanes")
    return lanes.groupBy("shard", "lane").cogroup(dealt.groupBy("shard", "lane")).applyInArrow(
        _probe_shard, "doc long, version long, line int, count long")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of docs with its text, n_lines and n_dropped: a line that an earlier
    document has is dropped, the others stay as they are, joined by line feeds.

    The document with the smallest id keeps its lines, however often it repeats them.
    Null text becomes one empty line. Rows without an id count as one last document, and
    rows with the same id as one document too. A column of docs that is called like a count
    stays as it is, and that count is left out."""
    dropped = staged(repeated_lines(docs), "dropped_lines").groupBy("doc", "version").agg(F.collect_set("line").alias("__dropped"))
    lines, n_dropped = F.split("text", "\n"), F.coalesce(F.size("__dropped"), F.lit(0)).cast("long")
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__dropped"))
    taken = {name.lower() for name in docs.columns}
    counts = {name: n for name, n in (("n_lines", F.size(lines).cast("long")), ("n_dropped", n_dropped)) if name not in taken}
    return (
        join_documents(docs, dropped, "left")
        .withColumn("text", F.coalesce("text", F.lit("")))
        .withColumns(counts | {"__lines": F.when(n_dropped > 0, lines)})
        .withColumn("text", F.when(F.col("__lines").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get("__lines", i)), "\n")))
        .drop("__lines", "__dropped")
    )
