"""Remove passages of many words that an earlier document has already."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtally.llm.common import doc_id, identified, staged
from qtally.sinks.tables import remove_own, scratch_location, write_table

#: A passage is a window of so many consecutive words.
WINDOW = 50
#: Anchors are sequences of so many words. Each window has an anchor that depends on the
#: window's words alone, so that equal windows have the same one.
ANCHOR = 16

#: Odd factors by which a word's place counts in the hash of a sequence, for either half of it.
FACTORS = np.random.default_rng(50).integers(0, 2**63, (2, WINDOW), np.uint64) * np.uint64(2) + np.uint64(1)


def _sequences(words: np.ndarray, length: int, half: int = 0) -> np.ndarray:
    """Half a hash for each sequence of `length` words, given that half of each word's hash."""
    n = len(words) - length + 1
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total += words[i:i + n] * FACTORS[half, i]
    return total ^ total >> np.uint64(32)


def _extremes(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """np.minimum or np.maximum of every `width` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def word_hashes(text: str) -> np.ndarray:
    """Two rows, the halves of a hash of 128 bits for each word. Within a document the
    first half tells windows apart; those of a whole corpus are so many that it takes more."""
    hashes = b"".join(map(xxhash.xxh3_128_digest, text.encode().split()))
    return np.ascontiguousarray(np.frombuffer(hashes, "<u8").reshape(-1, 2).T)


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all short sequences, whether each is an anchor): the one with the least
    hash in some window."""
    hashes, width = _sequences(words, ANCHOR), WINDOW - ANCHOR + 1
    least = _extremes(hashes, width, np.minimum)
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return hashes, hashes == _extremes(around, width, np.maximum)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.empty(0, np.uint64)] * len(batch)
        for i, text in enumerate(batch["text"].to_pylist()):
            if len(words := word_hashes(text)[0]) >= WINDOW:
                hashes, chosen = anchors(words)
                found[i] = np.unique(hashes[chosen])
        row = pa.array(np.repeat(np.arange(len(batch)), list(map(len, found))))
        yield pa.record_batch({"doc": batch["doc"].take(row), "version": batch["version"].take(row), "anchor": np.concatenate(found).view(np.int64)})


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each different window that has an anchor out of the document's list. `window` and
    `check` hold 96 bits of its hash: of 10^12 different windows, two agree once in 100,000 corpora."""
    width = WINDOW - ANCHOR + 1
    for batch in batches:
        for i, text in enumerate(batch["text"].to_pylist()):
            words = word_hashes(text)
            shared = np.isin(_sequences(words[0], ANCHOR), batch["anchors"][i].values.to_numpy().view(np.uint64))
            chosen = _extremes(shared, width, np.maximum)
            windows, at = np.unique(_sequences(words[0], WINDOW)[chosen], return_index=True)
            yield pa.record_batch({
                "doc": np.full(len(windows), batch["doc"][i].as_py()), "version": np.full(len(windows), batch["version"][i].as_py()),
                "window": windows.view(np.int64), "check": (_sequences(words[1], WINDOW, 1)[chosen][at] >> np.uint64(32)).astype(np.uint32).view(np.int32)})


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc, version, windows): for each text of (doc_id, text) the first halves of the hashes of
    all windows that a document with a smaller id has too.

    Two documents with a window in common have its anchor in common. So anchors, about one
    in eighteen words, are counted first, and windows are only compared around those
    that several documents have. A passage that very many documents share is aggregated
    and joined, never gathered in one place."""
    spark, texts = docs.sparkSession, identified(docs)
    folder = scratch_location(spark, "llm/anchors")  # not needed any more once the windows are written
    found = write_table(texts.mapInArrow(_anchor_rows, "doc long, version long, anchor long"), f"{folder}/all")
    shared = found.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    lists = write_table(found.join(shared, "anchor").groupBy("doc", "version").agg(F.collect_set("anchor").alias("anchors")), f"{folder}/lists")
    windows = staged(texts.join(lists, ["doc", "version"]).mapInArrow(
        _window_rows, "doc long, version long, window long, check int"), "windows")
    remove_own(spark, folder)
    firsts = windows.groupBy("window", "check").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return windows.join(firsts, ["window", "check"]).where("doc > first").groupBy("doc", "version").agg(F.collect_list("window").alias("windows"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, repeated in zip(batch["text"].to_pylist(), batch["windows"]):
            words = text.encode().split()
            sizes.append(len(words))
            if repeated.is_valid:
                edges = np.zeros(len(words) + 1, np.int32)
                at = np.flatnonzero(np.isin(_sequences(word_hashes(text)[0], WINDOW), repeated.values.to_numpy().view(np.uint64)))
                edges[at] += 1
                edges[at + WINDOW] -= 1
                stays = np.cumsum(edges[:-1]) == 0
                words = [word for word, stay in zip(words, stays.tolist()) if stay]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.record_batch({"doc": batch["doc"], "text": pa.array(kept, pa.string()),
                               "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row of (doc_id, text): each word in a
    window that a document with a smaller id has too is removed, and the remaining words
    are joined by single blanks.

    Windows are judged on the texts as given. A text shorter than a window keeps all its
    words; null text has none. Rows without an id count as one last document, and rows
    with the same id as one document too."""
    repeated = staged(repeated_windows(docs), "repeated_windows")
    return identified(docs).join(repeated, ["doc", "version"], "left").mapInArrow(
        _cut, "doc long, text string, n_words long, n_removed long").select(doc_id(), "text", "n_words", "n_removed")
