"""Show how sources of one language differ in their words, from exact counts of all terms.

Each task sorts pointers to the word starts in its Arrow text buffers; equal runs give a
term's occurrences and documents per source without a dictionary of words in memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qtally.llm.common import staged

#: A term keeps A-Z, a-z and everything beyond ASCII; in UTF-8 that is a matter of single bytes.
IN_TERM = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Text that is sorted at a time, in bytes. A longer document is sorted by itself.
SLICE = 8 << 20
#: Terms are compared by so many pieces of eight bytes, the few longer ones then as a whole.
PIECES = 8
#: Shares are whole billionths, rounded down, plus one.
SCALE = 1_000_000_000


def term_order(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pointers to terms. Returns their order and, for each place in it, whether a new
    term begins there. Equal terms keep their order.

    A multikey quicksort that takes eight bytes as one character: runs that agree so far are
    sorted on by the next piece, all runs at once."""
    pieces = np.ndarray(len(text), ">u8", np.append(text, np.zeros(8, np.uint8)), strides=(1,))
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    open_at = np.arange(len(starts))  # places whose runs still have to be told apart
    for at in range(0, 8 * PIECES, 8):
        if not len(open_at):
            return order, new
        words = order[open_at]
        beyond = np.clip(8 - (lengths[words] - at), 0, 8).astype(np.uint64) * np.uint64(8)
        key = pieces[np.minimum(starts[words] + at, len(text) - 1)].astype(np.uint64)
        # what follows the term does not count; a shift by all 64 bits is none in numpy
        key = np.where(beyond < 64, key >> (beyond & np.uint64(63)) << (beyond & np.uint64(63)), 0)
        open_at = _sort_runs(order, new, open_at, key, lengths[words] > at + 8)
    if len(open_at):
        words = order[open_at]
        spelled = np.array([text[s:s + n].tobytes() for s, n in zip(starts[words], lengths[words])], object)
        _sort_runs(order, new, open_at, np.unique(spelled, return_inverse=True)[1], np.zeros(len(words), bool))
    return order, new


def _sort_runs(order: np.ndarray, new: np.ndarray, places: np.ndarray, key: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Sort each run among `places` by key, mark where keys change, and return the places
    of those runs whose terms may still differ."""
    run = np.cumsum(new[places])
    by_key = np.argsort(key, kind="stable")
    if run[-1] > 1:
        by_key = by_key[np.argsort(run[by_key], kind="stable")]
    order[places], key, longer = order[places][by_key], key[by_key], longer[by_key]
    new[places[1:]] |= key[1:] != key[:-1]
    first = np.flatnonzero(new[places])
    size = np.diff(first, append=len(places))
    return places[np.repeat((size > 1) & np.logical_or.reduceat(longer, first), size)]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        taken = ends[at - 1] if at else 0
        until = max(at + 1, int(np.searchsorted(ends, taken + SLICE, "right")))
        yield batch.slice(at, until - at)
        at = until


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of the terms in each slice."""
    for batch in (part for whole in batches for part in _slices(whole)):
        # documents of one language and source side by side, so that a run has them side by side
        batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        texts = batch["text"].cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if offsets[0] == offsets[-1]:
            continue
        text = LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
        offsets = offsets - offsets[0]
        inside = np.concatenate([[False], IN_TERM[text], [False]])
        apart = inside[1:] != inside[:-1]
        borders = offsets[(offsets > 0) & (offsets < len(text))]
        touching = np.unique(borders[inside[borders] & inside[borders + 1]])  # a term ends where its document does
        edges = np.sort(np.concatenate([np.flatnonzero(apart), touching, touching]))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if not len(starts):
            continue
        doc = np.searchsorted(offsets, starts, "right") - 1
        same = lambda name: np.concatenate([[False], pc.equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)])
        group = np.cumsum(~(same("lang") & same("source")))
        order, new = term_order(text, starts, lengths)
        doc = doc[order]
        runs = np.flatnonzero(new | np.diff(group[doc], prepend=-1).astype(bool))
        fresh = new | np.diff(doc, prepend=-1).astype(bool)
        first, raw = order[runs], text.tobytes()
        terms = [raw[s:s + n] for s, n in zip(starts[first].tolist(), lengths[first].tolist())]
        yield pa.record_batch({
            "lang": batch["lang"].take(doc[runs]), "source": batch["source"].take(doc[runs]), "term": pa.array(terms, pa.binary()).cast(pa.string()),
            "n": np.diff(runs, append=len(doc)), "docs": np.add.reduceat(fresh, runs, dtype=np.int64)})


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term, n, sources) for every term in at least least_docs rows of (text, lang,
    source) of one language. sources lists (source, n) and has at most one entry a source."""
    counted = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source"))).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, docs long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (
        by_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= least_docs).drop("docs")
    )


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (n + 1) / total), exact for totals up to 2.8e14: the factor is
    applied in two parts, so that nothing exceeds 64 bits."""
    scaled = (n + 1) * 31_250
    return 1 + scaled // total * 32_000 + scaled % total * 32_000 // total


class Audit:
    """The number of occurrences in each language and source, and what follows for terms."""

    def __init__(self, groups: list):
        """groups: rows of (lang, source, n, lang_n, n_terms)."""
        self.langs = {}
        for row in groups:
            self.langs.setdefault(row["lang"], []).append(row)
        self.langs = {lang: (
            pa.array([r["source"] for r in rows], pa.string()), np.array([r["n"] + r["n_terms"] for r in rows]),
            rows[0]["lang_n"] + rows[0]["n_terms"]) for lang, rows in self.langs.items()}

    def _by_lang(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Each language's rows: lang, rows, and for each entry of their sources the row it
        belongs to, the number of its source and its count."""
        for lang in pc.unique(batch["lang"]).to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            entries = rows["sources"].flatten()
            source = pc.index_in(entries.field("source"), self.langs[lang][0]).to_numpy()
            yield lang, rows, pc.list_parent_indices(rows["sources"]).to_numpy(), source, entries.field("n").to_numpy()

    def pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The divergence of every source from every other one of its language, summed over
        the terms of this task."""
        sums = {lang: np.zeros((len(totals), len(totals)), np.int64) for lang, (_, totals, _) in self.langs.items()}
        for batch in batches:
            for lang, rows, row, source, n in self._by_lang(batch):
                totals = self.langs[lang][1]
                step = max(1, 1_000_000 // len(totals))
                for at in range(0, len(rows), step):
                    here = slice(*np.searchsorted(row, (at, at + step)))
                    counts = np.zeros((min(step, len(rows) - at), len(totals)), np.int64)
                    counts[row[here] - at, source[here]] = n[here]
                    p = shares(counts, totals)
                    for other in range(len(totals)):
                        q = p[:, other:other + 1]
                        sums[lang][:, other] += ((p - q) ** 2 // q).sum(axis=0)
        for lang, values in sums.items():
            sources, size = self.langs[lang][0], len(values)
            for i in range(size):
                others = np.delete(np.arange(size), i)
                yield pa.record_batch({
                    "lang": pa.array([lang] * (size - 1), pa.string()), "source": pa.array([sources[i].as_py()] * (size - 1), pa.string()),
                    "item": sources.take(pa.array(others, pa.int64())), "value": values[i, others]})

    def terms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Terms that a source has more of than its language."""
        for batch in batches:
            for lang, rows, row, source, n in self._by_lang(batch):
                sources, totals, lang_total = self.langs[lang]
                p, q = shares(n, totals[source]), shares(rows["n"].to_numpy(), lang_total)[row]
                more = np.flatnonzero(p > q)
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(more), pa.string()), "source": sources.take(pa.array(source[more])),
                    "item": rows["term"].take(pa.array(row[more])), "value": ((p - q) ** 2 // q)[more]})


def audit_sources(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """How far each source's words are from those of the other sources of its language.

    docs: (text, lang, source), null read as ''; each row is a document, repeated ones each.
    Returns (lang, source, part, item, value, rank). In part `pair`, item is another source
    and value the divergence from it, summed over all terms; in part `term`, item is one of
    the `top` terms by which the source stands out in its language. Sources without terms
    take part, and an empty table gives an empty result. Memory grows with the square of a
    language's number of sources, as the result does."""
    terms = staged(term_counts(docs, least_docs), "terms")
    found = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("n"))
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count("*").alias("n_terms"))
    every = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    # one row a source and language; the result has a row for each pair of them
    groups = every.join(found, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0).orderBy("lang", "source").collect()
    audit = Audit(groups)
    columns = "lang string, source string, item string, value long"
    pairs = terms.select("lang", "sources").mapInArrow(audit.pairs, columns)
    # languages without any term still have their pairs
    none = docs.sparkSession.createDataFrame(
        [(a["lang"], a["source"], b["source"], 0) for a in groups if not a["n_terms"] for b in groups if a["lang"] == b["lang"] and a != b], columns)
    pairs = pairs.union(none).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(by_value))
    best = ranked(terms.mapInArrow(audit.terms, columns).withColumn("part", F.lit("term"))).where(F.col("rank") <= top)
    return ranked(pairs).unionByName(best).select("lang", "source", "part", "item", "value", "rank")
