"""The source audit against a plain count of the same rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from qtally.llm import queries, source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows: list, least_docs: int = 3, top: int = 200) -> list:
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        counts[lang, source].update(words)
        docs[lang].update(set(words))
        groups[lang].add(source)
    found = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        everywhere = Counter()
        for s in sources:
            everywhere.update(counts[lang, s])

        def share(n):
            total = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // total for t in kept}

        f = lambda p, q: (p - q) ** 2 // q
        p, q = {s: share(counts[lang, s]) for s in sources}, share(everywhere)
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def test_audit_equals_a_plain_count(spark, tmp_path):
    rng = random.Random(5)
    long = "ä" * 50
    words = ["the", "The", "thé", "abcdefgh", "abcdefghi", "abcdefghijklmnopq", "ABCDEFGHIJKLMNOPR", "漢字", "x", long, long + "b", long + "B", "don't", "a1b"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", "\n", "-", "7"]) for _ in range(rng.randint(0, 30))),
             rng.choice(["en", "de"]), rng.choice(["web", "books", None, "news"])) for i in range(200)]
    rows += [(200, None, None, None), (201, "only once here", "fr", "web"), (202, "12 34", "fr", "books"), (203, "", "en", "empty"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, queries.source_divergence(spark, str(tmp_path)).collect())) == plain_audit(rows)
    # other columns do not matter, and slices that end between any two documents give the same
    few = source_audit.audit_sources(docs.withColumnsRenamed({"doc_id": "rank"}).coalesce(1), top=2)
    assert sorted(map(tuple, few.collect())) == plain_audit(rows, top=2)


def test_slices_hold_whole_documents(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "SLICE", 10)
    batch = pa.record_batch({"text": ["abc", "", "defghijklmnop", "x", "y", ""]})
    assert [part["text"].to_pylist() for part in source_audit._slices(batch)] == [["abc", ""], ["defghijklmnop"], ["x", "y", ""]]


def test_empty_table_gives_no_rows(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_order_of_terms_is_that_of_their_bytes():
    rng = random.Random(1)
    terms = ["".join(rng.choices("ab", k=rng.choice([1, 7, 8, 9, 16, 17, 70]))).encode() for _ in range(500)] + [b"a" * 80] * 3 + [b"a" * 81]
    starts = np.cumsum([0, *(len(t) + 1 for t in terms)])[:-1]
    text = np.frombuffer(b" ".join(terms) + b" ", np.uint8)
    order, new = source_audit.term_order(text, starts, np.array([len(t) for t in terms]))
    found = [terms[i] for i in order]
    assert found == sorted(terms)
    assert new.tolist() == [i == 0 or found[i] != found[i - 1] for i in range(len(found))]


@pytest.mark.parametrize("n, total", [(0, 1), (10**13, 2 * 10**14), (7, 9), (2 * 10**14, 2 * 10**14 + 1)])
def test_shares_are_exact(n, total):
    assert source_audit.shares(np.array([n]), np.array([total]))[0] == 1 + 10**9 * (n + 1) // total
