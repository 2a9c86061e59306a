"""Operators that change or compare documents, against brute force over small texts made up
here: copies, shared passages and lines, missing ids, empty and repeated rows."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from qtally.llm import line_dedup, passage_dedup, simhash
from qtally.llm.common import NO_ID
from qtally.llm.components import connected_components

SCHEMA = "doc_id long, text string, doc string, version int"


def made_up_texts():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    shared = [" ".join(rng.choices(words, k=n)) for n in (49, 50, 51, 120)]
    texts = {}
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(shared))
        texts[i] = rng.choice(["\n", " ", "\n\v"]).join(parts)
    # a copy, a near copy, one word over and over, a few lines that only case tells apart
    texts |= {60: texts[5], 61: texts[6] + " more", 62: "again " * 130, 63: "again " * 200, 64: "", 65: " \n ",
              66: "A shared line here\nÄ shared line here\nshort", 67: " a Shared LINE here\t\nä shared line here\nshort\n"}
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1) for i, text in TEXTS.items()] + [(68, None, "x", 1), (67, TEXTS[67], "y", 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_passages_match_brute_force(docs):
    split = {i: text.encode().split() for i, text in TEXTS.items()}
    first = {}
    for i, words in split.items():
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), i)
    expected = {68: (0, 0, "")}
    for i, words in split.items():
        covered = {n for at in range(len(words) - 49) if first[tuple(words[at:at + 50])] < i for n in range(at, at + 50)}
        expected[i] = (len(words), len(covered), b" ".join(w for n, w in enumerate(words) if n not in covered).decode())
    rows = passage_dedup.remove_repeated_passages(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows} == expected
    assert sum(r["n_removed"] > 0 for r in rows) > 10


def test_lines_match_brute_force(docs):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in TEXTS.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    expected = {68: (1, 0, "")}
    for i, text in TEXTS.items():
        lines = text.split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == i]
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    result = line_dedup.drop_repeated_lines(docs)
    assert result.columns == ["doc_id", "text", "doc", "version", "n_lines", "n_dropped"]
    rows = result.collect()
    assert len(rows) == len(TEXTS) + 2
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in rows} == expected


def test_a_line_that_most_documents_have_is_shared_out(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LANES", 2)
    monkeypatch.setattr(line_dedup, "GROUP_LINES", 100)
    key = F.when(F.col("id") % 5 > 0, 7).otherwise(F.col("id"))
    lines = spark.range(20_000).select(  # half of the rows have no id of their own
        F.when(F.col("id") % 2 > 0, F.col("id")).otherwise(NO_ID).alias("doc"), F.col("id").alias("version"), F.lit(0).alias("line"),
        key.alias("key"), key.alias("fingerprint"))
    dealt, _ = line_dedup.deal_lines(lines)
    sizes = [r["count"] for r in dealt.groupBy("shard", "lane").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 200
    docs = spark.createDataFrame([(i, f"a line of all\nonly in text {i}") for i in range(1000)], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(docs).where("n_dropped = 1").count() == 999


def test_perfect_hash_numbers_each_key_once():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2), np.uint64)
    keys[:100, 0] = 7  # keys that agree in one half
    perfect = line_dedup.PerfectHash.of(keys)
    assert sorted(perfect.find(keys)) == list(range(5000))
    assert len(perfect.find(keys[:0])) == 0


def test_fingerprints_two_bits_apart_share_a_key():
    rng = np.random.default_rng(2)
    ours = rng.integers(-2**63, 2**63 - 1, 3000)
    for flips in (0, 1, 2):
        theirs = ours.copy()
        for _ in range(flips):
            theirs ^= np.left_shift(np.int64(1), rng.integers(0, 64, len(ours)))
        pairs = zip(simhash.search_keys(ours, True).tolist(), simhash.search_keys(theirs, False).tolist())
        assert all(set(a) & set(b) for a, b in pairs)


def test_near_duplicate_groups_match_brute_force(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    prints = {r["doc"]: r["fingerprint"] for r in rows}
    assert prints[64] == prints[65] == prints[68] == 0 and prints[5] == prints[60]
    group = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads by at least one link each time
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2 or (prints[i] ^ prints[j]) < 0
                        and ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 2) for i in prints}
    assert {r["doc"]: r["component"] for r in rows} == group
    left = simhash.unique_documents(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == set(group.values())


def test_different_texts_under_missing_or_equal_ids_all_stay(spark):
    rng = random.Random(11)
    made_up = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(12)]
    rows = [(None, text) for text in made_up[:6]] + [(7, text) for text in made_up[6:]]
    # two of them also stand under ids of their own, which come first
    rows += [(1, made_up[0]), (2, made_up[6])]
    left = simhash.unique_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, left), key=str) == sorted(set(rows) - {(None, made_up[0]), (7, made_up[6])}, key=str)


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (passage_dedup.remove_repeated_passages(empty), line_dedup.drop_repeated_lines(empty),
                   simhash.near_duplicate_groups(empty), simhash.unique_documents(empty)):
        assert result.count() == 0


def test_columns_called_like_counts_stay(spark):
    docs = spark.createDataFrame([(1, "a line of text", 7), (2, "a line of text\nb", 8)], "doc_id long, text string, N_lines int")
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(docs).collect())) == [(1, "a line of text", 7, 0), (2, "b", 8, 1)]


def test_fingerprint_of_a_long_text_is_that_of_its_parts():
    """More shingles than are added up at a time."""
    text = " ".join(f"w{i % 70_001}" for i in range(200_000))
    words = text.split()
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)], np.uint64)
    wanted = sum(1 << b for b in range(64) if 2 * np.count_nonzero(hashes >> np.uint64(b) & np.uint64(1)) > len(hashes))
    assert simhash.fingerprint(text) % 2**64 == wanted


def test_windows_that_share_half_a_hash_are_different(spark, monkeypatch):
    """With a first half that is the same for all words, only the second half tells windows apart."""
    whole = passage_dedup.word_hashes("a b a")
    assert whole.shape == (2, 3) and (whole[:, 0] == whole[:, 2]).all() and (whole[:, 0] != whole[:, 1]).all()
    batch = lambda text: pa.record_batch({"doc": [1], "version": [1], "text": [text], "anchors": pa.array([[int(same)]], pa.list_(pa.int64()))})
    monkeypatch.setattr(passage_dedup, "word_hashes", lambda text: np.vstack([np.ones(60, np.uint64), whole[1, :1].repeat(60) + np.uint64(len(text))]))
    same = passage_dedup._sequences(np.ones(60, np.uint64), passage_dedup.ANCHOR).view(np.int64)[0]
    one, two = (next(passage_dedup._window_rows([batch(text)])).to_pylist()[0] for text in ("x", "xy"))
    assert one["window"] == two["window"] and one["check"] != two["check"]
