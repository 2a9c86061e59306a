"""Operators that read one text at a time, and what they learn from all of them."""

import base64
import os
import random
import re
import struct
import time
import tracemalloc

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from qtally.llm import byte_bpe, language, quality, secret_scan


@pytest.fixture(scope="module")
def documents(spark, medium):
    return spark.read.parquet(os.path.join(medium, "documents.parquet"))


def test_tokens_are_those_of_the_rank_file(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["the", " of", " ", "  ", "\n", "\t", "\x85", "\xa0", "\x1c", "é", "ß", "漢", "😀", "٣", "½", "'s", "'S", "!", "<unk>", "▁", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)] + ["long " * 50_000, "x" * 20_000]
    model = byte_bpe.sentencepiece_model(rank_file)
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string").repartition(3)
    for row in byte_bpe.decode(byte_bpe.encode(docs, model), model).collect():
        text = "" if row["doc_id"] is None else texts[row["doc_id"]]
        ids = known.encode_ordinary(text)
        assert (bytes(row["ids"]), bytes(row["decoded"])) == (struct.pack(f"<{len(ids)}I", *ids), text.encode())


def test_language_of_held_out_documents(spark, documents):
    held_out = F.col("doc_id") % 3 == 1
    detect = language.language_detector(spark, language.learn_dictionaries(documents.where(~held_out)))
    found = documents.where(held_out).select("lang", detect("text").alias("found")).select("lang", F.col("found.lang").alias("guess"), "found.score", "found.accepted")
    right, accepted, n = found.agg(F.avg((F.col("lang") == F.col("guess")).cast("int")), F.avg(F.col("accepted").cast("int")), F.count("*")).first()
    assert n > 300 and right > 0.97 and accepted > 0.97


def test_sample_takes_copies_and_missing_ids_once(spark):
    rows = spark.range(5000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("one text").alias("text"), F.lit("xx").alias("lang"))
    assert language.learn_dictionaries(rows) == {"xx": b"one text"}


def test_texts_without_a_language(spark):
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("ab",)], "text string")
    few = language.language_detector(spark, {"one": b"some words", "two": b"other words"})
    assert [tuple(r[0]) for r in odd.select(few("text")).collect()] == [("und", 0.0, False)] * 3 + [("one", 0.0, False)]
    none = language.language_detector(spark, language.learn_dictionaries(odd.withColumns({"lang": F.lit(None).cast("string"), "doc_id": F.lit(1)})))
    assert {r[0]["lang"] for r in odd.select(none("text")).collect()} == {"und"}


def test_documents_without_any_label_are_not_dropped_in_silence(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    with pytest.raises(ValueError, match="no language can be learned"):
        corpus_pipeline.keep_clear_languages(spark, docs, "")
    assert corpus_pipeline.keep_clear_languages(spark, docs.limit(0), "").count() == 0


# All credentials below are made up for these tests.
@pytest.mark.parametrize("text, literals", [
    ('a = "k3Jd92kLs0qPz"\nb = a\nconfig["db_password"] = b', ["k3Jd92kLs0qPz"]),
    ('apiToken = "9fk2" + "k39fkq1"', ["9fk2", "k39fkq1"]),
    ("export DB_PASSWORD=q8w7e6r5t4", ["q8w7e6r5t4"]),
    ("AWS_SECRET_ACCESS_KEY=/k3Jd92kLs0q+PzW8", ["/k3Jd92kLs0q+PzW8"]), ("secret_key:/k3Jd92kLs0qPz", ["/k3Jd92kLs0qPz"]),
    ("token://k3Jd92kLs0qPz", []), ("AWS_SECRET_KEY=q+PzW8k3Jd9=\n", ["q+PzW8k3Jd9="]), ("args: --auth-token=k3Jd92kLs0", ["k3Jd92kLs0"]),
    ("https://x.org/?user=jo&access_key=k3Jd92kLs0&page=2", ["k3Jd92kLs0"]), ('auth_token: str = "k3Jd92kLs0"', ["k3Jd92kLs0"]),
    ("db_secret=k3Jd:92kLs0", ["k3Jd:92kLs0"]), ("Error: credentials: k3Jd92kLs0", ["k3Jd92kLs0"]), ("x" * 300 + "_password: k3Jd92kLs0", ["k3Jd92kLs0"]),
    ('secret_key = "changeme"', []), ('name = "k3Jd92kLs0qPz"', []), ("password == k3Jd92kLs0qPz", []), ("see the token: is there", []),
])
def test_literals_under_sensitive_names(text, literals):
    assert [text[i:j] for i, j in secret_scan.sensitive_literals(text)] == literals


def test_literals_in_text_that_grows_or_never_breaks():
    doubling = "a = 'k3Jd92kLs0qPz'\n" + "a = a + a\n" * 200 + "password = a"
    assert [doubling[i:j] for i, j in secret_scan.sensitive_literals(doubling)] == ["k3Jd92kLs0qPz"]
    one_line = "size=1;" * 100_000 + "password=q8w7e6r5t4"
    assert [one_line[i:j] for i, j in secret_scan.sensitive_literals(one_line)] == ["q8w7e6r5t4"]


@pytest.mark.parametrize("text, n", [
    ("&".join(f"k{i}=v{i}" for i in range(150_000)) + "&password=q8w7e6r5t4", 1),
    ("a0 = 'k3Jd92kLs0qPz'\n" + "".join(f"a{i} = a{i - 1} + '{i}'\n" for i in range(1, 50_000)) + "password = a49999", 50_000),
    ("token0 = 'k3Jd92kLs0qPz'\n" + "".join(f"token{i} = token{i - 1} + '{i}'\n" for i in range(1, 50_000)), 50_000),
    ("password=" * 250_000 + "q8w7e6r5t4", 1), ("a" * 2_000_000, 0), ("a." * 1_000_000 + "=", 0), ("key:a" * 100_000, 0), ('key="' * 100_000, 0),
])
def test_secrets_in_texts_of_megabytes(text, n):
    """Time and memory grow with the length of the text, not with its square."""
    tracemalloc.start()
    started = time.monotonic()
    assert len(secret_scan.sensitive_literals(text)) == n
    assert time.monotonic() - started < 60 and tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()


def plain_formats(text: str) -> list:
    kinds = {
        "assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least = {"assign": 6, "access": 20, "hex": 24}
    return sorted(
        (*m.span(), kind) for kind, pattern in kinds.items() for m in re.finditer(pattern, text, re.I | re.A if kind == "assign" else 0)
        if len(m[m.lastindex or 0]) >= least[kind])


def test_known_formats_equal_plain_patterns():
    rng = random.Random(8)
    parts = ["token", "API_KEY", "apikey", "PassWord", "=", ":", " ", '"', "'", "abc", "AKIA", "B" * 15, "0af3" * 5, "f", "G", "é", "\n", "secret"]
    for _ in range(10_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert sorted(s for s in secret_scan.find_secrets(text) if s[2] != secret_scan.LITERAL) == plain_formats(text), text


def test_known_secret_formats():
    found = lambda text: [(text[i:j], kind) for i, j, kind in secret_scan.find_secrets(text) if kind != secret_scan.LITERAL]
    assert found("é PassWord : 'abcdef' token=token = abcdefgh") == [("PassWord : 'abcdef", "assign")]
    assert found("AKIA" + "B" * 16 + " AKIA" + "B" * 15) == [("AKIA" + "B" * 16, "access")]
    assert found("x" + "0af" * 8 + "g " + "0" * 23) == [("0af" * 8, "hex")]


def test_quality_measures_and_labels(spark, documents, medium):
    odd = spark.createDataFrame([
        (1, None), (2, " \n\t"), (3, " a b c d e f g h  a\v b c d e f g h  \n* #\n* #"), (None, "x " * 9)], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:6] for r in quality.text_measures(odd).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {1: (0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0), 3: (20, 20, 4, 1, 16), None: (9, 9, 0, 0, 9)}
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    judged = quality.judge_quality(documents).join(labels, "doc_id").select("label", (F.col("quality") >= 0.5).cast("int").alias("good"))
    assert judged.agg(F.avg((F.col("label") == F.col("good")).cast("int"))).first()[0] > 0.95
    assert quality.judge_quality(odd.limit(0)).count() == 0


def test_votes_on_millions_of_symbols(spark):
    counts = spark.range(1).select(*(F.lit(30_000_000).cast("long").alias(name) for name in quality.MEASURES))
    assert counts.select(quality.votes()[0]).first()[0] == 0
    assert dict(quality.text_measures(spark.createDataFrame([(1, "a")], "doc_id long, text string")).dtypes)["n_symbols"] == "bigint"


def test_rule_that_accuses_good_texts_loses_its_weight(spark, documents, medium):
    """A made-up rule accuses every fifth text, whatever it says."""
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    rules = quality.RULES | {"by_chance": ("doc_id % 5 > 0", "doc_id % 5 = 0")}
    voted = quality.text_measures(documents).withColumn("votes", quality.votes(rules))
    prior, accuracy = quality.learn_accuracy(voted, len(rules))
    assert accuracy[-1][0] < 0.85 and min(on_good for on_good, _ in accuracy[:-1]) > 0.97
    right = F.avg(((quality.posterior(prior, accuracy) >= 0.5).cast("int") == F.col("label")).cast("int"))
    assert voted.join(labels, "doc_id").agg(right).first()[0] > 0.95


def test_variety_of_words_does_not_fall_with_length(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(5000)]
    long, dull = " ".join(rng.choices(words, k=100_400)), "one two three " * 30_000
    measured = quality.text_measures(spark.createDataFrame([(1, long), (2, dull), (3, "a b a")], "doc_id long, text string"))
    good, bad = quality.RULES["varied_words"]
    rows = measured.select("doc_id", F.expr(good), F.expr(bad), "n_distinct_words").orderBy("doc_id").collect()
    split = long.split()
    in_blocks = sum(len(set(split[i:i + 1000])) for i in range(0, len(split), 1000))
    assert [tuple(r) for r in rows] == [(1, True, False, in_blocks), (2, False, True, 270), (3, True, False, 2)]
