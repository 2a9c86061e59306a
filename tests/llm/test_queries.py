"""What the queries over whole tables return, against digests and counts worked out by hand.
The texts, pages and credentials are made up."""

import hashlib
import struct
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from qtally.llm import queries

LINE = "the same line in two documents"
LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [(1, f"{LINE}\nfirst", "en", "a"), (2, f"  {LINE.upper()}\t\nsecond", "en", "b"), (3, None, None, None), (4, LONG, "en", "a"), (5, f"x {LONG}", "en", "b"),
         (6, 'token = "abcdef123"', "en", "c")]


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(TEXTS, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long")).repartition(
        3).write.parquet(f"{folder}/documents.parquet")
    pages = [(1, "https://A.example.net/en/x?q"), (2, "http://b.net"), (3, "https://example.com/de/#x"), (4, "https://www.org/fr/a"), (5, "no url"), (6, None)]
    spark.createDataFrame([(*p, "") for p in pages], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    vectors = [(0, [1.0, 0.5]), (1, [0.25, 0.02]), (2, [-1.0, 0.0]), (3, None), (20, [1.0, 0.5])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or ["*"])).collect()), key=lambda r: (r[0], str(r)))


def test_pages(spark, root):
    assert rows(queries.url_verdicts(spark, root), "page_id", "host", "path", "rule", "verdict") == [
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"), (2, "b.net", "", None, "allow"), (3, "example.com", "/de/", "example.com/de/", "block"),
        (4, "www.org", "/fr/a", "org/fr/", "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow")]


def test_lines_and_passages(spark, root):
    lines = {r[0]: r[1:] for r in rows(queries.line_removals(spark, root))}
    assert lines[1] == (2, 0, sha(TEXTS[0][1])) and lines[2] == (2, 1, sha("second")) and lines[3] == (1, 0, sha(""))
    passages = {r[0]: r[1:] for r in rows(queries.passage_removals(spark, root))}
    assert passages[4] == (60, 0, sha(LONG)) and passages[5] == (61, 60, sha("x")) and passages[3] == (0, 0, sha(""))


def test_tokens(spark, root):
    found = {r[0]: r[1:] for r in rows(queries.token_digests(spark, root))}
    assert found[3] == (0, sha(b""), sha(b"")) and all(found[i][2] == sha(text or "") for i, text, *_ in TEXTS)
    ids = corpus_pipeline.tokenize(spark, spark.createDataFrame(TEXTS[:1], "doc_id long, text string, lang string, source string"), root).first()["ids"]
    assert found[1][:2] == (len(ids) // 4, sha(struct.pack(f"<{len(ids) // 4}I", *struct.unpack(f"<{len(ids) // 4}I", ids))))


def test_languages(spark, root):
    found = rows(queries.predicted_languages(spark, root), "doc_id", "held_out", "lang_pred", "score")
    assert [r[:2] for r in found] == [(i, zlib.crc32(str(i).encode()) % 3 == 1) for i in range(1, 7)]
    assert found[2][2] == "und" and all(0 <= r[3] <= 1 for r in found)


def test_secrets(spark, root):
    found = {r[0]: r[1:] for r in rows(queries.secret_spans(spark, root))}
    assert found[6] == (1, 0, 0, sha("assign:0:18"), "assign:0:18,literal:9:18") and found[3] == (0, 0, 0, sha(""), "")


def test_near_duplicates_and_quality(spark, root):
    groups = {r[0]: r[1:] for r in rows(queries.near_duplicates(spark, root))}
    assert groups[3] == ("0" * 16, 3) and all(len(fingerprint) == 16 for fingerprint, _ in groups.values())
    quality = {r[0]: r[1:] for r in rows(queries.quality_verdicts(spark, root), "doc_id", "n_words", "word_chars", "base_failed", "kept")}
    assert quality[1] == (7, 30, True, False) and quality[3] == (0, 0, True, False) and quality[4] == (60, 350, False, True)


def test_nearest_vectors(spark, root):
    """In steps of 1/64, 0.02 is 1."""
    assert rows(queries.nearest_vectors(spark, root)) == [
        (0, 1, 20, 5120), (0, 2, 1, 16 * 64 + 32), (0, 3, 2, -4096), (20, 1, 0, 5120), (20, 2, 1, 16 * 64 + 32), (20, 3, 2, -4096)]


def test_mixture_and_pipeline_stages(spark, root):
    mixed = rows(queries.source_mixture(spark, root), "doc_id", "size", "source_size", "taken")
    assert [r[1] for r in mixed] == [7, 8 - 1, 0, 60, 61, 3] and all(r[3] <= 3 * r[1] for r in mixed)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        assert stage(spark, docs, root).columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, root).collect()}[2] == "second"
    assert corpus_pipeline.run(spark, root).columns == ["doc_id", "ids", "n_tokens"]
