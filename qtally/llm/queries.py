"""The document operators over whole tables. Each function takes (spark, tables_dir), reads
documents, pages or embeddings there, and returns one row per input row with the counts
and digests by which two runs, or two tools, can be compared."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qtally.llm import (
    byte_bpe, clustering, exact_search, language, line_dedup, passage_dedup, personal_data, quality, secret_scan, simhash,
    source_audit, source_mix, url_policy,
)
from qtally.llm.common import doc_id
from qtally.sources.tables import table_path

#: Which web hosts and paths to take pages from.
URL_RULES = (
    url_policy.Rule("net", "/", allow=False), url_policy.Rule("example.net", "/en/", allow=True),
    url_policy.Rule("example.com", "/de/", allow=False), url_policy.Rule("org", "/fr/", allow=True),
)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page: page_id, host, path, rule, verdict."""
    pages = read(spark, root, "pages")
    return url_policy.judge_pages(pages, URL_RULES, url_policy.page_links(pages))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document by the rank file in the folder TOKENIZER_DIR."""
    model = byte_bpe.sentencepiece_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.decode(byte_bpe.encode(read(spark, root, "documents"), model), model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        digest(F.col("ids")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Mix all sources by the weights 5, 2, 1 in turn: how many words each document gives."""
    docs = read(spark, root, "documents")
    return source_mix.mix(docs, source_mix.alternating_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def passage_removals(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has."""
    return passage_dedup.remove_repeated_passages(read(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", digest(F.col("text")).alias("kept_sha256"))


def line_removals(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that an earlier document has."""
    return line_dedup.drop_repeated_lines(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language. A third of the documents, by a checksum of the id,
    is held out: nothing is learned from it, so that it shows the accuracy."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    detect = language.language_detector(spark, language.learn_dictionaries(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), detect("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def span_columns(spans: str, known: tuple) -> list[Column]:
    """Of a list of (start, end, kind): the number of each known kind, a digest of all known
    ones, and the whole list as text."""
    joined = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return [*map(count, known), digest(joined(F.filter(spans, lambda s: s["kind"].isin(*known)))).alias("base_sha256"), joined(F.col(spans)).alias("spans")]


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where the secrets in every document are; the known formats also counted and hashed."""
    return secret_scan.scan_secrets(read(spark, root, "documents")).select("doc_id", *span_columns("secrets", secret_scan.KINDS[:3]))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data is in every document; the known formats also counted and hashed."""
    return personal_data.find_personal_data(read(spark, root, "documents")).select("doc_id", *span_columns("found", personal_data.FORMATS))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicate_groups(read(spark, root, "documents")).select(
        doc_id(), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), doc_id("component").alias("component_id"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector, in steps of 1/64."""
    vectors = read(spark, root, "embeddings").where(exact_search.usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"))
    return exact_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Keep documents that are long enough, not mostly repeated, and more likely good than
    bad by the votes of all rules."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.judge_quality(read(spark, root, "documents")).select(
        "doc_id", *counts, failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the words of each source are from those of the others in its language, and
    the terms by which it stands out."""
    return source_audit.audit_sources(read(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all whole vectors of 64 components, in steps of 1/1024."""
    whole = exact_search.usable(F.col("embedding")) & (F.size("embedding") == 64)
    vectors = read(spark, root, "embeddings").where(whole).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return clustering.cluster_vectors(vectors, seed="3:")
