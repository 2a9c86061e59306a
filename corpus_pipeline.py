"""Turn raw documents into token ids for training: drop texts of no clear language, repeated
lines and near duplicates, mix the sources to target weights, and tokenize.

Each stage takes (spark, docs, tables_dir) and gets what the one before it kept, written as
Parquet and read again. All but the last return the columns of documents."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qtally.llm import byte_bpe, language, line_dedup, simhash, source_mix
from qtally.llm.common import staged


def keep_clear_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear, judged by a detector learned from labelled ones.
    Raises ValueError where there are documents but none to learn from."""
    dictionaries = language.learn_dictionaries(docs)
    if not dictionaries and not docs.isEmpty():
        raise ValueError("no document has both a text and a lang, so no language can be learned")
    detect = language.language_detector(spark, dictionaries)
    return docs.where(detect("text")["accepted"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has; n_chars follows the text."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.unique_documents(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once, or up to three times."""
    return source_mix.mixed_documents(docs, source_mix.alternating_weights(docs)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id and packed token ids of every document, by the rank file in TOKENIZER_DIR."""
    model = byte_bpe.sentencepiece_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, model).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", keep_clear_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"pipeline/{name}")
    return docs
