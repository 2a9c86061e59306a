"""Tell a text's language by compression: the dictionary that helps most is of the same
language."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bounds of the labelled sample: documents per language, code points taken of each.
SAMPLE_DOCS, SAMPLE_CHARS = 256, 1000
#: Texts are compressed in pieces of so many code points, or a long one would soon be
#: its own dictionary.
PIECE = 500
#: Short matches count, since words of one language share their parts.
SETTINGS = zstandard.ZstdCompressionParameters.from_level(3, min_match=3, write_content_size=False)
#: Only letters tell languages apart, whatever their case.
LETTERS = re.compile(r"[^\W\d_]+")
#: The least share of its size that the best dictionary must save against the second best.
MARGIN = 0.01


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """One dictionary of raw text per language in rows of (text, lang).

    A fixed number of texts per language is fitted on: hashes of the texts deal them to
    SAMPLE_DOCS buckets, and the smallest hash in each bucket is taken. The choice needs no
    sort, comes out the same each time, and takes a text once however many copies it has.
    The rows collected are bounded by the number of languages."""
    dealt = labelled.where("lang is not null and length(text) > 0").select(
        "lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"), F.xxhash64("text", "lang").alias("hash"))
    bucket = F.pmod("hash", F.lit(SAMPLE_DOCS))
    chosen = dealt.groupBy("lang", bucket.alias("bucket")).agg(F.min("hash").alias("hash")).select("hash").collect()
    sample = dealt.where(F.col("hash").isin([r["hash"] for r in chosen])).distinct().orderBy("lang", "hash", "text").collect()
    texts: dict[str, list] = {}
    for row in sample:
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: plain(" ".join(parts)).encode() for lang, parts in texts.items()}


def plain(text: str) -> str:
    """The text's words in lower case, without anything else."""
    return " ".join(LETTERS.findall(text.lower()))


def compressed_sizes(text: str, compressors: list) -> list[int]:
    """Bytes that the whole text takes with each compressor's dictionary."""
    text = plain(text)
    pieces = [text[i:i + PIECE].encode() for i in range(0, len(text), PIECE)]
    return [sum(len(c.compress(p)) for p in pieces) for c in compressors]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw.precompute_compress(compression_params=SETTINGS)
    return zstandard.ZstdCompressor(dict_data=raw, compression_params=SETTINGS)


def language_detector(spark: SparkSession, dictionaries: dict[str, bytes]) -> Callable[[str], Column]:
    """A function from a text column to a struct (lang, score, accepted).

    lang is the language whose dictionary makes the text smallest, the first by name of
    equals, and `und` where the text is null or has no letter or no language was learned.
    score is the share of bytes saved against the second best language, and 1 where only
    one was learned. A text is accepted if its score reaches MARGIN; `und` has score 0 and
    is not accepted."""
    shared = spark.sparkContext.broadcast(dict(sorted(dictionaries.items())))  # SAMPLE_* bound its size

    @F.arrow_udf("lang string, score double, accepted boolean")
    def detect(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, compressors = list(shared.value), list(map(_compressor, shared.value.values()))
        for texts in columns:
            found = []
            for text in texts.to_pylist():
                if not compressors or not text or not any(map(str.isalpha, text)):
                    found.append(("und", 0.0, False))
                    continue
                (least, lang), *others = sorted(zip(compressed_sizes(text, compressors), languages))
                score = 1 - least / max(1, others[0][0]) if others else 1.0
                found.append((lang, score, score >= MARGIN))
            names, scores, accepted = zip(*found) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], ["lang", "score", "accepted"])

    return detect
