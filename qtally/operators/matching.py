"""Substring matching of texts against a list of names, as the legacy reports did it:
a text belongs to every name that occurs anywhere in it.

A name without white space can only occur inside one white-space-free token of the text.
So each distinct token is cut into its substrings of the lengths that names have, and
those are joined with the names by equality. The matches found per token are joined back
to the texts by token. Names that contain white space, which may span tokens, are looked
up the same way in substrings of the whole text. No pair of text and name is formed
unless the name occurs in the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qtally.functions.columns import tokens
from qtally.sinks.tables import scratch_location, write_table

_TOK, _SUB, _ALL, _NTH = "_match_token", "_match_sub", "_match_tokens", "_match_nth"


def substrings(text: Column, lengths: list) -> Column:
    """Every substring of text whose length is in lengths (positive ints)."""
    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - F.lit(n - 1))
        cut = F.transform(starts, lambda i: F.substr(text, i, F.lit(n)))
        return F.when(F.length(text) >= n, cut).otherwise(F.array().cast("array<string>"))
    if not lengths:
        return F.array().cast("array<string>")
    return F.flatten(F.array(*[of_length(n) for n in lengths]))


def _lengths(names: DataFrame, name_col: str) -> list:
    """The distinct name lengths: a few small integers, bounded by the longest name and
    not by the number of names."""
    return sorted(r[0] for r in names.select(F.length(name_col)).distinct().collect())


def contained_names(texts: DataFrame, text_col: str, key: list, names: DataFrame, name_col: str,
                    words_of: DataFrame = None) -> DataFrame:
    """Rows of texts paired with every distinct name occurring in text_col, once per
    (key, name). key identifies a text row, which texts hold once; the result has the columns of texts plus
    name_col.

    The tokens with names in them are written to a table first. They are few, so the planner
    can send them to the texts instead of shuffling every token of every text. words_of may
    hold the same texts, or more, in a form that is cheaper to read."""
    names = names.select(name_col).where(F.length(name_col) > 0).distinct()
    has_space = F.col(name_col).rlike(r"\s")
    plain, spaced = names.where(~has_space), names.where(has_space)

    by_token = texts.withColumn(_ALL, F.array_distinct(tokens(F.col(text_col)))).select("*", F.posexplode(_ALL).alias(_NTH, _TOK))
    words = texts if words_of is None else words_of
    token_hits = (
        words.select(F.explode(F.array_distinct(tokens(F.col(text_col)))).alias(_TOK)).distinct()
        .select(_TOK, F.explode(substrings(F.col(_TOK), _lengths(plain, name_col))).alias(_SUB))
        .join(plain, F.col(_SUB) == F.col(name_col))
        .select(_TOK, name_col)
        .distinct()
    )
    token_hits = write_table(token_hits.hint("rebalance"), scratch_location(texts.sparkSession, "matched_tokens"))
    # a name in several tokens of a text counts at the first one, so no shuffle is needed to see it once
    earlier = F.exists(F.slice(_ALL, F.lit(1), F.col(_NTH)), lambda word: F.contains(word, F.col(name_col)))
    found = by_token.join(token_hits, _TOK).where(~earlier).drop(_TOK, _ALL, _NTH)

    spaced_lengths = _lengths(spaced, name_col)
    if spaced_lengths:
        whole = texts.withColumn(_SUB, F.explode(F.array_distinct(substrings(F.col(text_col), spaced_lengths))))
        found = found.unionByName(whole.join(spaced, F.col(_SUB) == F.col(name_col)).drop(_SUB))
    return found
