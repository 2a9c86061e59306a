"""Judge document quality by weak supervision: rules vote, their accuracies are estimated
from how they agree, and the posterior probability decides."""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qtally.llm.common import WORD, staged

WINDOW = 8
#: Distinct words are counted within blocks of so many words, since the share of distinct
#: words in a whole text falls with its length.
BLOCK = 1000
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_upper", "n_distinct_words", "n_repeat_words")


def _joined(frame: DataFrame, half: str, whole: str, step: int) -> DataFrame:
    """Add the array `whole` of hashes over twice as many words as those in `half`, which
    start `step` words apart. Null where the text has no window."""
    rest = F.size(half) - step
    pairs = F.zip_with(F.slice(half, 1, rest), F.slice(half, step + 1, rest), lambda a, b: F.xxhash64(a, b))
    return frame.withColumn(whole, F.when(F.col("n_words") >= WINDOW, pairs))


def text_measures(docs: DataFrame) -> DataFrame:
    """Add to (doc_id, text) the counts that the rules look at. Null text has no words.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line), n_repeat_words (words in windows of eight words that
    occur twice or more in the text), n_distinct_words (those of each block of BLOCK words,
    added up over the whole text), n_upper."""
    repeated = F.filter("at", lambda x, i: (F.get("at", i - 1)["hash"] == x["hash"]) | (F.get("at", i + 1)["hash"] == x["hash"]))
    covered = F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x["start"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        # a window adds the words that the one before it did not reach
        lambda seen, start: F.struct(start.alias("last"), (seen["words"] + F.least(F.lit(WINDOW), start - seen["last"])).alias("words")),
        lambda seen: seen["words"],
    )
    distinct = F.aggregate(
        F.sequence(F.lit(1), F.greatest("n_words", F.lit(1)), F.lit(BLOCK)), F.lit(0),
        lambda n, start: n + F.size(F.array_distinct(F.slice("one", start, BLOCK))))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    inner = F.btrim("text", F.lit(" \t\n\v\f\r"))
    measured = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+")))
        .withColumn("lines", lines)
        .select(
            "doc_id", F.size("words").alias("n_words"),
            F.aggregate("words", F.lit(0), lambda n, word: n + F.length(word)).alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_upper"),
            F.transform("words", lambda word: F.xxhash64(word)).alias("one"))
        .withColumn("n_distinct_words", distinct)
    )
    measured = _joined(_joined(_joined(measured, "one", "two", 1), "two", "four", 2), "four", "eight", 4)
    return (
        # only texts that repeat a window have their windows sorted, so that equal ones meet
        measured.withColumn("at", F.when(F.size(F.array_distinct("eight")) < F.size("eight"), F.array_sort(
            F.transform("eight", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))
        .select("doc_id", *(F.col(name).cast("long").alias(name) for name in MEASURES))
    )


#: Each rule has a condition under which it calls a text good and one under which it calls
#: it bad; between them it abstains.
RULES = {
    "few_symbols": ("100 * n_symbols < word_chars", "20 * n_symbols > word_chars"),
    "varied_words": ("4 * n_distinct_words > n_words", "10 * n_distinct_words < n_words"),
    "fresh_passages": ("20 * n_repeat_words < n_words", "10 * n_repeat_words > 3 * n_words"),
    "fresh_lines": ("n_dup_lines = 0", "20 * n_dup_lines > n_words"),
    "calm_case": ("20 * n_upper < 3 * word_chars", "5 * n_upper > 2 * word_chars"),
    "word_length": ("word_chars between 3 * n_words and 9 * n_words", "word_chars not between 2 * n_words and 14 * n_words"),
}


def votes(rules: dict = RULES) -> Column:
    """One vote per rule: 1 good, 0 bad, null where it abstains."""
    return F.array(*(F.when(F.expr(good), 1).when(F.expr(bad), 0) for good, bad in rules.values()))


def chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def evidence(accuracy: list) -> Column:
    """What each vote adds to the log odds that a text is good. accuracy has for each rule the
    chance that it votes good on a good text and that it votes bad on a bad one; rules are
    taken to err independently, and an abstention says nothing."""
    weights = F.array(*(
        F.array(F.lit(log((1 - on_good) / on_bad)), F.lit(log(on_good / (1 - on_bad)))) for on_good, on_bad in accuracy))
    return F.zip_with("votes", weights, lambda vote, weight: F.coalesce(F.get(weight, vote), F.lit(0.0)))


def log_odds(prior: float, evidence: Column | str) -> Column:
    return F.aggregate(evidence, F.lit(log(prior / (1 - prior))), lambda total, weight: total + weight)


def posterior(prior: float, accuracy: list) -> Column:
    """Probability that a text is good, given its votes."""
    return chance(log_odds(prior, evidence(accuracy)))


#: Where the estimate starts. Each rule looks for one kind of fault, so it misses most bad
#: texts; it is written so as to accuse at most one good text in 200.
PRIOR, ACCURACY = 0.5, (0.995, 0.3)
#: No more texts than this share are expected to have a fault that only one rule can see.
LONE_FAULTS = 0.1


def learn_accuracy(voted: DataFrame, n_rules: int, rounds: int = 100, close: float = 1e-3) -> tuple[float, list]:
    """Estimate the share of good texts and each rule's accuracy by expectation
    maximisation over all rows of `voted` (votes).

    The rows are first counted by vote pattern, of which there are at most 3 ** n_rules,
    so that a round reads a small table however large the corpus is. Votes alone cannot tell
    a fault that one rule sees from an error of that rule. So a rule is believed as long as it
    accuses at most LONE_FAULTS of the texts that the others take for good. What goes beyond
    counts as errors twice, until all its accusations do; such a rule soon decides nothing.
    Without rows the starting values are returned. Should the values still move by more than
    `close` after all rounds, the last ones are used."""
    patterns = staged(voted.groupBy("votes").agg(F.count("*").alias("n")).coalesce(1), "patterns")
    prior, accuracy = PRIOR, [ACCURACY] * n_rules
    voted_for = lambda i, vote, share: F.sum(F.when(F.get("votes", F.lit(i)) == vote, F.col("n") * share))
    for _ in range(rounds):
        judged = patterns.withColumn("evidence", evidence(accuracy)).withColumn("odds", log_odds(prior, "evidence"))
        good, parts = chance(F.col("odds")), []
        for i in range(n_rules):
            by_others = chance(F.col("odds") - F.get("evidence", F.lit(i)))
            parts += [voted_for(i, vote, share) for share in (by_others, 1 - good) for vote in (0, 1)]
        good, n, *parts = (x or 0.0 for x in judged.agg(F.sum(F.col("n") * good), F.sum("n"), *parts).first())
        if not n:
            break
        old, prior = [prior, *sum(accuracy, ())], min(max(good / n, 0.01), 0.99)
        accuracy = [_accuracy(*four) for four in zip(*[iter(parts)] * 4)]
        if max(abs(x - y) for x, y in zip(old, [prior, *sum(accuracy, ())])) < close:
            break
    return prior, accuracy


def _accuracy(good_0: float, good_1: float, bad_0: float, bad_1: float) -> tuple[float, float]:
    """A rule's accuracy on good and on bad texts from how many of each it calls bad and good.
    One text more in each class, voted on as at the start, keeps both inside 0 and 1."""
    accused = (good_0 + 1 - ACCURACY[0]) / (good_0 + good_1 + 1)
    wrong = min(accused, max(2 * (accused - LONE_FAULTS), 1 - ACCURACY[0]))
    return 1 - wrong, (bad_0 + ACCURACY[1]) / (bad_0 + bad_1 + 1)


def judge_quality(docs: DataFrame, rules: dict = RULES) -> DataFrame:
    """The measures of every document of (doc_id, text) with `quality`, the posterior
    probability that it is a good text. Every row is judged, repeated ones each."""
    measured = staged(text_measures(docs).withColumn("votes", votes(rules)), "votes")
    return measured.withColumn("quality", posterior(*learn_accuracy(measured, len(rules))))
