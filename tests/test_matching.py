"""Substring matching: the join finds
exactly the (text, name) pairs that a brute-force scan finds."""

from qtally.operators.matching import contained_names

TEXTS = [
    (1, "ann 8 R None"),
    (2, "joann 4 PD Priority"),
    (3, "101 bok Running 12 01:00:00"),
    (4, "\tann  ann\r"),
    (5, ""),
    (6, "x" * 3000 + "bok" + "y" * 500),
    (7, "lee anna 2 R None"),
    (8, "mo li 1 R None"),
    (9, "ÉLodie 1 R None"),
]
NAMES = ["ann", "anna", "bok", "lee", "jo", "mo li", "ann", "ÉL", "zz"]


def brute(texts, names):
    return sorted({(k, n) for k, t in texts for n in set(names) if n and n in t})


def test_matches_brute_force(spark):
    texts = spark.createDataFrame(TEXTS, "k long, text string")
    names = spark.createDataFrame([(n,) for n in NAMES], "name string")
    got = contained_names(texts, "text", ["k"], names, "name")
    assert sorted(got.columns) == ["k", "name", "text"]
    assert sorted((r["k"], r["name"]) for r in got.collect()) == brute(TEXTS, NAMES)
