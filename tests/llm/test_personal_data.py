"""Personal data: formats against plain patterns, labels against all paths, and texts that the
examples do not have. All people and numbers are made up for the tests."""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from qtally.llm import personal_data, queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_formats(text: str) -> list:
    def luhn(digits):
        doubled = [int(d) if i % 2 == 0 else 2 * int(d) - 9 * (int(d) > 4) for i, d in enumerate(digits[::-1])]
        return sum(doubled) % 10 == 0

    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in m[0].split(".")),
                     "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if right[kind]:
                found.append((*m.span(), kind))
    return found


def test_known_formats_equal_plain_patterns():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "@", ".", "-", "_", "+1", "+", " ", "(", ")", "7", "42", "255", "256", "007", "é", "\n", "1.2.3.4",
             "4111 1111 1111 1111", "4871316720949013", "555-0142", "x@y.z", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert sorted(personal_data.known_formats(text)) == sorted(plain_formats(text)), text


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "@", "a@", "a.", "+1(", "x@y-"])
def test_long_texts_take_time_in_proportion(unit):
    started = time.monotonic()
    personal_data.known_formats(unit * 500_000)
    assert time.monotonic() - started < 10


def test_best_labels_are_those_of_the_best_path():
    rng = np.random.default_rng(3)
    k = len(personal_data.LABELS)
    for n in [1, 2, 3, 5, 6] * 40:
        score, steps = rng.normal(0, 3, (n, k)).astype(np.float32), rng.normal(0, 1, (k, k)).astype(np.float32)
        score[:, 0] += rng.integers(0, 6)
        worth = lambda path: sum(score[i, y] for i, y in enumerate(path)) + sum(steps[a, b] for a, b in zip((0, *path), (*path, 0)))
        assert tuple(personal_data.best_labels(score, steps)) == max(itertools.product(range(k), repeat=n), key=worth)


#: None of these stands in the examples.
UNSEEN = """
Tomorrow Mr. {name Whitaker} will paint the fence.
The teacher, Mrs. {name Nadia Karim}, is on holiday.
We wrote to Dr. {name Yusuf} about the results.
Hi, my name is {name Carla Bruno}!
In der Bank saß Herr {name Baumann} am Fenster.
If it rains, call {tel 555-0199} before ten.
Telefon: {tel 040 555 12 34}
The new phone number is {tel (303) 555-0171}.
Send it to IBAN {account DE02 1203 0000 0000 2020 51} today.
My IBAN: {account BE71096123456769}
The house was built in 1820 and sold in 1901.
Then The King spoke. Nobody listened.
Pages 12-19 and 30-44 are missing.
Der Hund schläft. Die Katze auch. Am Abend kommt Besuch.
They sold 12 500 tickets for 3 shows in 2017.
""".strip().splitlines()


def test_unseen_texts_are_labelled():
    labeller = personal_data.Labeller(personal_data.learn_field(personal_data.EXAMPLES))
    texts = [re.sub(r"\{\w+ ([^}]*)\}", r"\1", line) for line in UNSEEN]
    wanted = [[(m[2], m[1]) for m in re.finditer(r"\{(\w+) ([^}]*)\}", line)] for line in UNSEEN]
    found = [[(text[a:b], label) for a, b, label in spans] for text, spans in zip(texts, labeller.spans(texts))]
    assert sum(a == b for a, b in zip(found, wanted)) >= len(UNSEEN) - 1, found
    assert [list(labeller.spans([text]))[0] for text in texts] == list(labeller.spans(texts))


def test_spans_of_a_table(spark, tmp_path):
    texts = [None, "", "   ", "Ask Mr. Whitaker, é x.y@mail.example.com or +1 (743) 555-3824.", "word " * 300_000 + "Phone: 555-0142", "10.0.0.1"]
    rows = [*enumerate(texts), (3, texts[3]), (None, "10.0.0.1")]
    spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, queries.personal_spans(spark, str(tmp_path)).collect()), key=str)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    base = "email:20:40,phone:44:61"
    wanted = [(i, 0, 0, 0, 0, digest(""), "") for i in range(3)] + [(3, 1, 0, 0, 1, digest(base), f"name:8:16,{base}")] * 2
    wanted += [(4, 0, 0, 0, 0, digest(""), "tel:1500007:1500015")] + [(i, 0, 1, 0, 0, digest("ip:0:8"), "ip:0:8") for i in (5, None)]
    assert found == sorted(wanted, key=str)
