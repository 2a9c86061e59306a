"""Find secrets in text: known formats anywhere, and literals that end up under a sensitive
name in source code or configuration."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The formats, in the order in which spans of one start are listed.
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LITERAL = "literal"
KINDS = ("assign", "access", "hex", LITERAL)

#: A name and what stands between it and its value: = := => : but no comparison, nor the ://
#: of a url. The name may be a variable, a quoted key, an attribute or an index.
TARGET = re.compile(r"""(?<![\w$.-])([\w$.-]++)["']?\s?\]?[ \t]*+(:=|=>|=|:(?!//))(?![=:])""")
NAME = re.compile(r"[A-Za-z_$].*")
#: A value after it: quoted strings or names joined by +, or bare text up to a blank.
QUOTED = re.compile(r"""[ \t]*+(?:"([^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"|'([^'\\\n]*+(?:\\.[^'\\\n]*+)*+)')""")
BARE = re.compile(r"""[ \t]*+([^\s"',;(){}\[\]<>]++)""")
PLUS = re.compile(r"[ \t]*+\+(?=[ \t]*[\"'A-Za-z_$])")
#: Parts of names that promise a secret, with their weight.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.8, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private": 0.5, "access": 0.4, "api": 0.4, "auth": 0.5, "key": 0.5,
}
#: Values that stand for a secret to be filled in.
PLACEHOLDER = re.compile(r"(?i)^(?:\$|%|<)|example|change_?me|placeholder|your|dummy|redacted|^(?:x+|\*+|none|null|true|false|todo)$")
#: A literal counts from this score on.
LEAST_SCORE = 0.6


def name_score(name: str) -> float:
    """How much a name promises a secret: the weights of its parts, camel case split."""
    parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
    return min(1.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in parts))


class Value:
    """What a name was given: places of literals in the text, and values of other names. Long
    chains of names share their values, so that each costs no more than what it adds."""

    __slots__ = ("spans", "values", "letters", "filler")

    def __init__(self, text: str, spans: list, values: list):
        self.spans, self.values, self.letters, self.filler = spans, values, None, False
        if values:
            self.count(text)

    def count(self, text: str) -> np.ndarray:
        """How often each character occurs; those beyond ASCII share the places of others."""
        if self.letters is None:
            own = "".join(text[start:end] for start, end in self.spans)
            letters = np.bincount(np.frombuffer(own.encode("utf-32-le", "surrogatepass"), np.uint32) & 127, minlength=128)
            # a name joined to itself over and over would double every time
            self.letters = np.minimum(sum((value.count(text) for value in self.values), letters), 2**40)
            self.filler = bool(PLACEHOLDER.search(own)) or any(value.filler for value in self.values)
        return self.letters

    def score(self, text: str) -> float:
        """From 0 to 1: how much the value looks generated, by its length and its variety."""
        if not self.values and sum(end - start for start, end in self.spans) < 6:
            return 0.0
        letters = self.count(text)
        if letters.sum() < 6 or letters[ord(" ")] or self.filler:
            return 0.0
        shares = letters[letters > 0] / letters.sum()
        return min(1.0, -(shares * np.log2(shares)).sum() / 3) * (1.0 if letters[ord("0"):ord("9") + 1].any() else 0.7)


def assignments(text: str) -> Iterator[tuple[list, list]]:
    """(names, parts) of each assignment in source or configuration syntax. A part is
    (start, end, quoted); several stand for a concatenation.

    Bare text belongs to one value only. Inside it, a = before more text or a : before a blank
    begins the next assignment, as in a=1&b=2; any other sign is part of the value. Names
    that follow each other, as in a = b = 1 or a: int = 1, get the same value."""
    names, parts, bare_end = [], [], 0
    for target in TARGET.finditer(text):
        start, end, colon = target.start(1), target.end(), target[2] == ":"
        if not (name := NAME.search(target[1])) or start < bare_end and (end < bare_end if colon else end == bare_end):
            continue
        follows = False
        if start < bare_end:
            bare = parts.pop()[0]
            if kept := len(text[bare:start].rstrip("&?|")):
                parts.append((bare, bare + kept, False))
            follows = not parts
        if not follows:
            if parts:
                yield names, parts
            names = []
        names.append(name[0])
        parts, bare_end = _parts(text, end, bare_end)
    if parts:
        yield names, parts


def _parts(text: str, at: int, bare_end: int) -> tuple[list, int]:
    """The parts of the value at a place, and where the last one ends if it is bare. Up to
    bare_end the text is known to be bare, so that it is not read again for each name in it."""
    parts, last = [], 0
    while True:
        if at < bare_end:
            span, last = (at, bare_end), bare_end
        elif part := QUOTED.match(text, at):
            span, last = part.span(part.lastindex), 0
        elif part := BARE.match(text, at):
            span, last = part.span(1), part.end()
        else:
            return parts, last
        parts.append((*span, not last))
        if not (plus := PLUS.match(text, last or part.end())):
            return parts, last
        at = plus.end()


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that a sensitive name gets, directly, in pieces, or through other
    names that were given the literal before."""
    constants: dict[str, Value] = {}
    found, marked = set(), set()
    for names, parts in assignments(text):
        spans, values = [], {}
        for start, end, quoted in parts:
            if known := None if quoted else constants.get(text[start:end]):
                values[known] = None
            else:
                spans.append((start, end))
        value = next(iter(values)) if len(values) == 1 and not spans else Value(text, spans, list(values))
        for name in names:
            constants[name] = value
            by_name = name_score(name)
            if value not in marked and by_name >= 0.5 and by_name * value.score(text) >= LEAST_SCORE:
                waiting = [value]
                while waiting:
                    if (one := waiting.pop()) not in marked:
                        marked.add(one)
                        found.update(one.spans)
                        waiting += one.values
    return sorted((start, end) for start, end in found if end > start)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start and then in the order of KINDS."""
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    spans += [(*span, LITERAL) for span in sensitive_literals(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row of (doc_id, text): secrets is the list of
    (start, end, kind). Null text counts as empty. Each row is scanned by itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(text or "")] for text in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": pa.array(found, kind)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, secrets array<struct<start: int, end: int, kind: string>>")
