"""Find personal data in text: known formats anywhere, and names, phone numbers and accounts
by a linear-chain conditional random field over the shapes of words."""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtally.llm.common import WORD
from qtally.llm.personal_examples import EXAMPLES

#: Known formats, in the order in which spans of one start are listed. The patterns take what
#: they read for good, so that no text is read more than a few times.
FORMATS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: What the field tells apart; the first label is for all other words.
LABELS = ("other", "name", "tel", "account")
KINDS = FORMATS + LABELS[1:]
#: A word is judged by its own features and those of its neighbours at these distances.
NEAR = (-2, -1, 0, 1)
#: Words whose weights a worker remembers, in characters.
REMEMBERED = 32 << 20
REMEMBERED_SHAPES = 100_000
#: Characters of a word's shape that count.
SHAPE_LENGTH = 40
#: Characters of text that are labelled at a time. A longer text is labelled by itself.
TOGETHER = 1 << 20


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for domain in DOMAIN.finditer(text):
        before = text[max(free, text.rfind("@", free, domain.start()) + 1):domain.start()]
        if local := len(before) - len(before.rstrip(LOCAL)):
            yield domain.start() - local, domain.end()
            free = domain.end()


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def known_formats(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of mail and IP addresses, card numbers and international phone
    numbers in code points, each kind without overlaps."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(*span, "email") for span in _emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split("."))]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if m.end() - m.start() > 13 and 14 <= len(d := digits(m)) <= 19 and _luhn(d)]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return found


class _Shape(dict):
    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "X" if c.isupper() else "x" if c.isalpha() else "d" if c.isdigit() else c
        return self[code]


SHAPE = _Shape()


def shape_features(shape: str) -> list[str]:
    """What the field sees of a word's shape: the shape with its digits counted, the rough
    shape, and the number of digits."""
    rough = re.sub(r"(.)\1+", r"\1", shape)
    return [f"shape {re.sub('x+', 'x', shape)[:16]}", f"rough {rough[:16]}", f"digits {min(shape.count('d'), 12)}"]


def cue(word: str) -> str:
    """The word itself, which is a feature if the examples have it near personal data."""
    return "cue " + word.strip(".,;:!?()\"'").lower()


def labelled_words(example: str) -> list[tuple[str, int]]:
    """The words of an example with the numbers of their labels."""
    found = []
    for part in re.finditer(r"\{(\w+) ([^}]*)\}([^\s{]*)|[^\s{]+", example):
        if part[1]:
            words = (part[2] + part[3]).split()
            found += [(word, LABELS.index(part[1])) for word in words]
        else:
            found.append((part[0], 0))
    return found


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Field:
    """The learned weights: `steps` from label to label, and for each feature a row of
    weights by distance and label."""

    def __init__(self, weights: dict, steps: np.ndarray):
        self.weights, self.steps, self.shapes = weights, steps, {}

    def word_weights(self, word: str) -> np.ndarray:
        shape = word.translate(SHAPE)[:SHAPE_LENGTH]
        if (total := self.shapes.get(shape)) is None:
            total = np.zeros((len(NEAR), len(LABELS)), np.float32)
            for feature in shape_features(shape):
                total = total + self.weights.get(feature, 0)
            if len(self.shapes) < REMEMBERED_SHAPES:
                self.shapes[shape] = total
        own = self.weights.get(cue(word))
        return total if own is None else total + own


def learn_field(examples: Iterable[str], rounds: int = 300, decay: float = 0.01) -> Field:
    """Fit the field to a small table of examples, which is held in memory whole, by gradient
    ascent on the likelihood of its labels. The result is the same on every run."""
    texts = [labelled_words(example) for example in examples]
    cues = {
        cue(word) for text in texts for i, (word, label) in enumerate(text)
        if not label and any(map(str.isalpha, word)) and any(near for _, near in text[i + 1:i + 3])}
    longest = max(map(len, texts)) + 1  # a text ends in a word of no label
    seen_at = [[shape_features(word.translate(SHAPE)[:SHAPE_LENGTH]) + [f for f in (cue(word),) if f in cues] for word, _ in text] for text in texts]
    names = sorted({f for text in seen_at for word in text for f in word})
    number = {name: i for i, name in enumerate(names)}
    inputs = np.zeros((len(texts), longest, len(NEAR), len(names)), np.float32)
    wanted, real = np.zeros((len(texts), longest), int), np.zeros((len(texts), longest, 1))
    for t, text in enumerate(texts):
        wanted[t, :len(text)], real[t, :len(text)] = [label for _, label in text], 1
        for w in range(len(text)):
            for n, distance in enumerate(NEAR):
                if 0 <= w + distance < len(text):
                    inputs[t, w, n, [number[f] for f in seen_at[t][w + distance]]] = 1
    inputs = inputs.reshape(len(texts) * longest, -1)
    one = np.eye(len(LABELS))
    pairs_wanted = np.einsum("tni,tnj->ij", one[np.pad(wanted, ((0, 0), (1, 0)))[:, :-1]], one[wanted])
    closed = np.where(real > 0, 0, np.where(one[0] > 0, 0, -1e4))
    weights, steps = np.zeros((inputs.shape[1], len(LABELS)), np.float32), np.zeros((len(LABELS),) * 2)
    moved = [np.full(weights.shape, 1e-6), np.full(steps.shape, 1e-6)]
    for _ in range(rounds):
        score = (inputs @ weights).reshape(len(texts), longest, -1) * real + closed
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0] + steps[0]
        for n in range(1, longest):
            ahead[:, n] = score[:, n] + _sum_exp(ahead[:, n - 1, :, None] + steps, 1)
        for n in range(longest - 2, -1, -1):
            behind[:, n] = _sum_exp(steps + (score[:, n + 1] + behind[:, n + 1])[:, None], 2)
        whole = _sum_exp(ahead[:, -1], 1)[:, None, None]
        chance = np.exp(ahead + behind - whole)
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None] - whole[..., None]).sum(axis=(0, 1))
        pairs[0] += chance[:, 0].sum(axis=0)
        missing = ((one[wanted] - chance) * real).reshape(-1, len(LABELS)).astype(np.float32)
        rise = [inputs.T @ missing - decay * weights, pairs_wanted - pairs - decay * steps]
        for value, by, total in zip((weights, steps), rise, moved):
            total += by * by
            value += 0.3 * by / np.sqrt(total)
    by_name = weights.reshape(len(NEAR), len(names), len(LABELS)).transpose(1, 0, 2)
    return Field(dict(zip(names, by_name)), steps.astype(np.float32))


def best_labels(score: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The labels of the best path (Viterbi) through the words' scores, with no label before
    the first word and after the last.

    Where the first label leads by more than its neighbours could ever make up for, it is on
    the best path for certain. The runs between such words are solved side by side."""
    around = steps[:, None, 1:] + steps[1:].T[None] - steps[:, :1, None] - steps[0][None, :, None]
    found = np.zeros(len(score), np.int8)
    unsure = np.concatenate([[False], (score[:, :1] <= score[:, 1:] + around.max(axis=(0, 1))).any(axis=1), [False]])
    starts, ends = np.flatnonzero(np.diff(unsure.astype(np.int8)) == 1), np.flatnonzero(np.diff(unsure.astype(np.int8)) == -1)
    if not len(starts):
        return found
    by_length = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[by_length], (ends - starts)[by_length]
    reach = np.searchsorted(-lengths, -np.arange(lengths[0]))  # runs that are longer than so many words
    back, best = np.zeros(score.shape, np.int8), score[starts] + steps[0]
    for n in range(1, lengths[0]):
        here = reach[n]
        paths = best[:here, :, None] + steps
        back[starts[:here] + n] = paths.argmax(axis=1)
        best[:here] = paths.max(axis=1) + score[starts[:here] + n]
    label = (best + steps[:, 0]).argmax(axis=1)
    for n in range(lengths[0] - 1, -1, -1):
        at = starts[:reach[n]] + n
        found[at] = label[:reach[n]]
        label[:reach[n]] = back[at, label[:reach[n]]]
    return found


class Labeller:
    """Labels texts and remembers the weights of words for the texts to come."""

    def __init__(self, field: Field):
        self.field = field
        self._forget()

    def _forget(self) -> None:
        # the first row stands between texts, where there is never personal data
        border = np.zeros((1, len(NEAR), len(LABELS)), np.float32)
        border[0, NEAR.index(0), 1:] = -1e6
        self.known, self.weights, self.size = {}, border, 0

    def spans(self, texts: list[str]) -> Iterator[list[tuple[int, int, str]]]:
        """For each text the (start, end, label) of its personal data in code points."""
        words = [text.encode().split() for text in texts]
        if self.size > REMEMBERED:
            self._forget()
        new = list(dict.fromkeys(word for text in words for word in text if word not in self.known))
        if new:
            self.size += sum(map(len, new))
            self.known.update(zip(new, range(len(self.weights), len(self.weights) + len(new))))
            self.weights = np.concatenate([self.weights, [self.field.word_weights(word.decode()) for word in new]])
        gap = max(map(abs, NEAR))
        firsts = np.cumsum([gap, *(len(text) + gap for text in words)])
        row = np.zeros(firsts[-1], np.int64)
        for first, text in zip(firsts.tolist(), words):
            row[first:first + len(text)] = np.fromiter(map(self.known.__getitem__, text), np.int64, len(text))
        around = np.pad(row, gap)
        score = sum(self.weights[around[gap + distance:gap + distance + len(row)], n] for n, distance in enumerate(NEAR))
        score[row == 0, 1:] = -1e6
        labels = best_labels(score, self.field.steps)
        hits = np.flatnonzero(labels)
        owner = np.searchsorted(firsts, hits, "right") - 1
        for i, text in enumerate(texts):
            own = hits[slice(*np.searchsorted(owner, (i, i + 1)))]
            yield _word_spans(text, own - firsts[i], labels[own]) if len(own) else []


def _word_spans(text: str, at: np.ndarray, labels: np.ndarray) -> list[tuple[int, int, str]]:
    """Join neighbouring words of one label and leave out the punctuation around them."""
    wanted, places = set(at.tolist()), {}
    for n, word in enumerate(re.finditer(WORD, text)):
        if n in wanted:
            places[n] = word.span()
            if len(places) == len(wanted):
                break
    found = []
    for (label, _), run in groupby(zip(at.tolist(), labels.tolist()), key=lambda x, n=iter(range(len(at))): (x[1], x[0] - next(n))):
        words = [n for n, _ in run]
        start, end = places[words[0]][0], places[words[-1]][1]
        inner = text[start:end].rstrip(".,;:!?\"'>")
        start += len(inner) - len(inner.lstrip("\"'<"))
        if len(inner := inner.lstrip("\"'<")):
            found.append((start, start + len(inner), LABELS[label]))
    return found


@lru_cache(maxsize=1)
def _labeller(shared) -> Labeller:
    """One per worker process, which runs many tasks."""
    return Labeller(shared.value)


def _together(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > TOGETHER:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    yield part


def find_personal_data(docs: DataFrame, examples: Iterable[str] = EXAMPLES) -> DataFrame:
    """(doc_id, found) for every row of (doc_id, text): found lists (start, end, kind) by start
    and then in the order of KINDS. Null text counts as empty; each row is read by itself.

    The field is learned from `examples`, texts in which {label words} marks personal data.
    What it finds is added where no known format is."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_field(examples))  # weights of the examples' features, under 1 MB
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _together([text or "" for text in batch["text"].to_pylist()]):
                found = []
                for text, learned in zip(texts, _labeller(shared).spans(texts)):
                    known = known_formats(text)
                    spans = known + [s for s in learned if not any(s[0] < end and start < s[1] for start, end, _ in known)]
                    spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                    found.append([dict(zip(("start", "end", "kind"), s)) for s in spans])
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(at, len(texts)), "found": pa.array(found, span)})
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, found array<struct<start: int, end: int, kind: string>>")
