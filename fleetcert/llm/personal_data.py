"""Personal data in texts: exact patterns, and a semi-Markov conditional random field.

``patterns`` finds e-mail addresses, IP addresses, payment cards and phone
numbers by fixed rules. The rules read greedily and never retry, so a card right
behind a phone number, or two cards in a row, escape them.

The random field decides boundaries and kinds together. A stretch of numbers (or
a word with an @) is cut into atoms; every run of at most ``MAX_ATOMS`` atoms is
a candidate segment, scored as a whole by features such as its digit count, its
Luhn checksum or its separators. Dynamic programming over these bounded segments
finds the best reading of the stretch. The weights are trained here, by
likelihood, on number stretches written by ``examples``.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "other")
MAX_ATOMS = 8

Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails as a whole fails from any later digit of the same run, so runs are tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """True if the checksum of a card number holds."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _small(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def _emails(text: str) -> Iterator[Span]:
    last = 0
    at = text.find("@")
    while at >= 0:
        left = text[last:at]
        start = last + len(left.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        last = found.end() if found else at + 1
        if found:
            yield "email", start, last
        at = text.find("@", last)


def patterns(text: str) -> list[Span]:
    """Spans (kind, start, end) that the fixed rules find, by start, then kind as listed."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if _small(m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return ordered(spans)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


# A stretch holds at least two numbers or one long one; an atom is a number with the marks that open it.
_STRETCH = re.compile(r"[+(]{0,2}[0-9](?:[\x20().+-]{0,3}[0-9]+)+")
_ATOM = re.compile(r"[+(]*[0-9]+")
_AT_WORD = re.compile(r"[^\s@<>()\[\]\",;:]*@[^\s<>()\[\]\",;:]*")


def features(text: str) -> list[float]:
    """What a whole candidate segment looks like."""
    digits = _NOT_DIGIT.sub("", text)
    n, parts = len(digits), _ATOM.findall(text)
    gaps = [g for g in re.split(r"[0-9]+", text)[1:-1] if g]
    known = "@" not in text and n > 0
    dotted = known and len(parts) == 4 and set(gaps) == {"."} and text[0].isdigit()
    sizes = [len(_NOT_DIGIT.sub("", p)) for p in parts]
    even = known and "." not in text and "(" not in text and text[0] != "+" and max(sizes) <= 6 and min(sizes[:-1] or [4]) >= 4
    national = n == 10 and sizes[:3] == [3, 3, 4]
    return [
        1.0,
        float(len(parts) == 1),
        float(known and 9 <= n <= 15 and text[0] == "+"),
        float(known and national and (text[0] == "(" or "-" in text)),
        float(known and 12 <= n <= 19 and luhn(digits) and (len(parts) == 1 or even)),
        float(dotted and _small(text.split("."))),
        float(known and not 9 <= n <= 19 and not dotted),
        float(bool(re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)*\.[^\W\d_]{2,}", text))),
    ]


class Field:
    """Scores and readings of one stretch of atoms under given weights."""

    def __init__(self, text: str, atoms: list[tuple[int, int]]):
        self.text, self.atoms, n = text, atoms, len(atoms)
        self.spans = [(i, j) for i in range(n) for j in range(i + 1, min(n, i + MAX_ATOMS) + 1)]
        self.x = np.array([features(text[atoms[i][0] : atoms[j - 1][1]]) for i, j in self.spans])
        # What is no entity is read atom by atom.
        self.allowed = np.array([[True] * len(KINDS) + [j == i + 1] for i, j in self.spans])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.where(self.allowed, self.x @ weights, -np.inf)

    def best(self, weights: np.ndarray) -> list[Span]:
        """The entities of the best reading, with offsets in the text."""
        scores = self.scores(weights)
        kind, top = scores.argmax(axis=1), scores.max(axis=1)
        reach: list[tuple[float, tuple | None]] = [(0.0, None)] + [(-np.inf, None)] * len(self.atoms)
        for s, (i, j) in enumerate(self.spans):
            if reach[i][0] + top[s] > reach[j][0]:
                reach[j] = (reach[i][0] + top[s], (s, reach[i][1]))
        found, link = [], reach[-1][1]
        while link:
            (i, j), label = self.spans[link[0]], LABELS[kind[link[0]]]
            if label != "other":
                found.append((label, self.atoms[i][0], self.atoms[j - 1][1]))
            link = link[1]
        return found

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Probability of every segment and label, by the forward and backward sums."""
        scores = self.scores(weights)
        total = np.logaddexp.reduce(scores, axis=1)
        n = len(self.atoms)
        ahead, behind = [0.0] + [-np.inf] * n, [-np.inf] * n + [0.0]
        for s, (i, j) in enumerate(self.spans):
            ahead[j] = _add(ahead[j], ahead[i] + total[s])
        for s in range(len(self.spans) - 1, -1, -1):
            i, j = self.spans[s]
            behind[i] = _add(behind[i], total[s] + behind[j])
        outside = np.array([ahead[i] + behind[j] - ahead[n] for i, j in self.spans])
        return np.exp(scores + outside[:, None])


def _add(a: float, b: float) -> float:
    high, low = max(a, b), min(a, b)
    return high if low == -np.inf else high + log(1 + exp(low - high))


def examples(count: int, seed: int = 5) -> Iterator[tuple[str, set[Span]]]:
    """Number stretches made up for training, with the entities in them."""
    rng = random.Random(seed)

    def number(size: int) -> str:
        return "".join(rng.choice("123456789") for _ in range(size))

    for _ in range(count):
        text, spans = "", set()
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice([*LABELS, "other"])
            if kind == "card":
                body = number(15)
                piece = next(body + d for d in "0123456789" if luhn(body + d))
                if rng.random() < 0.4:
                    piece = " ".join(piece[i : i + 4] for i in range(0, 16, 4))
            elif kind == "phone":
                area, line = number(3), f"{number(3)}-{number(4)}"
                piece = rng.choice([f"+1 ({area}) {line}", f"+{number(2)} {area} {number(7)}", f"({area}) {line}", f"{area}-{line}"])
            elif kind == "ip":
                piece = ".".join(str(rng.randint(1, 255)) for _ in range(4))
            elif kind == "email":
                piece = f"ana.{number(2)}@mail{number(1)}.example.com"
            else:
                wrong = number(15)
                wrong = next(wrong + d for d in "0123456789" if not luhn(wrong + d))
                date = f"20{number(2)}-{number(2)}-{number(2)}"
                piece = rng.choice([number(rng.randint(1, 8)), f"{number(1)}.{number(2)}", date, wrong, f"{number(3)}.{number(3)}", "me@home"])
            text += " " if text else ""
            if kind != "other":
                spans.add((kind, len(text), len(text) + len(piece)))
            text += piece
        yield text, spans


@lru_cache(maxsize=1)
def train(count: int = 250, rounds: int = 60) -> np.ndarray:
    """Weights per feature and label that make the labelled readings likely (gradient ascent, L2 penalty)."""
    fields, gold = [], []
    for text, spans in examples(count):
        field = Field(text, atoms_of(text))
        told = np.zeros(field.allowed.shape)
        inside = [(a, b) for _, a, b in spans]
        for s, (i, j) in enumerate(field.spans):
            start, end = field.atoms[i][0], field.atoms[j - 1][1]
            for k, kind in enumerate(KINDS):
                told[s, k] = (kind, start, end) in spans
            if j == i + 1 and not any(a <= start < b for a, b in inside):
                told[s, -1] = 1
        fields.append(field)
        gold.append(told)
    weights = np.zeros((fields[0].x.shape[1], len(LABELS)))
    for turn in range(rounds):
        slope = sum(f.x.T @ (told - f.expected(weights)) for f, told in zip(fields, gold))
        weights += 8.0 / (1 + turn / 20) * (slope / count - 0.001 * weights)
    return weights


def atoms_of(text: str) -> list[tuple[int, int]]:
    """Numbers with their opening marks, and whole words around an @."""
    out = []
    for word in re.finditer(r"\S+", text):
        if "@" in word[0]:
            out.append(word.span())
        else:
            out += [(word.start() + m.start(), word.start() + m.end()) for m in _ATOM.finditer(word[0])]
    return out


def find(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and what the random field adds where they found nothing."""
    text = text or ""
    base = patterns(text)
    taken = [(a, b) for _, a, b in base]
    added: list[Span] = []
    places = [m.span() for m in _STRETCH.finditer(text) if _worth(text, m)]
    if "@" in text:
        places += _at_words(text)
    for start, end in places:
        stretch = text[start:end]
        atoms = atoms_of(stretch)
        for kind, a, b in Field(stretch, atoms).best(weights) if atoms else ():
            if not any(a + start < y and x < b + start for x, y in _near(taken, start, end)):
                added.append((kind, a + start, b + start))
    return base, ordered(added)


def _worth(text: str, found: re.Match) -> bool:
    """False for numbers too short for any kind, or part of a longer word."""
    start, end = found.span()
    digits = sum(map(str.isdigit, found[0]))
    free = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    return free and (digits >= 9 or found[0].count(".") >= 3)


def _at_words(text: str) -> list[tuple[int, int]]:
    """The words around each @."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = max(last, *(text.rfind(gap, last, at) + 1 for gap in " \t\n\r,;:<>()[]\""))
        last = _AT_WORD.match(text, start).end()
        out.append((start, last))
        at = text.find("@", last)
    return out


def _near(spans: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    return [s for s in spans[max(0, bisect_left(spans, (start, 0)) - len(KINDS)) :][: end - start + len(KINDS)] if s[0] < end]


def detect(docs: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """Add the struct ``into``: arrays ``base`` and ``added`` of (kind, start, end), in code points.

    ``base`` holds what the fixed patterns find, ``added`` what the random field
    finds besides. Null and empty texts have neither.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train())

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([find(t, shared.value) for t in batch], columns=["base", "added"])

    scan.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    span = "array<struct<kind:string,start:int,end:int>>"
    return docs.drop(into).withColumn(into, F.pandas_udf(scan, f"base {span}, added {span}")(F.col(text)))


def mask(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """The same rows with every span replaced by its kind, as in ``<email>``; null texts stay null.

    ``length`` names a column that holds the size of the text and follows it; leave it out if there is none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train())

    def hide(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda t: None if t is None else masked(t, shared.value))

    hide.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    hidden = docs.withColumn(text, F.pandas_udf(hide, "string")(F.col(text)))
    return hidden.withColumn(length, F.length(text).cast("bigint")) if length in docs.columns else hidden


def masked(text: str, weights: np.ndarray) -> str:
    """``text`` with its spans replaced; of overlapping spans the first names the joint stretch."""
    parts, last = [], 0
    for kind, start, end in ordered([s for spans in find(text, weights) for s in spans]):
        if start >= last:
            parts += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join([*parts, text[last:]])
