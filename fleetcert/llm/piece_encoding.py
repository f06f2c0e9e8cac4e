"""Texts as pieces of a merge-type SentencePiece vocabulary, and back.

A text starts as its single characters. An agenda holds every pair of
neighbours that together are a piece, best score first and leftmost among
equals; the best pair is merged and offers its new neighbours, until no pair is
left. Characters outside the vocabulary become byte pieces.

No piece joins a blank to what stands before it, or a rare character to
anything, so a text is cut there first and every distinct stretch is merged
once. For each Arrow batch the sentencepiece library encodes the stretches that
are new and decodes all texts, and each row says whether both agree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from math import inf
from pathlib import Path

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcert.llm.columns import slices

BLANK = "▁"
MODEL = "piece_bpe_32k.model"
# A worker remembers up to twice so many distinct stretches, and none that are longer.
REMEMBERED = 600_000
REMEMBERED_CHARS = 64
# Stands in no piece, so what follows it is encoded as if alone.
APART = "\ue000"


class Pieces:
    """The pieces of one vocabulary, and the merging of texts into them."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        plain = [i for i in range(len(names)) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {names[i]: i for i in plain}
        # A piece's rank orders the agenda; lower is a better score.
        self.rank = {names[i]: -library.get_score(i) for i in plain}
        self.bytes = [library.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if any(map(library.is_unused, plain)) or not all(map(library.is_byte, self.bytes)):
            raise ValueError("the vocabulary must have a piece for every byte, and no unused ones")
        self.end = library.eos_id()
        self.surface = [b""] * len(names)
        for name, i in self.ids.items():
            self.surface[i] = name.replace(BLANK, " ").encode()
        for value, i in enumerate(self.bytes):
            self.surface[i] = bytes([value])
        self.stretch = self._stretches()
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.unchecked: dict[str, tuple[int, ...]] = {}
        self.wrong: set[str] = set()

    def _stretches(self) -> re.Pattern:
        """What texts may be cut into: no piece reaches from one match into the next."""
        joined = [name for name in self.ids if len(name) > 1]
        if any(BLANK in name.lstrip(BLANK) for name in joined):
            return re.compile(r".+", re.DOTALL)
        inner = "".join(sorted(set("".join(joined)) - {BLANK}))
        return re.compile(f"{BLANK}*[{re.escape(inner)}]+|{BLANK}+|.", re.DOTALL) if inner else re.compile(f"{BLANK}+|.", re.DOTALL)

    def merge(self, stretch: str) -> tuple[int, ...]:
        """The pieces of one stretch, by the agenda of neighbouring pairs."""
        symbols, rank = list(stretch), self.rank.get
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = map(str.__add__, symbols, symbols[1:])
        agenda = [(order, left, left + 1, pair) for left, pair in enumerate(pairs) if (order := rank(pair)) is not None]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            # A pair is out of date once either side was merged otherwise.
            if not symbols[left] or after[left] != right or len(symbols[left]) + len(symbols[right]) != len(pair):
                continue
            symbols[left], symbols[right] = pair, ""
            first, last = before[left], after[right]
            after[left] = last
            if first >= 0 and (order := rank(symbols[first] + pair)) is not None:
                heappush(agenda, (order, first, left, symbols[first] + pair))
            if last < n:
                before[last] = left
                if (order := rank(pair + symbols[last])) is not None:
                    heappush(agenda, (order, left, last, pair + symbols[last]))
        return self._ids(filter(None, symbols))

    def merge_short(self, stretch: str) -> tuple[int, ...]:
        """``merge`` for a few characters, where a plain list serves as the agenda: its least entry is the best pair."""
        symbols, rank = list(stretch), self.rank.get
        agenda = [rank(a + b, inf) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < inf:
            left = agenda.index(best)
            symbols[left] += symbols.pop(left + 1)
            del agenda[left]
            if left:
                agenda[left - 1] = rank(symbols[left - 1] + symbols[left], inf)
            if left < len(agenda):
                agenda[left] = rank(symbols[left] + symbols[left + 1], inf)
        return self._ids(symbols)

    def _ids(self, symbols: Iterable[str]) -> tuple[int, ...]:
        """The ids of merged symbols; a character that is no piece is spelled in bytes."""
        out: list[int] = []
        for symbol in symbols:
            known = self.ids.get(symbol)
            out += [self.bytes[b] for b in symbol.encode()] if known is None else [known]
        return tuple(out)

    def recall(self, stretch: str) -> tuple[int, ...]:
        """``merge``, remembered for the stretches met lately."""
        ids = self.older.get(stretch)
        if ids is None:
            merge = self.merge_short if len(stretch) <= REMEMBERED_CHARS else self.merge
            ids = self.unchecked[stretch] = merge(stretch)
        if len(stretch) <= REMEMBERED_CHARS:
            if len(self.known) >= REMEMBERED:
                self.known, self.older = {}, self.known
            self.known[stretch] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """All piece ids of a text, with the end id last."""
        out: list[int] = []
        for stretch in self.stretch.findall(self.library.normalize(text)):
            out += self.known.get(stretch) or self.recall(stretch)
        out.append(self.end)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the blank that encoding puts before it."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")

    def agree(self, texts: list[str], ids: list[list[int]], decoded: list[str]) -> list[bool]:
        """For each text whether the library has the same pieces for its stretches and decodes them to the same text."""
        new = [APART + stretch.replace(BLANK, " ") for stretch in self.unchecked]
        start = len(self.library.encode(APART))
        for (stretch, own), expected in zip(self.unchecked.items(), self.library.encode(new, num_threads=1) if new else []):
            if expected[start:] != list(own):
                self.wrong.add(stretch)
        self.unchecked = {}
        same = [a == b for a, b in zip(decoded, self.library.decode(ids, num_threads=1))]
        if self.wrong:
            same = [a and self.wrong.isdisjoint(self.stretch.findall(self.library.normalize(t))) for a, t in zip(same, texts)]
        return same


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> Pieces:
    """The vocabulary of a model file's content, built once per worker process."""
    return Pieces(model)


def encode(docs: DataFrame, model: str | None = None, text: str = "text", into: str = "pieces") -> DataFrame:
    """Add the struct ``into``: ``ids`` with the end id last, ``decoded`` text, and ``agrees``.

    ``model`` is the path of a SentencePiece file, by default the 32k one in the
    folder that TOKENIZER_DIR names; its content (half a megabyte) travels with
    the tasks. ``agrees`` is true where the library gives the same ids and
    decodes them to the same text. Null and empty texts have the end id alone.
    """
    content = Path(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).read_bytes()
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = pieces_of(shared.value)
        for batch in batches:
            for texts in slices(batch):
                ids = [own.encode(t) for t in texts]
                decoded = [own.decode(i) for i in ids]
                yield pd.DataFrame({"ids": ids, "decoded": decoded, "agrees": own.agree(texts, ids, decoded)})

    scan.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    shape = "ids array<int>, decoded string, agrees boolean"
    return docs.drop(into).withColumn(into, F.pandas_udf(scan, shape)(F.col(text)))
