"""Words of Arrow text columns as numbers, and groups of rows in sorted streams.

Texts are read as the bytes that Arrow already holds, so hashing words costs a
few array operations instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled together up to this many bytes; a longer text is handled alone.
PIECE_BYTES = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Values of the bytes, with A-Z as a-z; odd powers weigh them by place.
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[ord("A") : ord("Z") + 1] += 32
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Hash codes with their bits spread evenly."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(29))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins (one more for the end); null is empty."""
    column = column.fill_null("")
    _, offsets, data = column.buffers()
    places = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), places


def pieces(batch: pa.RecordBatch, column: int | str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts hold at most ``size`` bytes, or a single text."""
    places = utf8(batch.column(column))[1]
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(places, places[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, ignoring the case of A-Z, and the first word of each text (one more for the end)."""
    data, places = utf8(column)
    at = places[0]
    data, places = data[at : places[-1]], places - at
    letter = ~_SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    edges = places[:-1][places[:-1] < len(data)]
    begins[edges] = letter[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, places)
    if not len(starts):
        return np.empty(0, np.uint64), first
    lengths = np.diff(starts, append=len(data))
    inside = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    codes = np.where(letter[starts[0] :], _VALUE[data[starts[0] :]] * _POWERS[inside & 4095], np.uint64(0))
    return mixed(np.add.reduceat(codes, starts - starts[0])), first


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``size`` words, and the first run of each text; fewer words are one run."""
    n = np.diff(first)
    runs = np.maximum(n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(len(n)), runs)
    start = first[owner] + np.arange(bounds[-1]) - bounds[owner]
    end = first[owner + 1]
    codes = np.zeros(len(start), np.uint64)
    for i in range(size):
        inside = start + i < end
        codes += np.where(inside, words[np.where(inside, start + i, 0)], np.uint64(0)) * _POWERS[i + 1]
    return mixed(codes), bounds


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with the same integer ``keys`` as one batch each, from a sorted stream."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            key = tuple(values[:, a].tolist())
            if held and key != last:
                yield _joined(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield _joined(held)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches of a sorted stream, cut so that rows with the same integer ``keys`` stay together."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        cut = int(cuts[-1]) if len(cuts) else 0
        if cut or (held and tuple(values[:, 0].tolist()) != last):
            whole = [*held, batch.slice(0, cut)] if cut else held
            yield _joined(whole)
            held = []
        held.append(batch.slice(cut))
        last = tuple(values[:, -1].tolist())
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in one array, and where each list begins (one more for the end)."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]], offsets - offsets[0]
