"""Context-tree weighting over bytes: the probability of a text given a corpus.

Every byte is eight binary decisions. For each context of up to ``DEPTH``
preceding bytes and each decision the tree holds how often 0 and 1 followed in
training, and the Krichevsky-Trofimov estimate of that record. The weighted
probability of a node is half its own estimate and half the product of its
longer contexts; the same weights mix the predictions of all depths for a new
byte. A context never seen in training predicts as its longest seen part.

The ``SPLIT`` nearest bytes of a context count as they are, those before them by
one of 32 kinds (``KINDS``), so that contexts longer than a word fit one number.

``Branch`` holds the tree below some pairs of preceding bytes, ``Top`` the nodes
of the two shorter contexts, which every branch contributes to.
"""

from __future__ import annotations

import numpy as np

DEPTH = 10
# Length of the contexts that divide the tree into branches.
SPLIT = 2
KIND_BITS = 5

# Letters without case, white space, digits, other signs; of bytes outside ASCII the last bits.
KINDS = np.full(256, 28)
KINDS[[0x00, 0x20, *range(0x09, 0x0E)]] = 0
KINDS[ord("0") : ord("9") + 1] = 27
KINDS[ord("A") : ord("Z") + 1] = KINDS[ord("a") : ord("z") + 1] = np.arange(1, 27)
KINDS[0x80:] = np.arange(0x80, 0x100) & 31

_HALF = np.log(0.5)
_FAR = np.uint64(0xFFFFFFFFFFFFFFFF)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, to about ten digits."""
    far = x + 7
    series = 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5)
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4)) + np.log((x + 5) * (x + 6))
    return (far - 0.5) * np.log(far) - far + 0.5 * np.log(2 * np.pi) + series - shift


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


# Most records are short: their estimates are looked up.
_SHORT = 64
_ESTIMATES = _estimate(*np.indices((_SHORT, _SHORT)))


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a record of zeros and ones."""
    long = np.maximum(zeros, ones) >= _SHORT
    out = _ESTIMATES.ravel()[(np.minimum(zeros, _SHORT - 1) * _SHORT + np.minimum(ones, _SHORT - 1)).astype(np.int64)]
    out[long] = _estimate(zeros[long], ones[long])
    return out


def weighted(own: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Log of half the own estimate plus half the product of the longer contexts."""
    return np.logaddexp(_HALF + own, _HALF + longer)


def decisions(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes (context and decision number) and bits of the eight decisions of each code.

    The last byte of a code is the one to predict; the bytes before are its context, nearest first.
    """
    byte, context = codes & 255, codes & ~np.int64(255)
    steps = np.arange(8)[:, None]
    return context | (1 << steps) | (byte >> (8 - steps)), (byte >> (7 - steps)) & 1


def branches(codes: np.ndarray, depth: int) -> np.ndarray:
    """The ``SPLIT`` nearest bytes of each code's context, as one number."""
    return codes >> (8 + KIND_BITS * (depth - SPLIT)) & (1 << 8 * SPLIT) - 1


def shortened(codes: np.ndarray, steps: int) -> np.ndarray:
    """Codes without the ``steps`` farthest bytes of their context."""
    return codes >> (8 + KIND_BITS * steps) << 8 | codes & 255


def distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the place of each code among them; quick where the codes come in ordered runs."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    new = np.append(True, codes[1:] != codes[:-1])[: len(codes)]
    place = np.empty(len(codes), np.int64)
    place[order] = np.cumsum(new) - 1
    return codes[new], place


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with their counts added up; quick where the codes come in ordered runs."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    new = np.append(True, codes[1:] != codes[:-1])[: len(codes)]
    return codes[new], np.bincount(np.cumsum(new) - 1, counts[order], np.count_nonzero(new))


class _Level:
    """All contexts of one length; ``place`` says where the codes of the next longer one are in ``codes``.

    ``chance[k, i]`` is the own probability of bit k of code i at its node, and
    ``trust[k, i]`` the weight of it against longer contexts. Most codes are soon
    alone at their node: from there on all decisions have the same record, which
    is worked out once (``alone``, a log). ``shared[k]`` has the nodes of several
    codes: the first code and what the weighted probability differs from the sum
    of ``alone``. Both go once the next shorter contexts are known.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, longer: _Level | None, place: np.ndarray | None, predicts: bool):
        self.codes, self.place = codes, place
        own = self.alone = estimate(counts, np.zeros(len(codes)))
        if longer is not None:
            deeper = np.bincount(place, longer.alone, len(codes))
            self.alone = weighted(own, deeper)
        if predicts:
            self.chance = np.tile(((counts + 0.5) / (counts + 1)).astype(np.float32), (8, 1))
            self.trust = np.ones((8, len(codes)), np.float32)
            if longer is not None:
                self.trust[:] = np.exp(_HALF + own - self.alone)
        apart = (codes[1:] ^ codes[:-1]).view(np.uint64)
        nearest = np.minimum(np.append(apart, _FAR), np.append(_FAR, apart))
        at = np.flatnonzero(nearest < 256)
        self.shared: list[tuple[np.ndarray, np.ndarray]] = []
        for k in range(8):
            at = at[nearest[at] < 256 >> k]
            if not len(at):
                self.shared.append((at, np.empty(0)))
                continue
            some, seen = codes[at], counts[at]
            prefix, bits = some >> (8 - k), some >> (7 - k) & 1
            new = np.append(True, prefix[1:] != prefix[:-1])
            first, of = np.flatnonzero(new), np.cumsum(new) - 1
            every, ones = np.bincount(of, seen), np.bincount(of, seen * bits)
            own = total = estimate(every - ones, ones)
            if longer is not None:
                start, extra = longer.shared[k]
                below = deeper[at] + np.bincount(place[start], extra, len(codes))[at] if len(start) else deeper[at]
                total = weighted(own, np.bincount(of, below))
            if predicts:
                self.chance[k, at] = (np.where(bits == 1, ones[of], (every - ones)[of]) + 0.5) / (every[of] + 1)
                if longer is not None:
                    self.trust[k, at] = np.exp(_HALF + own - total)[of]
            self.shared.append((at[first], total - np.bincount(of, self.alone[at])))
        if longer is not None:
            del longer.alone, longer.shared

    def _firsts(self) -> list[np.ndarray]:
        """The first code of every node, for each of the eight decisions."""
        prefixes = (self.codes >> (8 - k) for k in range(8))
        return [np.flatnonzero(np.append(True, x[1:] != x[:-1])) for x in prefixes]

    @property
    def nodes(self) -> np.ndarray:
        """Context and decision number of every node."""
        return np.concatenate([decisions(self.codes[first])[0][k] for k, first in enumerate(self._firsts())])

    @property
    def total(self) -> np.ndarray:
        """The weighted probability of every node, as a log."""
        out = []
        for first, (start, extra) in zip(self._firsts(), self.shared):
            total = np.add.reduceat(self.alone, first)
            total[np.searchsorted(first, start)] += extra
            out.append(total)
        return np.concatenate(out)


class Branch:
    """The trees below one or more contexts of ``SPLIT`` bytes, from their distinct codes in order.

    Without ``predicts`` only the weighted probabilities of the shortest contexts are worked out.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, depth: int = DEPTH, predicts: bool = True):
        self.codes, self.depth = codes, depth
        self.values: np.ndarray | None = None
        self.levels: list[_Level] = [_Level(codes, counts, None, None, predicts)] if len(codes) else []
        for _ in range(depth - SPLIT if len(codes) else 0):
            codes, place = distinct(shortened(codes, 1))
            counts = np.bincount(place, counts, len(codes))
            level = _Level(codes, counts, self.levels[-1], place, predicts)
            self.levels = [*self.levels, level] if predicts else [level]

    def predict(self, codes: np.ndarray, top: Top) -> np.ndarray:
        """Log10 of the probability of each code's last byte in its context."""
        nodes, bits = decisions(codes)
        mix = np.full(nodes.shape, np.nan)
        for steps, level in enumerate(self.levels):
            own = shortened(codes, steps) if steps else codes
            # The code that agrees longest with another one is next to it in order.
            after = np.searchsorted(level.codes, own)
            before, after = np.maximum(after - 1, 0), np.minimum(after, len(level.codes) - 1)
            alike = [(level.codes[at] ^ own) for at in (before, after)]
            at, apart = np.where(alike[0] < alike[1], before, after), np.minimum(*alike)
            seen = np.flatnonzero(apart >> 8 == 0)
            for k in range(8):
                seen = seen[apart[seen] < 256 >> k]
                node, longer = at[seen], mix[k, seen]
                value = level.chance[k, node].astype(np.float64)
                value = np.where(apart[seen] >> (7 - k) == 0, value, 1 - value)
                mix[k, seen] = np.where(np.isnan(longer), value, level.trust[k, node] * (value - longer) + longer)
        return np.log10(top.mix(nodes, bits, mix, self.depth)).sum(axis=0)

    def _learned(self, top: Top) -> np.ndarray:
        """As ``predict`` for the tree's own codes: from short contexts to long ones, each node once."""
        out = np.ones(len(self.codes))
        shortest = self.levels[-1].codes
        for k, (nodes, bits) in enumerate(zip(*decisions(shortest))):
            value, left = top.begin(shortest >> 8 * SPLIT, nodes & 255, bits)
            for level in reversed(self.levels):
                own = left * level.trust[k]
                value = value + own * level.chance[k]
                if level.place is not None:
                    value, left = value[level.place], (left - own)[level.place]
            out *= value
        return np.log10(out)

    def look_up(self, codes: np.ndarray, top: Top) -> np.ndarray:
        """As ``predict``, keeping the answers for all codes of the training texts."""
        if not len(self.codes):
            return self.predict(codes, top)
        if self.values is None:
            self.values = self._learned(top)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        out = self.values[at]
        new = self.codes[at] != codes
        if new.any():
            out[new] = self.predict(codes[new], top)
        return out


class Top:
    """The nodes of the contexts shorter than ``SPLIT`` bytes.

    ``counts[a, b]`` says how often byte b followed byte a; ``longer[a, m]`` adds
    up the weighted probabilities (as logs) of all branches at decision m. Kept
    are the own probability of each bit at each node, and the trust in it.
    """

    def __init__(self, counts: np.ndarray, longer: np.ndarray):
        record, self.trust_one, total = self._level(counts, longer)
        self.one = (record + 0.5) / (record.sum(axis=-1, keepdims=True) + 1)
        self.one[~record.any(axis=-1)] = np.nan
        record, self.trust_none, _ = self._level(counts.sum(axis=0)[None], total.sum(axis=0)[None])
        self.none = (record + 0.5) / (record.sum(axis=-1, keepdims=True) + 1)

    @staticmethod
    def _level(counts: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        record = np.zeros((len(counts), 256, 2))
        nodes, bits = decisions(np.arange(256))
        for node, bit in zip(nodes, bits):
            np.add.at(record, (slice(None), node, bit), counts)
        own = estimate(record[..., 0], record[..., 1])
        total = weighted(own, longer)
        return record, np.exp(_HALF + own - total), total

    def mix(self, nodes: np.ndarray, bits: np.ndarray, longer: np.ndarray, depth: int) -> np.ndarray:
        """The predictions of longer contexts mixed with those of these nodes; NaN stands for a context never seen."""
        decision = nodes & 255
        at = branches(nodes, depth) >> 8 << 8 | decision
        for chance, trust, place in ((self.one, self.trust_one, at), (self.none, self.trust_none, decision)):
            own = chance.ravel()[place << 1 | bits]
            longer = np.where(np.isnan(longer), own, trust.ravel()[place] * (own - longer) + longer)
        return longer

    def begin(self, last: np.ndarray, decision: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What these nodes add to the predictions after the bytes ``last``, and the weight left to longer contexts."""
        trust, trust_one = self.trust_none[0, decision], self.trust_one[last, decision]
        value = trust * self.none[0, decision, bits] + (1 - trust) * trust_one * self.one[last, decision, bits]
        return value, (1 - trust) * (1 - trust_one)
