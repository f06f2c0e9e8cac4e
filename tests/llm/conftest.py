"""Words and documents for the corpus tests, built from a seed."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ri so tu ve".split()


@pytest.fixture(scope="session")
def prose():
    """``prose(n, seed)``: n made-up words."""

    def write(n: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))

    return write
