"""Piece encoding, aligned tokens and repaired conversations against plain versions on small odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetcert.llm import chat_repair, jobs, piece_encoding, token_alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
LETTERS = "aebt  ▁\n\t.,1️é中🦙\x00�thein"


def odd_texts(prose):
    rng = random.Random(3)
    mixed = ["".join(rng.choices(LETTERS, k=rng.randint(1, 40))) for _ in range(150)]
    return [None, "", " ", "</s> <0x0A><|endoftext|>", "  two\n\n", "ab" * 20000, prose(4000, 1), prose(30, 2), prose(30, 2), *mixed]


def test_pieces_equal_the_library(spark, prose):
    texts = odd_texts(prose)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n int, text string, pieces string")
    library = sentencepiece.SentencePieceProcessor(model_file=str(FOLDER / piece_encoding.MODEL))
    rows = piece_encoding.encode(docs).collect()
    assert [r.n for r in rows] == list(range(len(texts)))
    for row in rows:
        assert row.pieces.ids == library.encode(row.text or "", add_eos=True)
        assert row.pieces.decoded == library.decode(row.pieces.ids)
        assert row.pieces.agrees
    assert piece_encoding.encode(docs.limit(0)).count() == 0


def test_a_full_memory_of_stretches_changes_nothing(monkeypatch, prose):
    monkeypatch.setattr(piece_encoding, "REMEMBERED", 5)
    own = piece_encoding.Pieces((FOLDER / piece_encoding.MODEL).read_bytes())
    texts = [t or "" for t in odd_texts(prose)]
    assert all(own.encode(t) == own.library.encode(t, add_eos=True) for t in texts)
    short = [s for t in texts for s in own.stretch.findall(own.library.normalize(t)) if len(s) < 50]
    assert all(own.merge(s) == own.merge_short(s) for s in short)


def plain_alignment(texts):
    """Tokens, groups and links by walking over every byte of every document, copies included."""
    byte_level = Tokenizer.from_file(str(FOLDER / token_alignment.BYTE_LEVEL))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=str(FOLDER / token_alignment.PIECES))
    letters = token_alignment._byte_letters()

    def cut(ids, size):
        ends, at = {}, 0
        for i in ids:
            at += size(i)
            ends[at] = i
        return ends

    found, times = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            found.append(None)
            continue
        a = cut(byte_level.encode(f" {text}", add_special_tokens=False).ids, lambda i: len([letters[c] for c in byte_level.id_to_token(i)]))
        b = cut(pieces.encode(text), lambda i: 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()))
        groups, own = [], ([], [])
        for end in sorted(a.keys() | b.keys()):
            for side, ids in zip((a, b), own):
                ids += [str(side[end])] if end in side else []
            if end in a and end in b:
                groups.append("|".join(map(",".join, own)))
                own = ([], [])
        links = [(a[end], b[end]) for end in sorted(a.keys() & b.keys())]
        times.update(links)
        found.append((len(a), len(b), groups, links))
    most = {b: max(n for (_, other), n in times.items() if other == b) for _, b in times}
    for item in found:
        if item is None:
            yield (0, 0, 0, 0, 0, 0, "")
        else:
            n_a, n_b, groups, links = item
            best = sum(times[pair] == most[pair[1]] for pair in links)
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            yield (n_a, n_b, len(groups), len(links), best, sum(times[pair] for pair in links), digest)


def test_aligned_tokens(spark, prose):
    texts = odd_texts(prose)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "n int, text string, digest string, copies string")
    rows = {r.n: r for r in token_alignment.align(docs).collect()}
    assert len(rows) == len(texts)
    for n, expected in enumerate(plain_alignment(texts)):
        assert tuple(rows[n].alignment) == expected, texts[n]
        assert (rows[n].digest, rows[n].copies) == ("x", "y")
    assert token_alignment.align(docs.limit(0)).count() == 0


def test_common_and_rare_texts_keep_all_rows(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "COMMON_SHARE", 2)
    docs = spark.createDataFrame([(i, "copy" if i % 3 else f"text {i}") for i in range(30)], "n int, text string")
    rows = token_alignment.align(docs).collect()
    assert sorted(r.n for r in rows) == list(range(30))
    assert {r.alignment.count_sum for r in rows if r.text == "copy"} == {20}


def plain_repair(initials, faults):
    """Cost and least audit by going through the rows once, keeping the least for each role said last."""
    inserted = {"s": "u", "u": "a", "a": "u", "": "u"}

    def with_inserts(states):
        for _ in range(3):
            for said, (cost, audit) in list(states.items()):
                role, way = inserted[said], (cost + 3, audit + "I")
                states[role] = min(states.get(role, way), way)
        return states

    states = with_inserts({"": (0, "")})
    for initial, fault in zip(initials, faults):
        after: dict[str, tuple[int, str]] = {}
        for said, (cost, audit) in states.items():
            ways = [(said, 4, "D")]
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                ways += [(inserted[said], 3 + more, "R")]
                if initial == inserted[said] or (initial, said) == ("s", ""):
                    ways += [(initial, more, "K")]
            for role, price, edit in ways:
                way = (cost + price, audit + edit)
                after[role] = min(after.get(role, way), way)
        states = with_inserts(after)
    return min(way for said, way in states.items() if said in ("", "a"))


def test_repairs_are_the_cheapest_and_least():
    rng = random.Random(5)
    for _ in range(3000):
        n = rng.randint(0, 9)
        initials = rng.choices(["s", "u", "a", "u", "a", "x", ""], k=n)
        faults = rng.choices([None, None, None, *chat_repair.FAULTS], k=n)
        assert chat_repair.cheapest(chat_repair.Lattice(initials, faults)) == plain_repair(initials, faults)


# Made-up chat turns: (conversation, turn, role, text).
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes?"),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 4, "assistant", " \n"),
    (3, None, "user", "First!"), (3, 2, "tool", "Done.\n"), (3, 9, None, None),
    (None, 1, "assistant", "Alone."),
]


def test_repaired_chats(spark):
    turns = spark.createDataFrame(CHATS, "conv_id int, turn int, role string, text string")
    rows = {r.conv_id: r for r in chat_repair.repair(turns).collect()}
    said = {key: [tuple(t) for t in row.turns] for key, row in rows.items()}
    assert said[1] == [c[2:] for c in CHATS[:3]]
    assert rows[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    # The repeat and the blank answer go; the second question becomes the answer, which costs less than to insert one.
    assert rows[2][1:8] == (2, 1, 1, 1, 2, 14, "KDRD")
    assert said[2] == [("user", "One."), ("assistant", "Two")]
    assert rows[3][1:8] == (6, 1, 0, 0, 2, 7, "KRD")
    assert said[3] == [("user", "First!"), ("assistant", "Done.\n")]
    assert rows[None].audit == "IK" and said[None] == [("user", ""), ("assistant", "Alone.")]
    assert chat_repair.repair(turns.limit(0)).count() == 0


def test_digests_of_chats_without_rows(spark):
    turns = spark.createDataFrame(CHATS, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in jobs.repaired_chats(turns.where("conv_id = 1"), turns.where("conv_id < 3")).collect()}
    assert tuple(got[2]) == (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got[1].repaired_sha256 == hashlib.sha256("system:Be kind.\nuser:Hi.\nassistant:Yes?".encode()).hexdigest()


CLASHING = "conv_id int, turn int, role string, text string, gaps string, audit string, rows string, plan string, chat string"


@pytest.mark.parametrize("key", ["conv_id", "gaps", "audit"])
def test_clashing_names(spark, key):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", *"abcde"), (None,) * 9], CLASHING)
    assert chat_repair.repair(turns, chat=key).count() == 2
    tokens = token_alignment.align(piece_encoding.encode(turns, into="plan"), into="rows")
    assert tokens.where(F.col("plan.agrees") & (F.col("rows.n_a") > 0)).count() == 1
