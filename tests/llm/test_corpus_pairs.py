"""Operators that compare texts with each other or with a corpus, against brute force."""

from __future__ import annotations

import itertools
import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from fleetcert.llm import context_tree, near_duplicates, shared_passages, text_likelihood
from fleetcert.sinks.storage import shared_dir


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(text, every):
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_near_duplicates(spark, prose, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base = prose(200, 1)
    texts = [base, base, *(edited(base, n) for n in range(60, 100)), base.upper(), None, None, "", "two words", "two words", prose(200, 2)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, class_id int")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.classes(docs).collect()}
    sets = [shingle_set(t) for t in texts]
    links = {i: set() for i in range(len(texts))}
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i].add(j)
            links[j].add(i)
    for i in links:
        group, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        assert found[i] == (min(group), len(links[i]))
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in found.values()})
    assert near_duplicates.classes(docs.limit(0)).count() == 0


def test_repeated_passages(spark, prose):
    passage, other = prose(70, 1), prose(45, 2)
    texts = {
        1: f"{prose(300, 3)} {passage} {prose(20, 4)} {other}",
        2: f"{prose(90, 5)} {edited(passage, 25)} {prose(200, 6)}",
        3: f"{other} {prose(400, 7)}",
        4: passage.upper(),
        5: None,
        6: "word " * 3000,
    }
    docs = spark.createDataFrame([*texts.items(), (2, texts[2])], "doc_id bigint, text string")
    found = {(r.doc_id, r.of_doc_id): r for r in shared_passages.find(docs).collect()}
    assert set(found) == {(2, 1), (4, 1)}
    assert abs(found[2, 1].start - 90) <= 2 and abs(found[2, 1].end - 160) <= 2
    assert (found[4, 1].start, found[4, 1].end, found[4, 1].of_start, found[4, 1].same) == (0, 70, 300, 70)
    assert shared_passages.find(docs.limit(0)).count() == 0


def test_repeated_passage_of_lines_known_one_by_one(spark, prose):
    texts = []
    for i in range(0, 200, 10):
        one, two = prose(40, 1000 + i), prose(40, 1001 + i)
        around = [prose(60, 1002 + i + k) for k in range(4)]
        texts += [f"{around[0]} {one}", f"{around[1]} {two}", f"{around[2]} {one} {two}", f"{one} {two} {around[3]}"]
    found = shared_passages.find(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.of_doc_id) for r in found if r.same >= 80} == {(i + 3, i + 2) for i in range(0, 80, 4)}


def test_every_copy_of_a_passage_is_found(spark, prose):
    passage = prose(70, 1)
    part = " ".join(passage.split()[:30])
    texts = [f"{prose(50, 2)} {passage}", f"{part} {prose(40, 3)} {passage} {prose(40, 4)} {passage}"]
    found = shared_passages.find(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert sorted((r.start, r.end, r.of_start) for r in found) == [(70, 140, 50), (180, 250, 50)]


def test_seeds_travel_once(spark, prose):
    """Seeds outweigh the texts they come from, so they are neither stored nor joined to themselves."""
    seeds = Path(shared_dir(spark).removeprefix("file:")) / "fleetcert" / "seeds"
    before = set(seeds.glob("*"))
    passage = prose(70, 1)
    docs = spark.createDataFrame([(1, passage), (2, f"{passage} {prose(20, 2)}")], "doc_id bigint, text string")
    assert [(r.doc_id, r.of_doc_id, r.start, r.end) for r in shared_passages.find(docs).collect()] == [(2, 1, 0, 70)]
    assert set(seeds.glob("*")) == before


def test_matching_leaves_no_shuffle_files(spark, prose):
    """Seeds are several times the size of the texts, so their files go before the words are compared."""
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [Path(folder.getPath()) for folder in disk.localDirs()]
    kept = lambda: {file for folder in folders for file in folder.glob("*/shuffle_*.data")}
    before = kept()
    docs = spark.createDataFrame([(i, f"{prose(70, 1)} {prose(20, 2 + i)}") for i in range(5)], "doc_id bigint, text string")
    found = shared_passages.find(docs)
    assert kept() <= before
    assert {(r.doc_id, r.of_doc_id, r.start, r.end) for r in found.collect()} == {(i, 0, 0, 70) for i in range(1, 5)}


def test_reach_of_many_places_agrees_with_each_alignment():
    rng = np.random.default_rng(3)
    words = rng.integers(-3, 3, 4000).astype(np.int32)
    words[2000:] = np.where(rng.random(2000) < 0.7, words[:2000], words[2000:])
    x = rng.integers(0, 2000, 500)
    y = np.where(rng.random(500) < 0.5, x + 2000, rng.integers(2000, 4000, 500))
    run, more = shared_passages.reach(words, x, y, 2000 - x, 4000 - y, 1, 40)
    back, more_back = shared_passages.reach(words, x, y, x + 1, y - 1999, -1, 40)
    for i, (p, q) in enumerate(zip(x, y)):
        for length, on, a, b in ((run[i], more[i], words[p:2000], words[q:]), (back[i], more_back[i], words[p::-1], words[q:1999:-1])):
            found = shared_passages.stretch(a, b)
            first = found[0][2] if found and found[0][0] == found[0][1] == 0 else 0
            assert length == min(first, 40)
            assert length == 40 or on == (sum(n for *_, n in found) > first)


def test_passage_before_a_form_is_cut_out():
    rng = np.random.default_rng(1)
    one, two = (rng.integers(0, 1 << 30, 300) for _ in range(2))
    two[100:150] = one[100:150]
    for i in range(156, 213, 9):
        two[i : i + 3] = one[i : i + 3]
    assert sorted(shared_passages.passages(one, two, [(120, 120)])) == [(100, 150, 100, 150, 50)]
    two[219:279] = one[219:279]
    assert sorted(shared_passages.passages(one, two, [(120, 120)])) == [(100, 150, 100, 150, 50), (219, 279, 219, 279, 60)]


@pytest.mark.parametrize("changed", [6, 9, 12])
def test_passages_with_changed_words(spark, prose, changed):
    """Of 60 words, 10, 15 and 20 percent are changed."""
    rng, texts = random.Random(changed), []
    for i in range(0, 500, 5):
        passage = prose(60, 2000 + i).split()
        texts.append(f"{prose(50, 2001 + i)} {' '.join(passage)} {prose(50, 2002 + i)}")
        for k in rng.sample(range(60), changed):
            passage[k] = f"changed{k}"
        texts.append(f"{prose(50, 2003 + i)} {' '.join(passage)} {prose(50, 2004 + i)}")
    found = shared_passages.find(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert len({r.doc_id for r in found if r.of_doc_id == r.doc_id - 1}) >= 98


def test_overlapping_passages_are_covered_once():
    assert shared_passages.covering([0, 0, 1, 50, 60, 61, 200], [60, 50, 61, 110, 120, 121, 260]) == [0, 4, 5, 6]


def test_chain_prefers_order_in_both_texts():
    x = np.array([0, 5, 20, 25, 14])
    y = np.array([100, 105, 121, 126, 5])
    best = max(shared_passages.chains(x, y), key=len)
    assert [(a, b) for a, b, _ in best] == [(0, 100), (20, 121)]


def test_tree_gives_probabilities():
    codes, _ = text_likelihood.byte_windows(pa.array(["abracadabra", "", None, "abrakadabra é"]))
    distinct, counts = context_tree.summed(codes, np.ones(len(codes)))
    branch = context_tree.branches(distinct, context_tree.DEPTH)
    counted, longer, trees = np.zeros((256, 256)), np.zeros((256, 256)), {}
    for key in np.unique(branch):
        own = branch == key
        trees[key] = tree = context_tree.Branch(distinct[own], counts[own])
        np.add.at(longer[key >> 8], tree.levels[-1].nodes & 255, tree.levels[-1].total)
        np.add.at(counted[key >> 8], distinct[own] & 255, counts[own])
    top = context_tree.Top(counted, longer)
    for tree in trees.values():
        every = tree.codes[0] & ~np.int64(255) | np.arange(256)
        assert math.isclose((10 ** tree.predict(every, top)).sum(), 1, rel_tol=1e-9)


def test_tree_totals_need_only_the_shortest_contexts():
    codes, _ = text_likelihood.byte_windows(pa.array(["abracadabra", "abrakadabra é", "cadabra é è"]))
    distinct, counts = context_tree.summed(codes, np.ones(len(codes)))
    whole, totals = (context_tree.Branch(distinct, counts, predicts=x) for x in (True, False))
    assert len(totals.levels) == 1
    assert totals.levels[-1].nodes.tolist() == whole.levels[-1].nodes.tolist()
    np.testing.assert_allclose(totals.levels[-1].total, whole.levels[-1].total)


def test_codes_are_counted_where_taught():
    codes, counts = text_likelihood.counted(np.array([5, -2, 5, 9]), np.array([7, 5, 7]))
    assert codes.tolist() == [-2, 5, 7, 9] and counts.tolist() == [1, 2, 0, 1]
    assert not len(text_likelihood.counted(np.empty(0, np.int64), np.empty(0, np.int64))[0])


def test_text_scores(spark, prose, monkeypatch):
    monkeypatch.setattr(text_likelihood, "BLOCK_BYTES", 40_000)
    texts = [prose(200, i) for i in range(120)] + [None, "", "zzz qqq 12345", prose(200, 0)]
    docs = spark.createDataFrame([(i, t, i % 5 != 0) for i, t in enumerate(texts)], "doc_id int, text string, learn boolean")
    rows = {r.doc_id: r for r in text_likelihood.score(docs, "learn").collect()}
    taught = [[*(texts[i] or "").lower().split(), None] for i in range(len(texts)) if i % 5]
    known = {}
    for word in itertools.chain(*taught):
        known[word] = known.get(word, 0) + 1
    total = sum(known.values())
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), None]
        base = sum(math.log10((known.get(w, 0) + 1) / (total + len(known) + 1)) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in known for w in words), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-6)
    held_out = [r for r in rows.values() if not r.learn and r.n_tokens > 100]
    size = sum(len(texts[r.doc_id]) + 1 for r in held_out)
    # Fifteen syllables of two letters, and blanks: well under the eight bits of a random byte.
    assert sum(r.score for r in held_out) > -2.5 * math.log10(2) * size
    assert text_likelihood.score(docs.limit(0), "learn").count() == 0


def plain_scores(taught, texts, depth=context_tree.DEPTH):
    """The same weighting, node by node in dictionaries."""

    def steps(text):
        data = [0] * depth + list(text.encode()) + [0]
        for i in range(depth, len(data)):
            before = data[i - depth : i][::-1]
            context = (*before[: context_tree.SPLIT], *(int(context_tree.KINDS[b]) for b in before[context_tree.SPLIT :]))
            for k in range(8):
                yield context, (1 << k) | (data[i] >> (8 - k)), (data[i] >> (7 - k)) & 1

    def added(a, b):
        return max(a, b) + math.log1p(math.exp(-abs(a - b)))

    counts = {}
    for context, decision, bit in itertools.chain.from_iterable(map(steps, taught)):
        for d in range(depth + 1):
            counts.setdefault((context[:d], decision), [0, 0])[bit] += 1
    longer, trust = {}, {}
    for context, decision in sorted(counts, key=lambda node: -len(node[0])):
        zeros, ones = counts[context, decision]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)
        total = own if len(context) == depth else added(own, longer[context, decision]) - math.log(2)
        trust[context, decision] = 1 if len(context) == depth else math.exp(own - math.log(2) - total)
        if context:
            parent = context[:-1], decision
            longer[parent] = longer.get(parent, 0) + total

    def predicted(context, decision, bit):
        mix = 0.5
        for d in range(depth + 1):
            node = context[: depth - d], decision
            if node in counts:
                own = (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
                deeper = (context[: depth - d + 1], decision) in counts and d > 0
                mix = trust[node] * own + (1 - trust[node]) * mix if deeper else own
        return mix

    return [sum(math.log10(predicted(*step)) for step in steps(text)) for text in texts]


def test_text_scores_equal_a_plain_tree(spark, prose, monkeypatch):
    monkeypatch.setattr(text_likelihood, "BLOCK_BYTES", 1_000)
    texts = [prose(40, i) for i in range(20)] + ["", "Zażółć 77 \U0001f600", "aaaaaaaaaaaaaaaa", prose(40, 1), "\x00\x01 ~"]
    docs = spark.createDataFrame([(i, t, i % 3 > 0) for i, t in enumerate(texts)], "doc_id int, text string, learn boolean")
    found = {r.doc_id: r.score for r in text_likelihood.score(docs, "learn").collect()}
    for i, expected in enumerate(plain_scores([t for i, t in enumerate(texts) if i % 3], texts)):
        assert math.isclose(found[i], expected, rel_tol=1e-5), texts[i]


def test_context_reaches_beyond_a_word(spark):
    rng = random.Random(1)
    texts = [" ".join(f"{c}middle{c}" for c in rng.choices("abcdefgh", k=200)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, i > 0) for i, t in enumerate(texts)], "doc_id int, text string, learn boolean")
    (row,) = text_likelihood.score(docs, "learn").where("not learn").collect()
    # The first letter of a word takes three bits, the last one is the same.
    assert row.score > -4 * math.log10(2) * 200
