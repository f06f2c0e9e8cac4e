"""The countable results of the corpus jobs on a small folder of tables, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import pytest

from fleetcert.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCH_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def stored(spark, prose, tmp_path_factory):
    """Documents with nulls, empty and repeated texts, and a benchmark they partly repeat."""
    items = [(f"i{n}", prose(30, 900 + n)) for n in range(4)] + [("short", "Zebra crossing"), ("none", None), ("blank", " .,")]
    # Addresses and numbers are made up for the test.
    texts = [
        None,
        "",
        "½ 7",
        "write to ann@example.org or +49 30 1234567, host 10.0.0.1",
        f"{prose(20, 1)} {items[0][1].upper()} {prose(20, 2)}",
        f"{items[1][1]}\n{items[2][1]}",
        "a zebra crossing",
        *(prose(60, n) for n in range(10, 30)),
        prose(60, 10),
    ]
    rows = [(n, t, None if n % 7 == 3 else "en", None if n % 5 == 1 else "ab"[n % 2]) for n, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {r[0]: r for r in rows}, items


def test_benchmark_overlap(spark, stored):
    folder, docs, items = stored

    def words(text):
        return BENCH_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    found = {r.doc_id: r for r in jobs.benchmark_overlap(spark, folder).collect()}
    assert found.keys() == docs.keys()
    for key, (_, text, *_) in docs.items():
        own, hit, seen = words(text), set(), set()
        for item, said in items:
            asked = words(said)
            size = min(13, len(asked))
            windows = {tuple(asked[i : i + size]) for i in range(len(asked) - size + 1)} if size else set()
            for i in range(len(own) - size + 1 if size else 0):
                if tuple(own[i : i + size]) in windows:
                    seen.add(item)
                    hit.update(range(i, i + size))
        row = found[key]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(own), len(hit), len(seen), sha(",".join(sorted(seen))))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_document_languages(spark, stored):
    folder, docs, _ = stored
    found = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    assert found.keys() == docs.keys()
    for key, (_, text, *_) in docs.items():
        letters = any(c.isalpha() for c in text or "")
        assert found[key].held_out == (zlib.crc32(str(key).encode()) % 4 == 2)
        assert found[key].lang_pred == ("en" if letters else "und") and 0 <= found[key].score <= 1


def test_source_shares(spark, stored):
    folder, docs, _ = stored
    found = {r.doc_id: r for r in jobs.source_shares(spark, folder).collect()}
    assert found.keys() == docs.keys()
    sizes = {key: len(WORD.findall(row[1] or "")) for key, row in docs.items()}
    targets = {}
    for key, row in found.items():
        source = docs[key][3]
        assert row.size == sizes[key] and row.taken <= 3 * row.size
        assert row.source_size == sum(n for k, n in sizes.items() if docs[k][3] == source)
        assert row.target <= 3 * row.source_size + 1e-6
        targets[source] = row.target
    assert math.isclose(sum(targets.values()), sum(sizes.values()))


def test_personal_data_spans(spark, stored):
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, stored[0]).collect()}
    assert found.keys() == stored[1].keys()
    base = "email:9:24,phone:28:42,ip:49:57"
    assert (found[3].n_email, found[3].n_ip, found[3].n_card, found[3].n_phone) == (1, 1, 0, 1)
    assert found[3].base_sha256 == sha(base) and set(base.split(",")) <= set(found[3].spans.split(","))
    assert (found[0].spans, found[0].base_sha256) == ("", sha(""))
