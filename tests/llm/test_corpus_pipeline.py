"""The whole pipeline on a small corpus, and every operator on empty tables and clashing column names."""

from __future__ import annotations

import pytest

import corpus_pipeline
from fleetcert.llm import chat_format, decontaminate, language_id, main_text, near_duplicates, personal_data, quality_rules, source_mix
from fleetcert.sinks.storage import new_folder

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def stored(spark, docs, items):
    folder = new_folder(spark, "test-corpus")
    rows = [(i, text, "en", source, len(text or "")) for i, text, source in docs]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline(spark, prose):
    def text(seed):
        return f"the {prose(60, seed)} and of the {prose(60, seed + 100)}"

    item = prose(30, 999)
    docs = [
        (1, text(1), "a"),
        (2, text(1), "a"),
        (3, f"{text(1)} end", "b"),
        (4, "too short", "a"),
        (5, None, None),
        (6, f"{text(6)} {item}", "a"),
        # The address is made up for the test.
        (7, f"{text(7)} ana@mail.example.com", "b"),
        *((i, text(i), "ab"[i % 2]) for i in range(10, 30)),
    ]
    out = corpus_pipeline.run(spark, stored(spark, docs, [(1, item)]))
    assert out.dtypes == spark.createDataFrame([], DOCUMENTS).dtypes
    rows = out.collect()
    assert not {r.doc_id for r in rows} & {2, 3, 4, 5, 6}
    # Source b weighs twice as much as a, so all of it is read.
    assert {7, *range(11, 30, 2)} <= {r.doc_id for r in rows}
    assert all(r.text == f"{text(7)} <email>" and r.n_chars == len(r.text) for r in rows if r.doc_id == 7)
    texts = {i: t for i, t, _ in docs}
    assert all(r.text == texts[r.doc_id] for r in rows if r.doc_id != 7)


def test_pipeline_without_documents(spark):
    assert corpus_pipeline.run(spark, stored(spark, [], [])).count() == 0


# Names that the operators use for columns of their own.
CLASHING = "doc_id bigint, text string, source string, size string, place string, digest string, bucket string, host string, overlap string"
OPERATORS = {
    "quality": quality_rules.keep_good,
    "near-duplicates": near_duplicates.keep_one,
    "benchmark": lambda df: decontaminate.keep_clean(df, df.selectExpr("doc_id AS item_id", "text").limit(0)),
    "languages": lambda df: language_id.identify(df, language_id.train(df, lang="source")),
    "personal data": personal_data.mask,
    "main text": lambda df: main_text.extract(df, url="host", html="text"),
    "mix": lambda df: source_mix.repeat(source_mix.mix(df)),
    "chats": lambda df: chat_format.format_chats(df, chat="doc_id", turn="size", role="source"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_names_nulls_and_empty_tables(spark, prose, name):
    row = (1, f"the {prose(80, 4)} and the", *"abcdefg")
    docs = spark.createDataFrame([row, row, (None,) * 9, (2, "", *[None] * 7)], CLASHING)
    operator = OPERATORS[name]
    assert operator(docs.limit(0)).count() == 0
    kept = operator(docs).collect()
    assert kept
    if name != "chats":
        assert {tuple(r)[:9] for r in kept} <= {tuple(r) for r in docs.collect()}
