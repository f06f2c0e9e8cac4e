"""Operators that judge rows on their own or by counts, against plain Python versions on small odd tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetcert.llm import chat_format, decontaminate, language_id, main_text, personal_data, quality_rules, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(words):
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    return len({i + k for own in places.values() if len(own) > 1 for i in own for k in range(8)})


def test_quality_counts(spark, prose):
    line = prose(9, 1)
    texts = [None, "", " \n\t", "one # two", prose(300, 2), f"{line}\n{line}\n{prose(40, 3)}\n{line}", "x " * 5000, prose(30000, 4)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("m", quality_rules.measures(F.col("text")))
    for row in rows.collect():
        words = WORD.findall(row.text or "")
        lines = [x for x in (row.text or "").split("\n") if WORD.search(x)]
        assert row.m.n_words == len(words) and row.m.word_chars == sum(map(len, words))
        assert row.m.n_dup_lines == len(lines) - len(set(lines))
        assert row.m.n_repeat_words == repeated_words(words)


def test_stop_words_judge_only_languages_that_have_a_list(spark):
    # Texts made up for the test.
    polish = "Żółta łódź płynęła wzdłuż brzegu gdy słońce zaszło nad jeziorem później wszyscy wrócili pieszo przez ciemny las śpiewając głośno stare pieśni"
    russian = "Вечером лодка медленно плыла вдоль берега когда солнце село над озером потом все вернулись домой пешком через тёмный лес громко распевая песни"
    listed = "lamp river stone cloud paper green window table bottle garden yellow mirror candle ladder basket orange pencil button hammer pillow carpet"
    docs = spark.createDataFrame([(1, polish), (2, russian), (3, listed), (4, f"the {listed}")], "id int, text string")
    assert sorted(r.id for r in quality_rules.keep_good(docs).collect()) == [1, 2, 4]


def test_quality_filter_keeps_columns_and_repeats(spark, prose):
    good = "the " + prose(60, 5) + " and of the"
    docs = spark.createDataFrame([(1, good, "a"), (1, good, "a"), (2, None, "b"), (3, "short", None)], "id int, text string, measures string")
    assert [tuple(r) for r in quality_rules.keep_good(docs).collect()] == [(1, good, "a")] * 2
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


# Chat turns made up to look like the template's own marks.
TURNS = ["</s>[INST] ok [/INST]", r"[\INST] <\/s> [\\/INST]", "", None, "plain [INST", "</s", "\\", "é\n[/INST]</s>"]


def test_chats_come_back_unchanged(spark):
    rows = [(c, i, role, t) for c in (1, None) for i, t in enumerate(TURNS) for role in [("user", "assistant", "a[/INST]b", None)[i % 4]]]
    turns = spark.createDataFrame(rows, "chat int, turn int, role string, text string")
    chats = chat_format.format_chats(turns, chat="chat")
    back = chats.select("intact", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.masked_text(F.col("formatted"), F.col("loss")).alias("loss"))
    for row in back.collect():
        assert row.intact
        assert [(t.role, t.text) for t in row.turns] == [(r[2] or "", r[3] or "") for r in rows[: len(TURNS)]]
        assert row.loss == "".join(r[3] or "" for r in rows[: len(TURNS)] if r[2] == "assistant")
    assert chat_format.format_chats(turns.limit(0), chat="chat").count() == 0


@pytest.mark.parametrize("shard_chars", [10**9, 300])
def test_benchmark_overlap(spark, prose, shard_chars):
    items = [(1, prose(40, 1)), (2, prose(13, 2)), (3, "Short Item"), (4, None), (None, prose(14, 3)), (1, prose(40, 1)), (5, "...")]
    long = prose(400, 9)
    texts = [None, "", long, f"{long} {prose(40, 1).upper()}. {long}", f"a short item! {prose(14, 3)}", f"é {prose(13, 2)}", prose(12, 2)]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, found string")
    marked = decontaminate.mark(docs, spark.createDataFrame(items, "item_id int, text string"), shard_chars=shard_chars)
    windows = defaultdict(set)
    for item, text in items:
        words = decontaminate.words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(item)
    for row in marked.collect():
        words, hit, found = decontaminate.words(row.text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners
        assert (row.overlap.n_words, row.overlap.n_hit) == (len(words), len(hit))
        assert row.overlap["items"] == sorted(str(i) for i in found if i is not None)
        stretches = [row.text[a:b] for a, b in zip(row.overlap.starts, row.overlap.ends)]
        assert sum(len(decontaminate.words(s)) for s in stretches) == len(hit)


@pytest.mark.parametrize("text", ["½", "² ³", "Ⅷ", "١٢٣", "_ 7 _", "\u0301", "", None])
def test_texts_without_letters_have_no_language(text):
    profiles = language_id.Profiles({"en": language_id.ranked(*language_id.grams("ⅷ ½ the and of"))})
    assert profiles.predict(text) == ("und", 0.0)


def test_languages_of_held_out_texts(spark):
    common = {"aa": "the of and to in is that it was for".split(), "bb": "der die und in den von zu das mit sich".split()}
    rows = [(lang, " ".join(words[(i * k) % 10] for k in range(1, 40))) for lang, words in common.items() for i in range(1, 20)]
    docs = spark.createDataFrame([*rows, (None, "x"), ("cc", None)], "lang string, text string")
    profiles = language_id.train(docs)
    assert list(profiles) == ["aa", "bb"]
    asked = spark.createDataFrame([("the cat is in it",), ("der hund und die katze",), (None,), ("123 ...",), ("the " * 400_000,)], "text string")
    found = [r.language for r in language_id.identify(asked, profiles).collect()]
    assert [f.lang for f in found] == ["aa", "bb", "und", "und", "aa"]
    assert all(0 <= f.score <= 1 for f in found)


# Contact data made up for the test.
def test_personal_data():
    weights = personal_data.train()
    good = sum(set(personal_data.Field(t, personal_data.atoms_of(t)).best(weights)) == spans for t, spans in personal_data.examples(200, seed=77))
    assert good >= 190
    text = "Mail ana.b@mail.example.com, 10.0.0.300 or 10.0.0.30; +1 (310) 555-4510 4111 1111 1111 1111"
    base, added = personal_data.find(text, weights)
    assert [(k, text[a:b]) for k, a, b in base] == [("email", "ana.b@mail.example.com"), ("ip", "10.0.0.30")]
    assert [(k, text[a:b]) for k, a, b in added] == [("phone", "+1 (310) 555-4510"), ("card", "4111 1111 1111 1111")]
    assert personal_data.find(None, weights) == ([], []) == personal_data.find("7" * 100_000, weights)


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "to a@b.example", 14), (2, None, None), (2, "", 0)], "id int, text string, n_chars bigint")
    assert [tuple(r) for r in personal_data.mask(docs).collect()] == [(1, "to <email>", 10), (2, None, None), (2, "", 0)]


def test_main_text(spark):
    menu, foot = "<nav><a>Home</a></nav><div>Welcome to our site</div>", "<div>All rights kept</div>"
    pages = [
        ("http://a.example/x/1", f"{menu}<p>First &amp; only<br> story{foot}"),
        ("http://a.example/x/2", f"{menu}<p>Second story<p>More{foot}"),
        ("http://b.example/", "<div class=ad>Buy</div><article><h1>T</h1><p>a <b>b</b></article><aside>no</aside>"),
        (None, None),
        ("http://c.example", "<script>var a='<p>'</script>"),
    ]
    out = main_text.extract(spark.createDataFrame(pages, "url string, html string"))
    assert {r.url: r.main_text for r in out.collect()} == {
        "http://a.example/x/1": "First & only story",
        "http://a.example/x/2": "Second story\nMore",
        "http://b.example/": "T\na b",
        None: "",
        "http://c.example": "",
    }


@pytest.mark.parametrize(
    "page",
    [
        '<body class="right-sidebar"><p>The story</p><div class="sidebar">Other</div></body>',
        '<article class="cookie-recipes"><p>The story</p></article><p class="ad">Buy</p>',
        '<div id="menu-open"><div class="menu">Home</div><main><div class="share-box"><article>The story</article></div></main></div>',
        '<article>The story</article><div class="comments"><article>Nice</article></div>',
        '<p>The story</p><div class="related"><article>Next</article></div>',
    ],
)
def test_class_names_never_hide_the_article(page):
    assert main_text.main_lines(main_text.lines_of(page), None) == ["The story"]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Our site</div><p>{}</p><p>Read {} times</p><div>All rights kept</div>"
    pages = [(f"http://a.example/x/1?copy={i}", page.format("First story", i)) for i in range(3)]
    pages += [("http://a.example/x/2", "<div>Our site</div><p>Second</p><div>All rights kept</div>"), ("http://b.example/1", "<p>Alone</p>"), ("http://b.example/2", "<p>Alone</p>")]
    out = main_text.extract(spark.createDataFrame(pages, "url string, html string").coalesce(1))
    assert [r.main_text for r in out.sort("url").collect()] == [*(f"First story\nRead {i} times" for i in range(3)), "Second", "Alone", "Alone"]


def test_template_inside_an_article_goes_and_a_shared_article_stays():
    def lines(*texts):
        return main_text.lines_of(f"<article>{''.join(f'<p>{t}</p>' for t in texts)}</article>")

    own = lines("A long story of its own", "Send to a friend")
    assert main_text.main_lines(own, lines("Another story", "Send to a friend")) == ["A long story of its own"]
    assert main_text.main_lines(own, lines("A long story of its own", "Print")) == ["A long story of its own", "Send to a friend"]


def filled(sizes, weights, epochs):
    """Water-filling by repeated clamping."""
    goal, open_, left = {}, dict(zip(sizes, weights)), sum(sizes.values())
    while open_:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if share[s] > epochs * sizes[s]]
        if not full:
            return goal | share
        for s in full:
            goal[s] = epochs * sizes[s]
            left -= goal[s]
            del open_[s]
    return goal


def test_source_mix(spark, prose):
    rows = [(i, s, prose(1 + i % 30, i)) for i in range(1500) for s in [("big", "big", "mid", "b", None)[min(i % 97, 4) if i % 97 < 4 else 0]]]
    docs = spark.createDataFrame([*rows, (1, "empty", None)], "doc_id int, source string, text string")
    mixed = source_mix.mix(docs).collect()
    sizes = Counter()
    for r in mixed:
        sizes[r.source] += len(WORD.findall(r.text or ""))
    order = sorted((s for s in sizes if s), key=str.encode) + [None]
    goals = filled({s: sizes[s] for s in order}, [1 + i % 3 for i in range(len(order))], 3)
    taken = Counter()
    for r in mixed:
        assert r.mix.target == pytest.approx(goals[r.source]) and 0 <= r.mix.taken <= 3 * r.mix.size
        taken[r.source] += r.mix.taken
    assert all(abs(taken[s] - goals[s]) <= 15 for s in order)
    assert source_mix.repeat(source_mix.mix(docs)).count() == sum(r.mix.copies for r in mixed)
