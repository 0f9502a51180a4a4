"""Similar documents, repeated passages, quality and page texts, held against plain Python on made-up texts."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskbeam.llm import main_text, mixing, passages, quality, similar


def prose(rng, words: int) -> list[str]:
    return [f"w{n}" for n in rng.integers(0, 5000, words)]


def shingle_set(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.fixture(scope="module")
def copies():
    """Texts with exact copies, near copies in a large group, short, long, empty and null ones."""
    rng = np.random.default_rng(8)
    base, texts = prose(rng, 120), []
    for _ in range(90):
        near = list(base)
        for place in rng.integers(0, 120, rng.integers(0, 5)):
            near[place] = "changed"
        texts.append(" ".join(near))
    for _ in range(60):
        one = prose(rng, int(rng.integers(6, 300)))
        other = list(one)
        other[len(one) // 2] = "changed"
        texts += [" ".join(one), " ".join(other)]
    return [*texts, *["same text here"] * 30, None, None, "", " ", "one", " ".join(prose(rng, 20_000))]


@pytest.mark.parametrize("small_bucket", [8, 512])
def test_links_and_groups_are_complete(make_documents, copies, monkeypatch, small_bucket):
    monkeypatch.setattr(similar, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(similar, "BLOCK_SETS", 40)
    docs = make_documents([(i, t, "s") for i, t in enumerate(copies)]).withColumn("node", F.lit("clash"))
    got = {r["doc_id"]: r for r in similar.group_similar(docs).collect()}
    sets = [shingle_set(t or "") for t in copies]
    assert len(got) == len(copies)
    links = defaultdict(int)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                assert got[i]["_group"] == got[j]["_group"]
    assert all(got[i]["_links"] == links[i] for i in got)
    kept = [r for r in got.values() if r["_row"] == r["_group"]]
    assert len(kept) == len({r["_group"] for r in got.values()})


def test_repeated_passages_are_cut_from_later_documents(make_documents):
    rng = np.random.default_rng(9)
    passage, near = prose(rng, 60), None
    near = [*passage[:30], "changed", *passage[31:]]
    clean = [" ".join(prose(rng, 200)) for _ in range(20)]
    rows = [(i, " ".join([*prose(rng, 70), *p, *prose(rng, 70)]), "s") for i, p in enumerate([passage] * 5 + [near] + [passage[:30]])]
    rows += [(100 + i, t, "s") for i, t in enumerate(clean)] + [(200, None, None), (201, "", "s"), (202, "short", "s"), (None, rows[0][1], "s")]
    got = {r["doc_id"]: r["text"] for r in passages.without_repeats(make_documents(rows).coalesce(1)).collect()}
    want = {i: t for i, t, _ in rows}
    whole = [0, 6, *range(100, 120), 200, 201, 202]
    assert {i: got[i] for i in whole} == {i: want[i] for i in whole}
    for i in range(1, 6):
        assert abs(len(got[i].split()) - 140) <= 4 and got[i].split()[:60] == want[i].split()[:60]
    assert None not in got
    assert passages.without_repeats(make_documents([])).count() == 0


def test_passages_around_a_common_phrase_are_cut(make_documents):
    """The first document has the phrase alone, two later ones a longer passage around it."""
    rng = np.random.default_rng(12)
    rows, around = [], lambda p: " ".join([*prose(rng, 70), *p, *prose(rng, 70)])
    for i in range(40):
        phrase, side = prose(rng, 45), 5 + i % 3
        passage = [*prose(rng, side), *phrase, *prose(rng, side)]
        rows += [(3 * i + n, around(p), "s") for n, p in enumerate([phrase, passage, passage])]
    got = {r["doc_id"]: r["text"] for r in passages.without_repeats(make_documents(rows).coalesce(1)).collect()}
    assert all(got[i] == t for i, t, _ in rows if i % 3 < 2)
    assert [i for i in range(2, 120, 3) if len(got[i].split()) != 140] == []


def test_near_copies_around_a_common_phrase_are_cut(make_documents):
    """As above, but the later two differ in a word on either side, 49 words apart, so that no 50 words in a row are equal."""
    rng = np.random.default_rng(15)
    rows, around = [], lambda p: " ".join([*prose(rng, 70), *p, *prose(rng, 70)])
    for i in range(60):
        phrase, left, right = prose(rng, 35), prose(rng, 15), prose(rng, 15)
        changed = [*left[:7], "unlike", *left[8:], *phrase, *right[:7], "other", *right[8:]]
        rows += [(3 * i + n, around(p), "s") for n, p in enumerate([phrase, [*left, *phrase, *right], changed])]
    got = {r["doc_id"]: r["text"] for r in passages.without_repeats(make_documents(rows).coalesce(1)).collect()}
    assert all(got[i] == t for i, t, _ in rows if i % 3 < 2)
    assert [i for i in range(2, 180, 3) if len(got[i].split()) > 155] == []


def test_near_copies_are_found_behind_several_unlike_documents(spark):
    """Three earlier documents have ever more of each passage, and its copy differs in a word, so that no 50 words in a row are equal."""
    rng = np.random.default_rng(16)
    rows, around = [], lambda p: " ".join([*prose(rng, 70), *p, *prose(rng, 70)])
    for i in range(400):
        passage = prose(rng, 52)
        copy = [*passage[:26], "unlike", *passage[27:]]
        rows += [(5 * i + n, around(p)) for n, p in enumerate([passage[:12], passage[:24], passage[:44], passage, copy])]
    docs = spark.createDataFrame(rows, "doc long, text string")
    links = {(r["doc"], r["original"]) for r in passages.repeated_passages(docs).collect()}
    assert links <= {(i + 4, i + 3) for i in range(0, 2000, 5)}
    assert len(links) >= 0.99 * 400


def test_every_repeated_passage_is_found_and_no_other(spark, make_documents):
    """Texts cut from a few common ones at any place, held against all 50 words in a row of all earlier texts."""
    rng = np.random.default_rng(14)
    common, texts = [prose(rng, 150) for _ in range(6)], []
    for i in range(240):
        words = prose(rng, int(rng.integers(0, 60)))
        for _ in range(int(rng.integers(0, 4))):
            source, begin = common[rng.integers(6)], int(rng.integers(0, 120))
            words += source[begin : begin + int(rng.integers(20, 75))] + prose(rng, int(rng.integers(1, 40)))
        texts.append(words)
    docs = make_documents([(i, " ".join(t), "s") for i, t in enumerate(texts)]).select(F.col("doc_id").alias("doc"), "text")
    covered = [np.zeros(len(t), bool) for t in texts]
    for r in passages.repeated_passages(docs).collect():
        before = " ".join(texts[r["doc"]]).encode()[: r["first"]].decode().count(" ")
        inside = " ".join(texts[r["doc"]]).encode()[r["first"] : r["last"]].decode().split()
        covered[r["doc"]][before : before + len(inside)] = True
        earlier = shingle_set(" ".join(texts[r["original"]]))
        assert r["original"] < r["doc"] and len(inside) >= 50
        assert len(shingle_set(" ".join(inside)) & earlier) >= 0.8 * (len(inside) - 4)
    seen, repeated = set(), 0
    for words, marks in zip(texts, covered):
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        for i, window in enumerate(windows):
            if window in seen:
                repeated += 1
                assert marks[i : i + 50].all()
        seen |= set(windows)
    assert repeated > 500


@pytest.mark.parametrize("edit", ["insert", "delete"])
def test_short_near_copies_are_found_with_a_word_more_or_less(make_documents, edit):
    rng = np.random.default_rng(13)
    rows, around = [], lambda p: " ".join([*prose(rng, 70), *p, *prose(rng, 70)])
    for i in range(200):
        passage = prose(rng, 51 + i % 10)
        middle = len(passage) // 2
        near = [*passage[:middle], "more", *passage[middle:]] if edit == "insert" else [*passage[:middle], *passage[middle + 1 :]]
        rows += [(2 * i, around(passage), "s"), (2 * i + 1, around(near), "s")]
    got = {r["doc_id"]: r["text"] for r in passages.without_repeats(make_documents(rows).coalesce(1)).collect()}
    assert sum(len(got[i].split()) == 140 for i in range(1, 400, 2)) >= 0.97 * 200


def test_quality_is_learned_from_labels(spark, make_documents):
    rng = np.random.default_rng(10)
    good = [" ".join(prose(rng, 150)) + "." for _ in range(120)]
    junk = [" | ".join(w + "$$$" for w in prose(rng, 150)) for _ in range(120)]
    docs = make_documents([(i, t, "s") for i, t in enumerate(good + junk)] + [(900, None, None), (901, "", "s")])
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240)] + [(999, None)], "doc_id long, quality int")
    model = quality.train_on_labels(docs, labels)
    scored = docs.select("doc_id", quality.held_out("doc_id").alias("held"), quality.quality_score(model, "text").alias("score")).collect()
    held = [r for r in scored if r["held"] and r["doc_id"] < 240]
    assert len(held) > 40 and np.mean([(r["score"] >= 0.5) == (r["doc_id"] < 120) for r in held]) >= 0.97
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert quality.train_on_labels(docs, labels.filter("quality = 1")) is None


def test_quality_is_learned_from_all_picked_documents_in_any_order(spark, make_documents, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_PASSAGES", 200)
    rng = np.random.default_rng(11)
    texts = [" ".join(prose(rng, 1500 if i else 30_000)) + "." for i in range(60)] + [" | ".join(w + "$$$" for w in prose(rng, 300)) for _ in range(60)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    one, other = (quality.train(make_documents(r).coalesce(1), labels) for r in (rows, rows[::-1]))
    assert one is not None and all(np.array_equal(one.weights[k], other.weights[k]) for k in one.weights)


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><a href="/">Home</a></header><div class="cookie-notice">We use cookies, as everyone does, on this page.</div>
<div id="wrap"><div class="story"><h1>A title</h1><p>First &amp; longest paragraph, with <b>bold</b>
   words, commas and a full stop. It goes on for a while, as articles do.<br>Next line.
<p>Second paragraph, left open, which is also text of the article.<ul><li>A point.</li><li>Another point.</ul>
<div class="comments"><p>I am a reader, and I disagree with all of this, really.</p></div></div>
<ul class="menu"><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></div><footer>&copy; someone, 2020.</footer>"""


def test_page_text_is_the_article():
    assert main_text.main_text(PAGE).split("\n\n") == [
        "A title", "First & longest paragraph, with bold words, commas and a full stop. It goes on for a while, as articles do. Next line.",
        "Second paragraph, left open, which is also text of the article.", "A point.", "Another point."]
    assert [main_text.main_text(p) for p in (None, "", "<p></p>", "<", "plain  text")] == ["", "", "", "<", "plain text"]


@pytest.mark.parametrize("wrapper", ["content has-sidebar", "no-sidebar", "sidebar-left"])
def test_names_alone_do_not_drop_the_article(wrapper):
    long = "This is a long paragraph of the article, with commas, and it goes on for a while, as articles do."
    page = f"""<body><div class="menu"><a href="/">Home</a></div><div class="{wrapper}"><p>{long}</p><h2 id="how-to-share-files">How to share files</h2>
<p>{long}</p><section id="discussion"><p>{long}</p></section><div class="share-buttons">Share this</div></div></body>"""
    assert main_text.main_text(page).split("\n\n") == [long, "How to share files", long, long]


def test_title_and_siblings_stay_in_the_article():
    long = "This is a long paragraph of the article, with commas, and it goes on for a while, as articles do."
    page = f"""<body><ul class="menu"><li><a href="/">Home</a></li></ul><article><h1><a href="/a">A title</a></h1><div class="content">{f"<p>{long}</p>" * 8}
<ul><li>Someone, 2020, on articles in general.</li><li><a href="/b">Another source</a></li></ul></div><section><p>{long}</p></section></article></body>"""
    assert main_text.main_text(page).split("\n\n") == [
        "A title", *[long] * 8, "Someone, 2020, on articles in general.", "Another source", long]


def test_pipeline_keeps_the_columns_of_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs.limit(60).union(docs.limit(1).selectExpr(*[f"cast(null as {t}) {c}" for c, t in docs.dtypes])), small)
        assert kept.columns == docs.columns and kept.count() > 30, name
        assert stage(spark, docs.limit(0), small).count() == 0, name
    assert corpus_pipeline.run(spark, small).count() > 100


CLASHING = ["doc", "last0", "_score", "_words", "_copy", "target", "source_size", "copies", "_row", "_group", "_links", "node", "spans", "key", "label"]


@pytest.mark.parametrize("rows", [0, 14])
def test_stages_keep_further_columns_whatever_their_names(spark, small, make_documents, rows):
    texts = [None, "", " ".join(prose(np.random.default_rng(3), 30_000)), "same text here", "same text here"]
    texts += [" ".join(prose(np.random.default_rng(i), 80)) for i in range(9)]
    docs = make_documents([(i, t, "ab"[i % 2] if i else None) for i, t in enumerate(texts)][:rows])
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in CLASHING})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, small)
        assert got.columns == docs.columns
        found = got.collect()
        assert bool(found) == bool(rows)
        assert all(r[name] == f"{name}{r['doc_id']}" for r in found for name in CLASHING)


def test_operators_take_columns_named_like_their_own(make_documents):
    docs = make_documents([(i, f"{i} words here", "a") for i in range(4)]).withColumns({"doc": F.lit("x"), "last0": F.lit("y"), "_key": F.lit("z")})
    assert {(r["doc"], r["last0"]) for r in passages.without_repeats(docs).collect()} == {("x", "y")}
    mixed = mixing.mix(docs.withColumn("size", F.lit(3)), "source", "size", ["doc_id"]).collect()
    assert {(r["last0"], r["_key"]) for r in mixed} == {("y", "z")} and sum(r["copies"] for r in mixed) == 6
