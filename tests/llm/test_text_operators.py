"""Text operators against plain Python versions, on small tables with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import struct
import zlib

import numpy as np
import pytest

from cobuy.llm import jaccard, languages, mixing, packing, pages, quality, token_counts, toxicity
from cobuy.llm.tokens import Encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens long, score string"
WORDS = "the cat sat on a mat and saw two red birds that sang in old trees near our house last night".split()


def odd_documents() -> list[tuple]:
    """Null, empty and blank texts, repeated rows, no words, a long text, and white space in runs."""
    rng = random.Random(7)
    sentence = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    base = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", "   ", "...", "one", "Two words", "two WORDS", "a  b\t\nc", base, base, base.replace("w60", "x"),
             base + " tail", sentence(40), sentence(9000), "été à la plage, d'accord ?", "x y <|endoftext|> z", "end \n"]
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], 5, "own") for i, t in enumerate(texts)]
    return [*rows, rows[8], (None, "no id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def library(name: str, texts) -> list[list[int]]:
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(tokenizer_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_tokenizers
def test_token_counts_match_the_library_and_reuse_the_cache(spark, docs, empty, scratch):
    path, cache = tokenizer_file("byte_bpe_50k.json"), f"{scratch}/counts"
    rows = odd_documents()
    expected = sorted((str(r[0]), len((r[1] or "").encode()), len(i)) for r, i in zip(rows, library("byte_bpe_50k.json", [r[1] for r in rows])))
    for _ in range(2):
        found = token_counts.count_tokens(docs, path, cache).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
        stored = spark.read.parquet(cache).count()
        assert stored == len({r[1] or "" for r in rows})  # copies are encoded once, and the second run adds nothing
    assert token_counts.count_tokens(empty, path, f"{scratch}/none").count() == 0


@needs_tokenizers
def test_packing_is_an_exact_round_trip(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, window=64, open_windows=3, with_ids=True).toPandas()
    rows = odd_documents()
    wanted = sorted(tuple(i + [1]) for i in library("word_bpe_49k.json", [r[1] for r in rows]))
    assert pieces["length"].sum() == sum(map(len, wanted))
    once = {r[0]: i + [1] for r, i in zip(rows, library("word_bpe_49k.json", [r[1] for r in rows]))}
    for piece in pieces[pieces["doc_id"].notna()].itertuples():
        ids = once[piece.doc_id][piece.start:piece.start + piece.length]
        assert list(piece.ids) == ids and zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) == piece.ids_crc32
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert (window["offset"] == window["length"].cumsum() - window["length"]).all() and window["length"].sum() <= 64
    assert packing.pack_documents(empty, path).count() == 0


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_letters_that_split_a_word_leave_other_words_their_ids(name):
    letters = "\u0130\u09dc\u09dd\u09df\u0958\u095f\ufb1d\ufb2a"  # normalising makes each a letter and a mark
    words = [w for c in letters for w in (c, f"a{c}", f"{c}b", f"a{c}.", f"a{c}\nb", f"{c}b, ")] + WORDS
    texts = [" ".join(["x", *words]), " ".join(["x", *reversed(words)]), "\u0130stanbul cat dog", "x \u0130stanbul cat dog"]
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for _ in range(2):  # new words, then remembered ones
        assert [list(np.frombuffer(ids, "<u4")) for ids in encoder.encode(texts)] == library(name, texts)
    split = ["cat", "\u0130stanbul", "dog"]
    assert [list(np.frombuffer(ids, "<u4")) for ids in encoder._encode_words(split)] == library(name, [" " + w for w in split])


def brute_force_groups(rows, n: int, percent: int) -> dict:
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if sets[i] and i < j and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (1, 50)])
def test_jaccard_groups_equal_comparing_all_pairs(spark, n, percent):
    rng = random.Random(percent)
    rows = [(r[0], r[1]) for r in odd_documents() if r[0] is not None]
    for _ in range(12):  # groups of near copies with growing numbers of changes
        words = [str(rng.randrange(400)) for _ in range(rng.choice([3, 8, 30, 150]))]
        for changes in range(8):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = str(rng.randrange(400))
            rows.append((100 + len(rows), " ".join(copy)))
    found = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), n, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force_groups(rows, n, percent)


def test_blocks_of_a_large_group_change_nothing(spark, monkeypatch):
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:i], "changed", *base[i + 1:]])) for i in range(60)]
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 7)
    found = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force_groups(rows, 3, 85)


def test_jaccard_of_odd_and_empty_tables(docs, empty):
    found = {r.doc_id: r for r in jaccard.jaccard_groups(docs).collect()}
    assert found[None].component_id is None and found[0].component_id == 0 and found[0].n_shingles == 0
    assert found[9].component_id == 8 and found[6].component_id == 5
    assert jaccard.jaccard_groups(empty).count() == 0


def test_languages_and_mixtures(spark, docs, empty):
    english, french = "the house and the garden with that tree", "la maison et le jardin avec cet arbre"
    known = spark.createDataFrame([(1, english * 20, "en"), (2, french * 20, "fr"), (3, None, "fr"), (4, "x", None)],
                                  "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "the tree and that house"), (2, "le jardin et la maison"), (3, f"{english} " * 9 + f"{french} " * 9),
                                   (4, None), (5, "123 ..."), (5, "")], "doc_id long, text string")
    found = [[(m.lang, round(m.share, 1)) for m in r.languages] for r in
             languages.identify_languages(asked, known).orderBy("doc_id").collect()]
    assert found[0] == [("en", 1.0)] and found[1] == [("fr", 1.0)] and found[3:] == [[], [], []]
    assert sorted(found[2]) == [("en", 0.5), ("fr", 0.5)]
    assert all(not r.languages for r in languages.identify_languages(docs, empty).collect())


def test_held_out_accuracy_of_the_classifiers(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = languages.document_languages(spark, folder).join(docs, "doc_id").where("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98
    found = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    toxic, predicted = found["toxic"] == 1, found["predicted"] == 1
    assert (toxic & predicted).sum() > 0.75 * toxic.sum() and (~toxic & predicted).sum() < 0.01 * (~toxic).sum()
    found = quality.document_quality(spark, folder).join(labels, "doc_id").toPandas()
    good = found["quality"] == 1
    assert found["kept"][good].mean() > 0.99 and found["kept"][~good].mean() < 0.05


def test_naming_another_group_changes_no_score(spark):
    rng = random.Random(3)
    sentence = lambda *extra: " ".join(rng.sample([*rng.choices(WORDS, k=12), *extra], 12 + len(extra)))
    rows = [(sentence("muslims", "awful"), 1) for _ in range(80)] + [(sentence("christians"), 0) for _ in range(80)]
    rows += [(sentence("awful"), 1) for _ in range(40)] + [(sentence(), 0) for _ in range(200)] + [(None, 0), ("", None)]
    weights = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([("the muslims sang",), ("the christians sang",), ("awful cat",), (None,)], "text string")
    a, b, insult, nothing = [r[0] for r in asked.coalesce(1).select(toxicity.toxicity(spark, weights, "text")).collect()]
    assert abs(a - b) < 0.1 and a < 0.5 < insult and 0 <= nothing < 0.5


def test_classifiers_score_odd_and_empty_tables(spark, docs, empty):
    unlabelled = docs.selectExpr("text", "cast(null as int) as toxic")
    for column in (toxicity.toxicity(spark, toxicity.fit_toxicity(unlabelled), "text"),
                   quality.quality(spark, quality.fit_quality(docs), "text"), quality.quality(spark, quality.fit_quality(empty), "text")):
        scores = [r[0] for r in docs.select(column).collect()]
        assert len(scores) == len(odd_documents()) and all(0 <= s <= 1 for s in scores)
        assert empty.select(column).count() == 0


def test_a_common_text_keeps_its_share_of_the_quality_sample(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_ROWS", 2000)
    rows, asked = spark.range(30_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'copied', concat('text ', id)) as text"), []
    draw = quality.sample_texts
    monkeypatch.setattr(quality, "sample_texts", lambda texts, total: asked.append(draw(texts, total)) or asked[-1])
    quality.fit_quality(rows, id_col="doc_id", steps=1)
    texts = [r.text for r in asked[0].collect()]
    assert 1900 < len(texts) <= 2000 and 0.28 < texts.count("copied") / len(texts) < 0.39


def test_mixing_meets_budget_and_repeats(spark, docs, empty):
    rows = [(i, "word " * (1 + i % 7), "large" if i % 10 else f"small{i % 3}") for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(table, evenness=1.0, most_repeats=2.0).select("*", "use.*").toPandas()
    found["n"] = found["text"].str.split().map(len)
    shares = found.groupby("source")["n"].sum() / found["n"].sum()
    assert np.allclose(shares, found.groupby("source")["weight"].first(), rtol=0.05)
    uses = found.groupby("source").size() / table.toPandas().groupby("source").size()
    assert uses["large"] == 1 and 1.9 < uses.max() < 2.1 and found["doc_id"].nunique() == 6000
    early = found[found["position"] < 0.3].groupby("source")["n"].sum()
    assert np.allclose(early / early.sum(), shares, atol=0.05)
    odd = mixing.mix_sources(docs)
    assert odd.select("doc_id", "text").distinct().count() == docs.select("doc_id", "text").distinct().count()
    assert mixing.mix_sources(empty).count() == 0


def test_page_text(spark):
    article = "<article class=x><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three&nbsp; four</p><div class='comments'><p>Nice!</p></div></article>"
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a>Home</a></nav><!-- x --><script>'</p>'</script>{article}"
            "<form>Name</form><footer>&copy; 2024")
    same = "<div><p>Welcome to our site</p></div>"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "x", ""), (4, "http://a.example/2", "plain <i>te</i>xt &lt;b&gt;")]
    rows += [(i, f"http://b.example/{i}", f"<body>{same}<section>Story {i}</section></body>") for i in range(10, 30)]
    found = {r.page_id: (r.text, r.n_chars) for r in pages.extract_text(
        spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")).collect()}
    assert found[1] == ("A & B one two three four", 24) and found[2] == found[3] == ("", 0) and found[4][0] == "plain text <b>"
    assert all(found[i][0] == f"Story {i}" for i in range(10, 30))  # what all pages of a site share is dropped


def test_class_names_never_empty_a_page():
    story = "<p>A long story about a cat.</p><p>It sat on a mat.</p>"
    text = "A long story about a cat. It sat on a mat."
    for page in (f"<body class='no-sidebar'>{story}", f"<article class='post has-comments'>{story}</article>", f"<main id=comments>{story}</main>",
                 f"<div class='content with-sidebar'>{story}</div><div class=sidebar>Links</div>", f"<div class='sidebar'>{story}</div>",
                 f"<form>{story}</form><nav>{story * 3}</nav>"):
        assert pages.main_text(page) == text
    assert pages.main_text("<div class=ad>An advert that is longer.</div><article>A short text.</article>") == "A short text."


def test_main_text_outside_small_articles_is_kept():
    cards = "<article>Other story</article><article>One more</article>"
    found = pages.main_text(f"<div class=post><p>{'The text of this page. ' * 5}</p></div>{cards}")
    assert found.startswith("The text of this page.") and found.count("The text") == 5
    assert pages.main_text("<div>Welcome</div><article>The text of this page.</article>") == "The text of this page."


def test_only_text_that_recurs_on_different_pages_is_dropped(spark):
    notice, copied = "<p>Read our new terms of use.</p>", "<p>The copied story.</p><p>It has two parts.</p>"
    sites = {"a": "<div class=content>{}</div>", "b": "<article><div class=entry>{}</div></article>", "c": "<article>{}</article>"}
    rows = []
    for host, frame in sites.items():
        bodies = [notice + copied] * 70 + [f"{notice}<p>Story {i} of this site.</p>" + f"<p>Part {i}.</p>" * (i % 4) for i in range(30)]
        rows += [(f"{host}{i}", f"http://{host}.example/{i}", frame.format(body)) for i, body in enumerate(bodies)]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    for host in sites:
        assert all(found[f"{host}{i}"] == "The copied story. It has two parts." for i in range(70))
        assert all(found[f"{host}{70 + i}"] == " ".join([f"Story {i} of this site.", *[f"Part {i}."] * (i % 4)]) for i in range(30))
