"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import contamination, language, toxicity
from orderlens.llm.article import learn_weights, main_text
from orderlens.llm.components import connected_components
from orderlens.llm.contamination import find_leaks
from orderlens.llm.folds import held_out
from orderlens.llm.near_duplicates import near_duplicates, registers, similarity
from orderlens.llm.packing import pack
from orderlens.llm.preferences import format_preferences
from orderlens.llm.repeats import remove_repeats
from orderlens.llm.sharding import assign_shards
from orderlens.llm.topk import top_k

DOCS = "doc_id long, text string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(seed: int = 1, rows: int = 60) -> list[tuple[int, str | None]]:
    """Random words with shared passages, edited copies, repeated texts and odd rows."""
    draw = np.random.RandomState(seed)
    some = lambda n: [f"w{x}" for x in draw.randint(0, 4000, n)]
    passage, base, out = some(20), some(90), []
    for i in range(rows):
        words = some(int(draw.randint(1, 60)))
        if i % 4 == 0:
            words += passage[: int(draw.randint(8, 21))] + some(5)
        if i % 5 == 0:
            words = list(base)
            for k in draw.randint(0, len(base), int(draw.randint(0, 5))):
                words[k] = "Edit%d" % draw.randint(0, 9)
        out.append((i * 3, " ".join(words)))
    odd = [None, "", " \n\t", "one", "é ü 日本", "One two  three", "one two three", "same " * 3000, "same " * 3000]
    return out + [(1000 + i, x) for i, x in enumerate(odd)]


@pytest.mark.parametrize("window", [2, 6, 13])
def test_repeats_match_brute_force(spark, window):
    rows = _texts()
    first: dict[tuple, int] = {}
    split = {i: WORDS.findall(t or "") for i, t in rows}
    for i, words in split.items():
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, i), i)
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, DOCS), window).collect()}
    for i, words in split.items():
        gone = {j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < i for j in range(k, k + window)}
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert got[i].kept_text == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_near_duplicates_match_brute_force(spark):
    rows = _texts(2)
    sets = {}
    for i, text in rows:
        words = WORDS.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
    of = {i: i for i in sets}
    for _ in sets:  # enough rounds for any chain
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    of[a] = of[b] = min(of[a], of[b])
        if all(of[of[i]] == of[i] for i in of):
            break
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: (len(s), of[i], of[i] == i) for i, s in sets.items()}


def test_sketches_estimate_similarity():
    draw = np.random.RandomState(0)
    codes = draw.randint(0, 2**63, 3000, dtype=np.int64).astype(np.uint64)
    for shared in (0, 1000, 1800):
        one, two = codes[:2000], np.r_[codes[:shared], codes[2000 : 4000 - shared]]
        true = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
        assert abs(similarity(registers(one), registers(two)) - true) < 0.2


def test_components_of_a_chain_and_a_star(spark):
    links = [*pairwise(range(10, 40)), *((5, k) for k in range(100, 130)), (7, 7)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(k, 10) for k in range(10, 40)} | {(k, 5) for k in (5, *range(100, 130))}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(2000, "it's John'S x'stop l'été's 12ab3 !!x ab!?x"), (2001, "a<|endoftext|>b <|ENDOFTEXT|> The"), (None, "no id")]
    rows = _texts(3) + odd
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(spark.createDataFrame(rows, DOCS), path, length=100).collect()
    row = b"".join(p.ids for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)))
    assert sorted((p.sequence_id * 100 + p.offset, p.length) for p in pieces)[-1][0] < len(row) // 4
    assert all(zlib.crc32(p.ids) == p.ids_crc32 for p in pieces)
    for i, text in rows:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
    by_sequence: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + p.length
    assert [n for s, n in sorted(by_sequence.items())][:-1] == [100] * (len(by_sequence) - 1)


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 5, "é").alias("text")).repartition(5)
    rows = assign_shards(docs, 40).collect()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 40) and r.size == (18 if r.doc_id > 5 else 16)
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 30 < sum(r.grown_shard == 40 for r in rows) < 130


def test_top_k_matches_brute_force(spark):
    draw = np.random.RandomState(4)
    vectors = [(i, draw.uniform(-1, 1, 6).round(1).tolist()) for i in range(150)]  # coarse, so that scores tie
    odd = [(200, None), (201, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, [])]
    frame = spark.createDataFrame(vectors + odd, "id long, vector array<double>")
    got = {}
    for r in top_k(frame, frame.where("id % 20 = 0"), k=7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in vectors}
    for q in range(0, 150, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        assert sorted(got.pop(q)) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert not got


def test_leaks_with_edits_are_found(spark):
    item = " ".join(f"item{x}" for x in range(40))
    edited = item.replace("item3 ", "other ").upper()
    rows = [(1, f"before {item}, after"), (2, edited), (3, "nothing here"), (4, None), (5, " ".join(item.split()[:15])), (1, "again")]
    found = find_leaks(spark.createDataFrame(rows, "id long, text string"), spark.createDataFrame([(9, item), (8, None), (7, "a b")], "item long, text string"))
    got = {(r.id, r.item): (r.start_word, r.n_words) for r in found.collect()}
    assert got == {(1, 9): (1, 40), (2, 9): (0, 40)}


def test_leaks_do_not_depend_on_how_items_are_split(spark, monkeypatch):
    common = " ".join(f"common{x}" for x in range(20))
    items = [(k, f"{common} " + " ".join(f"item{k}x{x}" for x in range(30))) for k in range(12)] + [(50, None), (51, "a b")]
    docs = [(k, text.replace(f"item{k}x{k + 9} ", "other ")) for k, text in items[:12]]
    tables = spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "item long, text string")
    found = lambda: sorted(tuple(r)[:4] + (round(r.similarity, 9),) for r in find_leaks(*tables, percent=70).collect())
    whole = found()
    monkeypatch.setattr(contamination, "ITEMS", 4)
    assert len(whole) == 12 and found() == whole


def test_language_and_toxicity_learn_from_small_samples(spark):
    speech = {"en": "the cat and the dog with this thing", "de": "der hund und die katze mit dem ding"}
    rows = [(i, " ".join(np.random.RandomState(i).permutation(speech[lang].split() * 4)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language.learn(docs)
    odd = spark.createDataFrame([(1, None, "x"), (2, "12 — 7!", "x"), (3, "the dog", "x"), (4, "", "x")], "id long, text string, score string")
    assert [r.lang_pred for r in language.identify_language(odd, model).orderBy("id").collect()] == ["und", "und", "en", "und"]
    got = language.identify_language(docs, model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got)
    labels = docs.select("id", (F.col("lang") == "de").cast("int").alias("label"))
    scores = toxicity.score_toxicity(docs, toxicity.learn(docs, labels)).collect()
    assert all(r.predicted == r.id % 2 for r in scores)
    empty = toxicity.learn(docs.limit(0), labels)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, empty).collect())


def test_toxicity_trains_on_all_rows_of_a_table_below_the_sample_size(spark, monkeypatch):
    docs = spark.range(12_000).select("id", F.concat(F.lit("word"), F.col("id") % 7).alias("text"))
    monkeypatch.setattr(toxicity, "fit", lambda terms, labels: (len(terms), labels.sum()))
    known = docs.where(~held_out(F.col("id")))
    assert toxicity.learn(docs, docs.select("id", (F.col("id") % 2).alias("label"))) == (known.count(), known.where("id % 2 = 1").count())


def test_articles_leave_the_page_furniture_out():
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a>Menu</a></nav><div class="ad">buy this now</div>'
        "<article><h1>Head &amp; line</h1><p>First <b>bo</b>ld\n words.<p>Second one &eacute;.</article><footer>&copy; us</footer></body>"
    )
    weights = learn_weights([page] * 3)
    assert main_text(page, weights) == "Head & line First bold words. Second one é."
    unlabelled = page.replace("<article>", "<div>").replace("</article>", "</div>")
    assert main_text(unlabelled, weights) == "Head & line First bold words. Second one é."
    assert main_text(None, weights) == main_text("<nav>Menu</nav>", weights) == ""


def test_articles_keep_what_stands_around_an_advert_and_short_lists():
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    menu = "<nav><ul>" + "<li><a>Menu</a></li>" * 6 + "</ul></nav>"
    page = f'<html><body>{menu}<div class="ad">{words("ad", 9)}</div><article><p>{words("text", 300)}</p></article><footer>us</footer></body></html>'
    weights = learn_weights([page] * 500)
    advert = f'<div class="advert"><ul>{"<li><a>buy this</a></li>" * 60}</ul></div>'
    items = [f"item{k} here" for k in range(20)]
    listed = "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
    for tag in ("article", "div"):
        found = main_text(f"<body>{menu}<{tag}><p>{words('lead', 40)}</p>{advert}<p>{words('rest', 60)}</p>{listed}</{tag}></body>", weights)
        assert found == " ".join([words("lead", 40), words("rest", 60), *items])
    plain = "<ul>" + "<li><a>Menu</a></li>" * 6 + "</ul>"
    for tag in ("article", "div"):
        assert main_text(f"<body>{plain}<{tag}><p>{words('text', 9)}</p></{tag}>{plain}</body>", weights) == words("text", 9)
    assert main_text("<article><p>Sources<ul><li><a>One</a><li><a>Two</a></ul></article>", weights) == "Sources One Two"


def test_asides_end_where_their_end_tag_is_left_out():
    weights = learn_weights([f"<html><body><div><article><p>{'text ' * 50}</article></div></body></html>"] * 9)
    for page, text in (
        ('<p class="notice">old<p>New text', "New text"),
        ('<div><p class="notice">old</div>New text', "New text"),
        ('<p>One<ul><li class="ad">buy<li>two</ul>three', "One two three"),
        ('<p>One<ul><li class="ad">buy<ul><li>more</ul>now</ul>three', "One three"),
        ('<table><tr><td class="ad">buy<table><tr><td>more</table>now<td>One<tr><td>two</table>three', "One two three"),
        ('<p>One<dl><dt class="ad">buy<dd>two</dl>', "One two"),
        ('<p>One <a class="promo"><div>buy</a>two</div>', "One two"),
        ('<p class="notice">old <b>old</b> old</i> old<h2>New</h2>text', "New text"),
        ('<form id="page"><nav>Menu</nav><p>All text of<p>this page</form>', "All text of this page"),
        ("<main><form><p>All text of<p>this page</form></main>", "All text of this page"),
        ("<p>Some text of this page<form>Your name</form>", "Some text of this page"),
        ("<article>Text</article><form>Your name and your address</form>", "Text"),
    ):
        for tag in ("article", "div"):
            assert main_text(page, weights) == text, page
            if "<form" not in page:
                assert main_text(f"<body><{tag}>{page}</{tag}></body>", weights) == text, page


def test_preferences_share_the_longest_common_prefix(spark):
    both = [(0, "system", "be kind"), (1, "user", "hi")]
    rows = [(1, side, *t) for side in (True, False) for t in both] + [(1, True, 2, "assistant", "hello"), (1, False, 2, "assistant", "no"), (1, False, 3, "user", None)]
    rows += [(2, True, 0, None, "alone"), (3, True, 0, "user", "same"), (3, False, 0, "user", "same"), (3, False, 0, "user", "same"), (None, True, 0, "user", "x")]
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string")).collect()}
    assert got[1].prompt == "<|system|>\nbe kind\n<|user|>\nhi\n" and got[1].prompt_turns == 2
    assert got[1].chosen == "<|assistant|>\nhello\n" and got[1].rejected == "<|assistant|>\nno\n<|user|>\n\n"
    assert [tuple(s) for s in got[1].chosen_segments] == [("<|assistant|>\n", 0), ("hello\n", 1)]
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == ("", "<|user|>\nalone\n", "")
    assert (got[3].prompt_turns, got[3].chosen, got[3].rejected) == (1, "", "") and set(got) == {1, 2, 3}


def test_preferences_keep_all_turns_that_share_a_number(spark):
    # These turns are made up for the test.
    turns = [(0, "user", "hi"), (0, "user", None), (0, "user", "hi"), (0, None, "hi"), (0, "system", "be kind"), (1, "assistant", "hello")]
    rows = [(1, side, *t) for side in (True, False) for t in turns] + [(1, False, 1, "assistant", "no")]
    (got,) = format_preferences(spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string")).collect()
    assert got.prompt == "<|system|>\nbe kind\n<|user|>\n\n<|user|>\nhi\n<|assistant|>\nhello\n"
    assert (got.prompt_turns, got.chosen, got.rejected) == (4, "", "<|assistant|>\nno\n")


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (remove_repeats(none), near_duplicates(none), pack(none, path), assign_shards(none)):
        assert result.count() == 0


def test_columns_named_like_those_of_the_operators(spark):
    """Other columns pass through repeats, whatever their names; a row without an id has no class."""
    rows = [(1, "a b c d e", "x", 1, 1), (2, "a b c d e", "y", 2, 2), (None, "a b c d e", "z", 3, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _bucket string, _id int, bucket int")
    got = remove_repeats(docs, window=3).orderBy("bucket").collect()
    assert [(r.doc_id, r._bucket, r._id, r.bucket, r.n_removed) for r in got] == [(1, "x", 1, 1, 0), (2, "y", 2, 2, 5), (None, "z", 3, 3, 0)]
    classes = near_duplicates(docs).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in classes} == {(1, 1, True), (2, 1, False), (None, None, False)}


def test_top_k_of_very_large_components(spark):
    """Products within 64 bits are exact; those beyond count as the largest."""
    vectors = spark.createDataFrame([(1, [1e9, 0.5]), (2, [-1e9, 1.0]), (3, [0.25, 1.0]), (4, [1e300, 0.0]), (5, [1e300, 1.0])], "id long, vector array<double>")
    found = {(r.query_id, r.id): r.score for r in top_k(vectors, vectors, k=4, scale=64).collect()}
    assert found[1, 3] == 64 * 10**9 * 16 + 32 * 64 and found[3, 2] == -64 * 10**9 * 16 + 64 * 64
    assert found[4, 5] == 2**63 - 1 and len(found) == 20


@pytest.mark.parametrize("toxic", [lambda a, b: a == b, lambda a, b: a != b])
def test_toxicity_learns_words_that_tell_only_together(spark, toxic):
    """The words are made up; each is as common in toxic texts as in others."""
    draw = np.random.RandomState(5)
    rows = []
    for i in range(4000):
        a, b = draw.randint(0, 2, 2)
        words = [f"w{x}" for x in draw.randint(0, 300, 20)] + ["alpha"] * a + ["omega"] * b
        rows.append((i, " ".join(draw.permutation(words)), int(toxic(a, b))))
    table = spark.createDataFrame(rows, "id long, text string, label int")
    model = toxicity.learn(table.select("id", "text"), table.select("id", "label"))
    scored = toxicity.score_toxicity(table.select("id", "text"), model).join(table, "id").where(held_out(F.col("id")))
    assert scored.where("predicted = label").count() > 0.9 * scored.count()
