"""Corpus operators on small made-up rows, against brute force, round trips and held-out rows."""

import json
import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderflow.llm import decontaminate, grammar, language, models, neighbours, ngram_join, packing, quality, reputation, warc
from orderflow.llm.html_text import main_text
from orderflow.llm.tokens import TokenizerFile, encoded
from orderflow.llm.words import character_grams

WORDS = [a + b for a in "ba ke li mo nu pra sti wo".split() for b in "ra ten lo mis ga von ek".split()]


def texts(n, low=5, high=60, seed=1):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(low, high))) for _ in range(n)]


def documents(spark, found):
    """The texts with ids from 0, and an extra column whose name clashes with inner ones."""
    return spark.createDataFrame([(i, x, "kept") for i, x in enumerate(found)], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def tokenizer(spark):
    return TokenizerFile(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def expected_ids(tokenizer, found):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer.shared.value)
    return [library.encode(x or "", add_special_tokens=False).ids + [1] for x in found]


ODD = [None, "", "  \n", "don't \"stop\" <|endoftext|>", "é́x 漢字 10,000.", "word " * 5000]


def test_main_text_keeps_the_article_alone():
    page = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">Menu</a></nav>'
            '<div class="cookie-notice">We use cookies.</div><article><h1>A  title</h1><p>First &amp; <b>bold</b>text\n of some length.'
            '<p>Short.</p><form>Name</form><div id="comments"><p>I disagree.</p></div></article><footer>&copy; us</footer>')
    assert main_text(page) == "A title\nFirst & boldtext of some length.\nShort."
    assert [main_text(x) for x in (None, "", "<p>", "<!-- x", "a <b")] == ["", "", "", "", "a"]


def test_main_text_survives_wrappers_named_after_their_side_parts():
    story = "".join(f"<p>Sentence {i} of a story that is long enough to be read.</p>" for i in range(6))
    whole = "\n".join(f"Sentence {i} of a story that is long enough to be read." for i in range(6))
    side = '<div class="sidebar"><p>Ten things that you did not know about ships and their crews.</p></div>'
    form = '<form><p>Write to us about this page, we read all of it every day.</p><input name="q"></form>'
    comments = '<div class="comment-list">' + "<p>I do not agree with a word of this long text at all.</p>" * 99 + "</div>"
    for name in ("layout has-sidebar", "post comments-open", "content ad-free"):
        assert main_text(f'<body><div class="{name}">{story}{side}{form}</div></body>') == whole
        assert main_text(f'<body><div class="{name}"><article>{story}</article>{comments}{side}</div></body>') == whole
    assert main_text(f"<body><form>{story}{side}</form></body>") == whole
    assert main_text(f"<body><form><nav>Menu</nav><article>{story}</article></form></body>") == whole
    assert main_text(f'<body>{story}<article class="comment"><p>{"I never read such a long text before. " * 9}</p></article></body>') == whole
    assert main_text(f'<body><article class="post comments-open">{story}</article>{comments}</body>') == whole
    assert main_text(f"<body>{side}</body>") == ""


def test_main_text_is_where_the_dense_lines_are():
    body = texts(6, 30, 60, seed=20)
    text = "<div><h2>A title</h2>" + "".join(f"<p>{x}</p>" for x in body) + "</div>"
    teaser = "<article><h3>Next</h3><p>Another story that has a short paragraph of its own.</p></article>"
    whole = "\n".join(["A title", *body])
    assert main_text(f"<body>{text}{teaser}</body>") == main_text(f"<body>{teaser}{text}</body>") == whole
    # The other way round the article is the main text, and short articles beside long ones stay.
    article = text.replace("div>", "article>")
    assert main_text(f"<body>{article}<div><p>Printed on paper.</p></div></body>") == whole
    assert main_text(f"<body>{article}{teaser}</body>").startswith(whole + "\nNext\nAnother story")


def test_token_file_round_trip(spark, tokenizer, tmp_path):
    found = texts(300) + ODD
    grammar.write_token_file(documents(spark, found).repartition(3), tokenizer, str(tmp_path / "f"))
    rows = grammar.read_token_file(spark, str(tmp_path / "f")).orderBy("doc_id").collect()
    want = expected_ids(tokenizer, found)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0, *map(len, want)])[:-1].tolist()


def encoded_ids(tokenizer, found):
    batch = pa.record_batch({"doc_id": pa.array(range(len(found)), pa.int64()), "text": pa.array(found, pa.string())})
    return [ids[a:b].tolist() for _, ids, bounds in encoded(iter([batch]), tokenizer) for a, b in pairwise(bounds)]


def test_spellings_of_a_word_are_encoded_once(spark):
    own = TokenizerFile(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), kept_words=1000)
    found = ["Word word WORD word, Word. word!?"]
    assert encoded_ids(own, found) == expected_ids(own, found)
    assert len(own.encoder().table.rows) == len(["word", ",", ".", "!?"])


@pytest.mark.parametrize("changes", [{}, {"normalizer": {"type": "NFC"}}])
def test_words_keep_the_ids_that_the_whole_text_gives(tokenizer, spark, tmp_path, changes):
    # Made up for the test: accents that join small letters alone, signs in a row, apostrophes and special tokens.
    odd = ["H\u0331 h\u0331 T\u0308, J\u030c.", "a=\u0338b x…, 'S,'s don't, DON'T! .'s", "3×,4÷. é,É;", "\u212a, Σσς. İi",
           "★, a★b", "", "A", ","]
    special = ["x<|startoftext|>Y, <|STARTOFTEXT|>", "Y, <|EndOfText|>."]
    (tmp_path / "t.json").write_text(json.dumps(json.loads(tokenizer.shared.value) | changes), encoding="utf-8")
    own = TokenizerFile(spark, tmp_path / "t.json", kept_words=2000)
    for found in (odd, odd + special, odd):
        assert encoded_ids(own, found) == expected_ids(own, found)


def test_grammar_shrinks_repetition_and_restores_it():
    ids = np.array([5, 6, 7, 5, 6, 9, 9, 9, 1] * 400, dtype=np.uint32)
    symbols, rules = grammar.compress(ids, 100)
    assert len(symbols) < len(ids) / 3 and not (rules == 1).any()
    assert (grammar.expand(symbols, rules, grammar.rule_lengths(rules, 100), 100) == ids).all()


def test_packing_holds_every_id_once(spark, tokenizer):
    found = texts(400, 1, 900) + ODD
    rows = packing.pack_documents(documents(spark, found).repartition(2), tokenizer).collect()
    want, sequences = expected_ids(tokenizer, found), {}
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id][r.start:r.start + r.length]
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, want))
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist() and sum(n for _, n in pieces) <= 2048


def test_near_copies_equal_brute_force(spark):
    rng, found = random.Random(3), texts(60, 20, 60)
    for base in found[:12]:
        for _ in range(6):
            words = base.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            found.append(" ".join(words).upper())
    found += ["a b", "A B", "a b c d", "x", None, "", " \n"] + [found[0]] * 20
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()) for w in ((x or "").lower().split() for x in found)]
    root = list(range(len(found)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    rows = ngram_join.similar_documents(documents(spark, found)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), r) for s, r in zip(sets, root, strict=True)]


def test_passages_are_found_despite_edits(spark):
    items = texts(20, 20, 40, seed=8)
    edited = [" ".join(w if i % 9 else "zzz" for i, w in enumerate(x.split(), 5)) for x in items]
    found = [f"{a} {b.upper()}! {a}" for a, b in zip(texts(20, seed=9), edited, strict=True)] + texts(20, seed=10) + [None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    rows = decontaminate.find_passages(documents(spark, found), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(20)}


def test_passages_do_not_depend_on_neighbouring_texts(spark):
    items = texts(10, 20, 40, seed=11)
    found = [y for x in items for y in ("ba", "", None, x.split(" ", 1)[1])]  # each without its first word
    rows = decontaminate.find_passages(documents(spark, found).coalesce(1), spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in rows) == [(4 * i + 3, i, 1) for i in range(10)]


def test_short_benchmark_items_are_found(spark):
    items, found, want = [], [], set()
    for n in range(1, 11):
        words = [f"w{n}x{i}" for i in range(n)]
        items.append((n, " ".join(words)))
        # As it is, and with each word replaced in turn, which items of eight words and more allow.
        for i, copy in enumerate([words, *(words[:i] + ["zzz"] + words[i + 1:] for i in range(n))]):
            if i == 0 or n >= 8:
                want.add((len(found), n, min(i, 1)))
            found.append(f"ba ke. {' '.join(copy).upper()}! li")
    rows = decontaminate.find_passages(documents(spark, found), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(want) and {(r.doc_id, r.item_id, r.edits) for r in rows} == want


def test_nearest_neighbours_equal_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 8)).round(2)
    vectors[200:260] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 300, 20):
        scores = (vectors[q] * vectors).sum(axis=1)
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 75 and len(found) == 75


def test_archives_name_the_original_of_repeated_pages(spark, tmp_path):
    rows = [(3, "http://a/3", "<p>x</p>\r\n\r\nWARC/1.1"), (1, None, None), (2, "http://a/2", ""), (9, "http://a/9\n", "<p>x</p>\r\n\r\nWARC/1.1")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert found == {1: ("response", None, 0), 2: ("revisit", 1, 0), 3: ("response", None, 20), 9: ("revisit", 3, 20)}


def test_archives_hold_a_record_for_every_row(spark, tmp_path):
    rows = [(None, "a", "<p>x</p>"), (None, "b", "<p>y</p>"), (5, "c", "<p>x</p>"), (5, "d", "<p>z</p>"), (5, "e", "<p>x</p>"), (7, "f", "<p>z</p>")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = sorted((r.url, r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "w")).collect())
    assert found == [("a", None, "revisit", 5), ("b", None, "response", None), ("c", 5, "response", None), ("d", 5, "response", None),
                     ("e", 5, "response", None), ("f", 7, "revisit", 5)]


def test_classifiers_on_held_out_rows(spark):
    good, bad = texts(120, seed=4), [" ".join(f"{w}!!" for w in x.split()) for x in texts(120, seed=5)]
    rows = spark.createDataFrame([(i, x, int(i < 120)) for i, x in enumerate(good + bad)] + [(998, None, 1), (999, "", None)], "doc_id long, text string, label int")
    scorer = quality.quality_scorer(spark, quality.fit_quality_model(rows.filter("doc_id % 3 > 0")))
    wrong = rows.filter("doc_id % 3 = 0 and doc_id < 240").filter((scorer("text") > 0.5) != (F.col("label") == 1))
    assert wrong.count() == 0 and rows.filter(scorer("text").isNull()).count() == 0
    langs = rows.withColumn("lang", F.when(F.col("label") == 1, "aa").otherwise("bb")).withColumn("text", F.when(F.col("label") == 1, F.col("text")).otherwise(F.translate("text", "aeo", "üöx")))
    name = language.language_scorer(spark, language.fit_language_model(langs.filter("doc_id % 3 > 0")))
    assert langs.filter("doc_id % 3 = 0 and doc_id < 240").filter(name("text")["lang_pred"] != F.col("lang")).count() == 0
    assert [r[0] for r in spark.createDataFrame([(None,), ("",), ("12 - 4",)], "text string").select(name("text")["lang_pred"]).collect()] == ["und"] * 3


def test_sample_stays_bounded_when_many_rows_share_a_text(spark):
    rows = documents(spark, ["ba ra"] * 4000 + texts(4000, seed=14))
    assert 800 < models.bounded_sample(models.with_id(rows, "text"), 1000).count() < 1200


def test_texts_in_no_learned_language_are_dropped(spark):
    known, other = texts(200, 30, 60, seed=12), [x.translate(str.maketrans("aeiou", "yøæwq")) for x in texts(20, 30, 60, seed=13)]
    odd = [known[0].upper(), f"{known[1]} 7844238401328224", "ba ra.", "12 - 4", None]
    rows = [(i, x, "aa" if i < 200 else None) for i, x in enumerate(known + odd + other)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(203))


def test_longest_rule_then_reputation(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow")]
    urls = ["http://A.example.NET/en/1?x", "http://a.example.net/de", "http://notexample.net", "ftp://bad.org/x#y", "http://good.org/", None, "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 1)] * 60 + [("good.org", 0)] * 60 + [(None, 1), ("bad.org", None)], "host string, bad int")
    rows = reputation.judge_urls(pages, outcomes, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "/de", "net/", "block"), ("notexample.net", "", None, "allow"),
        ("bad.org", "/x", None, "block"), ("good.org", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_empty_tables(spark, tokenizer, tmp_path):
    docs = documents(spark, [])
    grammar.write_token_file(docs, tokenizer, str(tmp_path / "f"))
    empty = [grammar.read_token_file(spark, str(tmp_path / "f")), packing.pack_documents(docs, tokenizer), ngram_join.similar_documents(docs),
             decontaminate.find_passages(docs, spark.createDataFrame([], "item_id long, text string")),
             reputation.judge_urls(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "host string, bad int"), [])]
    assert [x.count() for x in empty] == [0] * 5
    scorer = quality.quality_scorer(spark, quality.fit_quality_model(spark.createDataFrame([], "text string, label int")))
    assert spark.createDataFrame([("a",)], "text string").select(scorer("text")).first()[0] == 0.5


def test_long_texts_at_the_limit_of_similarity_are_linked(spark):
    rng = random.Random(8)
    passage = " ".join(f"common{i}" for i in range(60))
    found = []
    for size in (60, 300, 900, 2600):
        whole = [f"w{size}x{i}" for i in range(size)]
        for share in (0.9, 0.925, 0.95, 0.99):
            # Made-up edits: the end is replaced, which changes about one n-gram per word.
            kept = whole[:int(size * share)]
            found.append(" ".join(kept + [f"e{rng.random()}" for _ in range(size - len(kept))]))
        found += [" ".join(whole), f"{passage} " + " ".join(f"u{rng.random()}" for _ in range(size))]

    def grams(text):
        words = text.split()
        return {tuple(words[i:i + 4]) for i in range(len(words) - 3)}
    sets = [grams(x) for x in found]
    root = list(range(len(found)))
    for a in range(len(found)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(documents(spark, found), size=4, percent=85).collect()}
    assert got == dict(enumerate(root)) and len(set(root)) > 8


def test_memory_for_the_grams_of_many_words_stays_near_that_of_the_result():
    words = [b"%08d" % i for i in range(60_000)]
    tracemalloc.start()
    grams, bounds = character_grams(words, (2, 3, 4), 1 << 16)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(grams) == bounds[-1] == 60_000 * (9 + 8 + 7)
    assert peak < 20 * len(grams)
    for i in (0, 7_999, 8_000, 59_999):
        assert grams[bounds[i]:bounds[i + 1]].tolist() == character_grams(words[i:i + 1], (2, 3, 4), 1 << 16)[0].tolist()
