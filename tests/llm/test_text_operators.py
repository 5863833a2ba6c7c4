"""Operators on one text at a time, against plain Python versions.  All texts are made up for the tests."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracksight.llm import bpe, html_extract, language_id, quality, textbytes, toxicity
from tracksight.llm.simhash import add_fingerprints

ODD = [None, "", " \n\t", "a", "é", "x" * 70_000, "one two three\none two three\n\none two three", "12 34 !?", "\U0001f600 z"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_piece(texts, fn):
    data, offsets = textbytes.utf8(pa.array(texts, pa.string()))
    return [fn(data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i]) for i, j in textbytes.pieces(offsets, 5000)]


def tokenizer_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_equal_the_public_library_and_decode_back(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer_file()
    rng = random.Random(3)
    signs = "abst relmd''  \n\t\r\xa0éñ中१½²_-!?<|>"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(500)]
    texts += [t or "" for t in ODD] + ["a<|endoftext|>  <|endoftext|> 's", "it's we're  'll 's\n's ''s"]
    df = bpe.encode_texts(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string"), path)
    rows = sorted(bpe.decode_texts(df, path).collect())
    library = tokenizers.Tokenizer.from_file(path)
    want = library.encode_batch(texts, add_special_tokens=False)
    assert [list(r["token_ids"]) for r in rows] == [e.ids for e in want]
    assert [r["decoded"] for r in rows] == texts


def test_null_text_has_no_tokens_and_clashing_column_gives_way(spark):
    df = spark.createDataFrame([(None, 5)], "text string, token_ids int")
    assert bpe.encode_texts(df, tokenizer_file()).collect() == [(None, [])]
    assert bpe.encode_texts(df.limit(0), tokenizer_file()).collect() == []


def test_quality_counts_match_plain_counting():
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice(["a ", "b ", "é* ", "\n", " | ", "a b c "]) for _ in range(rng.randint(0, 80)))
                   for _ in range(300)]
    parts = by_piece(texts, quality.text_counts)
    got = list(zip(*(np.concatenate([p[k] for p in parts]).tolist() for k in parts[0])))
    for text, counts in zip(texts, got):
        text = text or ""
        found, seen, doubled = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                doubled += line in seen
                seen.add(line)
        windows = list(zip(found, found[1:], found[2:]))
        times = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        assert counts == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), doubled, len(covered))


def test_forward_backward_matches_step_by_step_recursion():
    rng = np.random.default_rng(0)
    potentials, transition = rng.random((230, 3)) + 0.1, rng.random((3, 3)) + 0.1
    bounds = np.array([0, 0, 3, 60, 60, 230])
    got, expected = language_id.forward_backward(potentials, transition, bounds, with_transitions=True)
    total = np.zeros((3, 3))
    for i, j in zip(bounds[:-1], bounds[1:]):
        ahead = [np.ones(3)]
        for t in range(i, j):
            state = (ahead[-1] @ transition) * potentials[t]
            ahead.append(state / state.sum())
        back = np.ones(3)
        for t in range(j - 1, i - 1, -1):
            state = ahead[t - i + 1] * back
            assert np.allclose(state / state.sum(), got[t])
            pair = np.outer(ahead[t - i], potentials[t] * back) * transition
            total += pair / pair.sum()
            back = transition @ (potentials[t] * back)
            back /= back.sum()
    assert np.allclose(total, expected)


def speak(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    tongues = {"aa": ["ba", "ko", "ti"], "bb": ["schu", "ng", "ö"], "cc": ["eau", "ti", "x"]}
    docs = [(i, speak(rng, tongues[lang], 40), lang) for i, lang in enumerate(list(tongues) * 40)]
    model = language_id.fit_on_documents(spark.createDataFrame(docs[:90], "doc_id long, text string, lang string"))
    rows = docs[90:] + [(1000 + i, t, None) for i, t in enumerate(ODD)]
    got = {r["doc_id"]: r for r in language_id.identify_language(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in docs[90:])
    assert all((got[1000 + i]["lang_pred"] == "und") == (not t or not any(map(str.isalpha, t))) for i, t in enumerate(ODD))
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_toxicity_of_held_out_texts():
    rng = random.Random(2)
    marked = [(speak(rng, ["ba", "ko", "ti", "re"], 30), i % 2) for i in range(400)]
    texts = [t + (" vorbax" if y else "") for t, y in marked]
    model = toxicity.fit(pa.array(texts[:300]), np.array([y for _, y in marked[:300]]))
    scores = np.concatenate(by_piece(texts[300:], model.scores))
    assert ((scores >= 0.5) == np.array([y == 1 for _, y in marked[300:]])).all()
    odd = np.concatenate(by_piece(ODD, model.scores))
    assert ((odd >= 0) & (odd <= 1)).all()


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    import xxhash
    texts = ODD + ["A b C d", "a B c D", "one two"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    for i, text, got in sorted(add_fingerprints(df).collect()):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got % 2**64 == want


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<html><title>t</title><nav><a>menu</a></nav><div class='ad'>buy</div><p>notice {0}</p><article><h1>H&amp;M {0}</h1>"
            "<p>first {0}<br>line {0}<p> second\n {0} <script>x('</p>')</script><div class=comments><p>me too</p></div></article>"
            "<footer>f</footer>")
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(12)] + [(20, None, None), (21, "u", ""), (22, "u", "bare &lt;")]
    got = dict(html_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).select("page_id", "text").collect())
    assert got[3] == "H&M 3\n\nfirst 3 line 3\n\nsecond 3"
    assert (got[20], got[21], got[22]) == ("", "", "bare <")


def main_texts(spark, rows):
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id int, url string, html string")
    return [r["text"] for r in html_extract.extract_main_text(df).orderBy("page_id").collect()]


def test_repeated_blocks_are_template_wherever_they_stand(spark):
    page = "<div>own {0}</div>{1}<p>more {0} <b>and</b> so on</p>{1}"
    got = main_texts(spark, [("http://h.example/", page.format(i, "<div>All rights kept</div>" * (i % 4 > 0))) for i in range(12)])
    assert got == [f"own {i}\n\nmore {i} and so on" for i in range(12)]


def test_class_words_and_open_elements_lose_no_article():
    text = lambda page: html_extract.main_text(page, frozenset())
    for wrapper in ("layout has-sidebar", "no-sidebar", "sidebar-right", "comments-open"):
        assert text(f"<a>skip</a><div class='{wrapper}'><article><p>one<p>two</article><div class=ad>buy</div></div>") == "one\n\ntwo"
        assert text(f"<div class='{wrapper}'><p>one<p>two<div class=ad>buy</div></div>") == "one\n\ntwo"
    assert text("<p class=share>share<p>one<p class='notice'>note<div>two</div>") == "one\n\ntwo"
    assert text("<ul><li class=ad>buy<li>one</ul><dl><dt class=ad>buy<dd>two</dl><table><tr><td class=ad>buy<td>three</table>four") == (
        "one\n\ntwo\n\nthree\n\nfour")
    assert text("<div><p class=share>share</div>one") == "one"
    assert text("<div>a long enough post</div><div class=comments><article>me too</article></div>") == "a long enough post"


def test_copied_pages_keep_their_article(spark):
    page = "<title>{}</title><p>first<p>second"
    assert main_texts(spark, [(f"http://h.example/{i}", page.format(i % 3)) for i in range(12)]) == ["first\n\nsecond"] * 12


def test_odd_pages_and_small_hosts_keep_the_template(spark):
    page = "<p>own {}<p>All rights kept"
    rows = [("http://h.example/", page.format(i)) for i in range(12)] + [("http://h.example/", x) for x in [None, "", "<p>error"] * 5]
    got = main_texts(spark, rows + [("http://small.example/", page.format(i)) for i in range(4)])
    assert got == [f"own {i}" for i in range(12)] + ["", "", "error"] * 5 + [f"own {i}" for i in range(4)]


def test_articles_keep_headings_and_names_that_only_look_like_adverts(spark):
    page = ("<div>All rights kept</div><article><h2>Method</h2><p>own {0}</p><h2 class='share-price'>Results</h2>"
            "<section class='related-work'>cited</section><p><a title=\"5 > 3\">link</a></p><div class='share-buttons'>post it</div></article>")
    got = main_texts(spark, [("http://h.example/", page.format(i)) for i in range(6)])
    assert got == [f"Method\n\nown {i}\n\nResults\n\ncited\n\nlink" for i in range(6)]


def test_template_needs_tokens_that_occur_together(spark):
    # "Contents" always stands in its own section; "maybe" is a word that some pages use, in varying numbers.
    page = "<section>Contents</section><p>own {0}</p>{1}"
    got = main_texts(spark, [("http://h.example/", page.format(i, "<p>maybe</p>" * (i % 3))) for i in range(12)])
    assert got == ["\n\n".join([f"own {i}", *["maybe"] * (i % 3)]) for i in range(12)]


def patterned(order):
    """A word of two letters whose polynomial sums modulo a power of two agree with those of its opposite."""
    word = "a"
    while len(word) < 2048:
        word += word.translate({97: "b", 98: "a"})
    return word if order else word.translate({97: "b", 98: "a"})


def test_long_regular_texts_are_told_apart():
    lines = f"{patterned(0)}\n{patterned(1)}\n{patterned(0)}"
    assert by_piece([lines], quality.text_counts)[0]["n_dup_lines"].tolist() == [1]
    path = tokenizer_file()
    encode = bpe.encoder(bpe.load_vocabulary(path))
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    texts = [f"{patterned(0)} {patterned(1)}"]
    assert [ids for (column,) in by_piece(texts, encode) for ids in column.to_pylist()] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_empty_tables_and_missing_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, label int")
    model = toxicity.fit_on_documents(none, none)
    assert toxicity.score_toxicity(none, model).count() == 0
    some = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    assert [r["score"] for r in toxicity.score_toxicity(some, model).collect()] == [0.25, 0.25]
    assert language_id.identify_language(none.drop("label"), language_id.fit_on_documents(none)).count() == 0
    assert quality.judge_quality(some.limit(0), quality.fit_target(some.limit(0), some.limit(0))).count() == 0
    assert main_texts(spark, [(None, None)]) == [""]
    assert add_fingerprints(none).count() == 0


def test_quality_target_learns_from_every_trusted_document(spark):
    """Made-up texts: 4,500 trusted documents, each with a word of its own."""
    documents = spark.range(4_500).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"))
    model = quality.fit_target(documents, documents)
    scores = quality.judge_quality(documents, model).select("doc_id", "target_score", (F.xxhash64("doc_id") % 2 == 0).alias("known")).toPandas()
    unseen = scores[~scores.known].target_score
    low, middle = np.quantile(unseen, [quality.TRUSTED_LOSS, 0.5])
    assert model.threshold == pytest.approx(low - 0.5 * (middle - low), abs=1e-12)
    assert (scores[scores.known].target_score > 0).mean() > 0.95


def test_texts_are_filtered_before_they_are_shuffled(spark, monkeypatch, capsys):
    """Made-up texts: no trusted document is lost before the join, and nearly all others are."""
    plans = {}

    def planned(df, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        return textbytes.written(df, name)

    monkeypatch.setattr(quality, "written", planned)
    documents = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"))
    trusted = documents.where("doc_id % 10 = 3").select("doc_id")
    likely = {r.doc_id for r in quality._likely_among(documents, trusted.union(trusted)).collect()}
    assert likely >= set(range(3, 20_000, 10)) and len(likely) < 2_100
    quality.fit_target(documents, trusted)
    plan = plans["trusted_texts"]
    # Plans list a step before its input: the texts pass the filter first, then the exchange of the join.
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(doc_id") < plan.index("BroadcastHashJoin")
