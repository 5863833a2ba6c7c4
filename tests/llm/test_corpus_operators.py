"""Operators that compare rows with each other, against brute force.  All rows are made up for the tests."""

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tracksight.llm import mixing, repeats, simhash, url_filter, vector_search
from tracksight.llm.components import connected_components


def test_components_reach_the_smallest_node(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (41, 50), (7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(31)}, 40: 40, 41: 40, 50: 40}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_fingerprint_links_lose_no_pair_in_long_lists(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 3))) for b in base[:20] for _ in range(5)}
    prints |= {base[0] ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)} | set(base)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    got = collections.defaultdict(set)
    for node, group in connected_components(links).collect():
        got[group].add(node)
    parent = {p: p for p in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in signed:
        for b in signed:
            if ((a ^ b) % 2**64).bit_count() <= 2:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    want = collections.defaultdict(set)
    for p in signed:
        want[root(p)].add(p)
    assert dict(got) == {k: v for k, v in want.items() if len(v) > 1}


def brute_cut(texts):
    raw = {i: (t or "").encode() for i, t in texts}
    seen = collections.Counter(b[p:p + 200] for b in raw.values() for p in range(len(b) - 199))
    out = {}
    for i, b in raw.items():
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 199):
            if seen[b[p:p + 200]] > 1:
                gone[p:p + 200] = True
        out[i] = bytes(np.frombuffer(b, np.uint8)[~gone])
    return out


def passage_texts():
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdeé ", k=n))
    shared = [noise(n) for n in (150, 199, 200, 201, 260, 900)]
    texts = [(i, noise(rng.randint(0, 150)) + rng.choice(shared) + noise(rng.randint(0, 150))) for i in range(60)]
    return texts + [(100, None), (101, ""), (102, "z" * 500), (103, "ab" * 150), (104, texts[0][1]), (105, noise(199))]


def test_repeated_passages_are_exact_to_the_byte(spark):
    texts = passage_texts()
    df = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, n_spans int")
    got = {r["doc_id"]: bytes(r["kept_bytes"]) for r in repeats.cut_repeats(df).collect()}
    assert got == brute_cut(texts)
    kept = repeats.remove_repeats(df)
    assert kept.columns == df.columns and kept.where("doc_id = 100").first()["text"] is None
    assert repeats.cut_repeats(df.limit(0)).collect() == []


def test_texts_are_cut_and_decoded_in_one_python_pass(spark):
    df = spark.createDataFrame([(1, "x" * 300), (2, "y" + "x" * 300)], "doc_id long, text string")
    passes = [rows._jdf.queryExecution().executedPlan().toString().count("MapInArrow")
              for rows in (repeats.remove_repeats(df), repeats.cut_repeats(df))]
    assert passes[0] == passes[1] > 0


def test_passages_with_many_surroundings_are_exact_too(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MERGED_ROWS", 3)
    texts = passage_texts()
    got = {r["doc_id"]: bytes(r["kept_bytes"])
           for r in repeats.cut_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == brute_cut(texts)


def test_neighbours_of_small_and_tied_tables(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 10)))]
    vectors += [(1000 + i, [1.0] * 10) for i in range(8)]
    vectors += [(2000, None), (2001, [0.0] * 10), (2002, [float("nan")] * 10), (2003, [1.0, None]), (2004, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in vector_search.nearest_neighbours(df, df).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    sound = [(i, np.array(v)) for i, v in vectors[:308]]
    ids, x = np.array([i for i, _ in sound]), np.stack([v / np.linalg.norm(v) for _, v in sound])
    hits = 0
    for i, v in zip(ids, x):
        score = np.where(ids == i, -2, np.round(x @ v, 12))
        hits += len(set(ids[np.lexsort((ids, -score))[:5]]) & set(got[i]))
    assert hits / (5 * len(ids)) >= 0.9
    assert got[1007] == [1000, 1001, 1002, 1003, 1004]
    assert not set(got) & {2000, 2001, 2002, 2003, 2004}
    few = df.where("vec_id < 4")
    assert vector_search.nearest_neighbours(few, few).count() == 12


def test_mix_stays_within_one_block_of_its_weights(spark):
    many = {f"s{i}": 0.7 / 1200 for i in range(1200)}
    for weights, count in (({"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05, "e": 0.001}, 3000), ({"hot": 0.3} | many, 4000)):
        share = {s: w / sum(weights.values()) for s, w in weights.items()}
        slots = mixing.fair_slots(weights, {s: int(count * w) + 2 for s, w in share.items()})
        assert sorted(s for own in slots.values() for s in own)[:count] == list(range(count))
        for source, own in slots.items():
            done = np.cumsum(np.isin(np.arange(count), own))
            assert np.abs(done - share[source] * np.arange(1, count + 1)).max() < 1 + 1e-9
    last = mixing.fair_slots({"a": 1, "b": 0}, {"a": 3, "b": 2})
    assert list(last["a"]) == [0, 1, 2] and list(last["b"]) == [3, 4]
    docs = spark.createDataFrame([(i, "t" * 10, "a" if i % 3 else None) for i in range(90)] + [(None, None, "b")],
                                 "doc_id long, text string, source string")
    out = mixing.schedule(docs, {"a": 2, "": 1}, block_chars=50)
    assert out.count() == 91 and out.where("mix_slot is null or mix_block is null").count() == 0
    taken = out.groupBy("mix_slot").agg(F.countDistinct("source").alias("n")).agg(F.max("n")).first()[0]
    assert taken <= 1
    ordered = mixing.in_mix_order(docs)
    assert ordered.columns == docs.columns and ordered.count() == 91
    assert mixing.in_mix_order(docs.limit(0)).count() == 0


def test_mix_keeps_its_weights_in_characters(spark):
    block, weights = 2_000, {"a": 0.5, "b": 0.3, "c": 0.2}
    rows = [(i, "x" * (i * i % 97 if i % 50 else 900), "aabac"[i % 5]) for i in range(6_000)]
    out = mixing.schedule(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights, block_chars=block)
    taken = out.groupBy("source", "mix_slot").agg(F.sum(F.length("text")).alias("n")).toPandas()
    common = int(taken.groupby("source").mix_slot.max().min())  # until the first source runs out
    assert out.count() == 6_000 and common > 80
    for source, own in taken.groupby("source"):
        text = np.bincount(own.mix_slot, own.n, int(taken.mix_slot.max()) + 1).cumsum()[:common]
        off = np.abs(text - weights[source] * block * np.arange(1, common + 1)).max()
        assert off < block + 900 + block / 4


def test_token_ids_carry_the_mix(spark, tmp_path, monkeypatch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(mixing.schedule, "__defaults__", (*mixing.schedule.__defaults__[:-1], 100))
    docs = spark.createDataFrame([(i, "word " * (1 + i % 40), "abc"[i % 7 % 3]) for i in range(400)],
                                 "doc_id long, text string, source string")
    want = {r["doc_id"]: r["mix_slot"] for r in mixing.schedule(docs).collect()}
    assert len(set(want.values())) > 100
    docs.repartition(6).write.parquet(f"{tmp_path}/docs")
    corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/docs"), "").write.parquet(f"{tmp_path}/ids")
    got = spark.read.parquet(f"{tmp_path}/ids").collect()
    assert {r["doc_id"]: r["mix_slot"] for r in got} == want


def test_repeated_rows_stay_once_and_keep_their_text(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (3, texts[1]), (4, texts[2]), (4, texts[3]), (None, "x"), (3, texts[1])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_per_group(df)
    want = [(1, texts[0]), (2, texts[1]), (4, texts[2]), (4, texts[3]), (None, "x")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, repeats.remove_repeats(kept).collect()), key=str) == sorted(want, key=str)


def test_url_rules_and_aliases(spark):
    rule = url_filter.Rule
    rules = [rule("net", "/", "block"), rule("ok.net", "/en/", "allow"), rule("com", "/bad/", "block")]
    link = "<link rel='canonical' href='{}'>"
    pages = [(1, "HTTP://A.Ok.NET/en/x?q", None), (2, "http://ok.net/de", None), (3, "http://notnet/x", None), (4, None, None),
             (5, "no scheme", None), (6, "http://x.org/1", link.format("http://y.com/bad/1")),
             (7, "https://x.org/2#top", link.format("http://z.net/")), (8, "http://x.org/3", link.format("http://ok.net/en/3")),
             (9, "http://x.org/4", link.format("http://ok.net/en/3")), (10, "http://z.net/", "<meta http-equiv=refresh content='0;url=/en'>")]
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in url_filter.judge_urls(df, rules, url_filter.page_aliases(df)).collect()}
    assert got[1] == ("a.ok.net", "/en/x", "ok.net/en/", "allow") and got[2] == ("ok.net", "/de", "net/", "block")
    assert got[3][2:] == (None, "allow") and got[4] == got[5] == ("", "", None, "allow")
    assert got[6][3] == got[7][3] == "block" and got[8][3] == got[9][3] == "allow"


def test_aliases_of_every_spelling(spark):
    link, forward = "<link rel=canonical href='{}'>", '<meta http-equiv="refresh" content="0; url={}">'
    cases = [
        (forward.format("next.html"), "http://a.org/x/next.html"), (link.format("?id=2"), "http://a.org/x/y?id=2"),
        (link.format("/p?a=1&amp;b=2&#38;c=&#xe9;"), "http://a.org/p?a=1&b=2&c=\u00e9"), (forward.format("'/q'"), "http://a.org/q"),
        ("<LINK REL='CANONICAL' HREF='HTTP://B.org/1'>", "HTTP://B.org/1"), (link.format("../../z/./w/.."), "http://a.org/z/"),
        (link.format("r?to=http://c.org/"), "http://a.org/x/r?to=http://c.org/"), (link.format("mailto:a"), None), (link.format("#top"), None)]
    start = "http://a.org/x/y?q=/1/2#"
    df = spark.createDataFrame([(f"{start}{i}", html) for i, (html, _) in enumerate(cases)], "url string, html string")
    assert dict(url_filter.page_aliases(df).collect()) == {f"{start}{i}": to for i, (_, to) in enumerate(cases) if to}
    bare = spark.createDataFrame([("http://a.org", link.format("n"))], "url string, html string")
    assert url_filter.page_aliases(bare).first()["to_url"] == "http://a.org/n"


def test_a_blocked_alias_leaves_pages_without_a_host_alone(spark):
    rules = [url_filter.Rule("bad.example", "/", "block")]
    link = '<link rel="canonical" href="http://bad.example/x">'
    pages = spark.createDataFrame([(1, None, link), (2, "no scheme", link), (3, None, ""), (4, "http://ok.example/", link),
                                   (5, "://", link)], "page_id int, url string, html string")
    got = url_filter.judge_urls(pages, rules, url_filter.page_aliases(pages)).select("page_id", "verdict").collect()
    assert dict(got) == {1: "allow", 2: "allow", 3: "allow", 4: "block", 5: "allow"}


def test_pipeline_keeps_texts_columns_and_names_languages(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(8)
    speak = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))
    tongues = {"aa": ["ba", "ko", "ti"], "bb": ["schu", "ng", "\u00f6"]}
    rows = [(i, speak(tongues[lang]), lang if i % 10 else None, "s", 7, 5, "x", 9.0) for i, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(90, rows[0][1], "aa", "s", 7, 5, "x", 9.0), (91, "12 34", "aa", "s", 7, 5, "x", 9.0), (92, None, None, None, 7, 5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_spans int, mix_slot int, lang_pred string, score double")
    folder = tmp_path / "data"
    docs.write.parquet(str(folder / "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(folder)).checkpoint()
        assert kept.columns == docs.columns
    got = {r["doc_id"]: r for r in kept.collect()}
    assert sorted(got) == list(range(60))
    assert all(r["lang"] == "ab"[i % 2] * 2 and r["text"] == rows[i][1] for i, r in got.items())
    assert all((r["n_spans"], r["mix_slot"], r["lang_pred"], r["score"]) == (7, 5, "x", 9.0) for r in got.values())
    tokens = corpus_pipeline.run(spark, str(folder)).collect()
    assert sorted(r["doc_id"] for r in tokens) == list(range(60)) and all(r["token_ids"] for r in tokens)
    assert [r["mix_slot"] for r in tokens] == sorted(r["mix_slot"] for r in tokens)
