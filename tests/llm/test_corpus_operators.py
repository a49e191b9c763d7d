"""Corpus operators on small made-up rows, against brute force or known outcomes."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from duelstat.llm import language_id, mixing, neighbours, packing, quality, secret_scan, similar_texts, toxicity
from duelstat.llm.components import connected_components
from duelstat.llm.exact_dedup import exact_duplicates
from duelstat.llm.neighbours import nearest_vectors
from duelstat.llm.url_filter import filter_urls, rules_from_text

DOCS = "doc_id long, text string, source string, row string, node string, spans string, block string"
WORDS = [f"w{i}" for i in range(400)]


def table(spark, texts, first=1):
    """Rows with the given texts, and extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, f"s{i % 2}", "x", "x", "x", "x") for i, t in enumerate(texts, first)], DOCS)


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equal_texts_share_a_group(spark):
    long = prose(1, 3000)
    docs = table(spark, ["Same", "same", None, "", long, long.upper(), long + "x", "É", "é"])
    docs = docs.union(docs.where("doc_id = 2"))
    rows = exact_duplicates(docs, block_chars=7).collect()
    groups = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows)
    assert [g[:3] for g in groups] == [
        (1, 2, 3), (2, 2, 3), (2, 2, 3), (3, 4, 2), (4, 4, 2), (5, 6, 2), (6, 6, 2), (7, 7, 1), (8, 8, 1), (9, 9, 1),
    ]
    assert sum(g[3] for g in groups) == 6


def test_near_copies_link_as_in_brute_force(spark):
    base = prose(2, 300).split()
    texts = [None, "", "one two", "ONE  two", "one three"]
    for i in range(40):
        words = list(base)
        for at in random.Random(i).sample(range(300), i % 12):
            words[at] = f"new{i}"
        texts.append(" ".join(words))
    texts += [prose(i, 5 + i) for i in range(3, 30)]
    found = {r.doc_id: r for r in similar_texts.similar_text_groups(table(spark, texts)).collect()}
    sets = [set(s.tolist()) for s in similar_texts.shingle_sets([t or "" for t in texts])]
    parent = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 4 * len(a & b) >= 3 * len(a | b):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    assert [found[i + 1].component_id for i in range(len(texts))] == [p + 1 for p in parent]
    assert [found[i + 1].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def least_linked(texts):
    """For each text the place of the first that links lead to, comparing all pairs of sets of word sequences."""
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))})
    parent = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 4 * len(a & b) >= 3 * len(a | b):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    return parent


def test_texts_around_a_common_passage_link_as_in_brute_force(spark):
    texts = []
    for passage, own in ((50, 25), (200, 90)):
        for i in range(90):  # some hold little else, and some of the rest is shared as well
            before = prose(1000 + i % 30, i * own // 90)
            texts.append(f"{before} {prose(passage, passage)} {prose(i, i % 7)}")
    found = {r.doc_id: r.component_id for r in similar_texts.similar_text_groups(table(spark, texts)).collect()}
    expected = least_linked(texts)
    assert 10 < len(set(expected)) < len(texts)
    assert [found[i + 1] for i in range(len(texts))] == [p + 1 for p in expected]


def test_sketches_never_differ_in_more_bits_than_their_sets():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 1 << 63, 500, np.uint64)
    b = np.concatenate([a[:430], rng.integers(0, 1 << 63, 60, np.uint64)])
    apart = np.bitwise_count((similar_texts.parity_sketch(a) ^ similar_texts.parity_sketch(b)).view(np.uint64)).sum()
    assert 0 < apart <= 130


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    assert {r.node: r.component for r in found.collect()} == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 160)}}


def test_neighbours_match_brute_force_on_a_small_table(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(120, 8)).round(3)
    vectors[40:70] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (220, [0.0] * 8), (240, [float("nan")] * 8), (260, [None] * 8)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 120, 20):
        # equal vectors must score alike, whatever the order of summation
        score = {i: round(float(vectors[i] @ vectors[q]), 9) for i in range(120) if i != q}
        assert got.pop(q) == sorted(score, key=lambda i: (-score[i], i))[:20]
    assert not got


def test_no_neighbour_is_missed_on_a_larger_table(spark):
    vectors = np.random.default_rng(2).normal(size=(9000, 32))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(rows, F.col("vec_id") % 100 == 0).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    for r in found:
        score = vectors @ vectors[r.query_id]
        score[r.query_id] = -np.inf
        assert set(r.ids) == set(np.argsort(-score)[:20].tolist())
    assert len(found) == 90


def test_close_vectors_are_searched_in_small_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([1 + rng.normal(size=(600, 8)) / 1000, rng.normal(size=(600, 8))])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    compare = neighbours.largest_products

    def checked(held, ids, asking, count):
        assert held.size <= 2000 and asking.size <= 2000
        return compare(held, ids, asking, count)

    monkeypatch.setattr(neighbours, "largest_products", checked)
    found = nearest_vectors(rows, F.col("vec_id") % 4 == 0, k=5, block=1000).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    for r in found:
        score = vectors @ vectors[r.query_id]
        score[r.query_id] = -np.inf
        assert set(r.ids) == set(np.argsort(-score)[:5].tolist())
    assert len(found) == 300


def test_secrets_are_found_where_the_rules_say(spark):
    # made-up credentials
    texts = ["é Password: 'abc123x' end", "token=abc", "AKIA" + "A1B2C3D4E5F6G7H8", "x" + "0a" * 12 + "z", None, "tokens and passwords"]
    rows = secret_scan.find_secrets(table(spark, texts)).select("doc_id", secret_scan.describe_spans(F.col("spans")).alias("s")).collect()
    assert {r.doc_id: r.s for r in rows} == {1: "assign:2:20", 2: "", 3: "access:0:20", 4: "hex:1:25", 5: "", 6: ""}


def test_trigram_queries_follow_the_patterns():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert secret_scan.trigram_query("x+(abc|de?fg)") == [frozenset({"abc"}), frozenset({"def", "efg"}), frozenset({"dfg"})]


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    link = '<link rel="canonical" href="https://bad.org/x/1">'
    pages = [
        (1, "http://bad.org/x/1", ""), (2, "https://other.com/a", link), (3, "https://www.other.com/a/#top", None),
        (4, "https://good.com/1", '<link rel="canonical" href="https://bad.org/x/2">'), (5, "http://bad.org/x/2", ""),
        (6, "http://third.com/c", '<link href="https://good.com/1" rel="canonical">'), (7, None, None), (8, "no address", ""),
    ]
    rules = rules_from_text("block bad.org/x/\nallow good.com/")
    found = {r.page_id: (r.rule, r.verdict) for r in filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert found == {
        1: ("bad.org/x/", "block"), 2: (None, "block"), 3: (None, "block"), 4: ("good.com/", "allow"),
        5: ("bad.org/x/", "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"),
    }


def test_blocks_reach_aliases_by_relative_links(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://a.org/bad/1", ""), (2, "http://a.org/x/y", link.format("/bad/1")), (3, "http://a.org/x/z", link.format("../bad/./1#q")),
        (4, "https://b.org/n", link.format("//a.org/bad/1")), (5, "http://a.org/p", link.format("/q") + link.format("bad/1")),
        (6, "http://a.org/m", link.format("mailto:bad/1")), (7, "http://b.org/o", link.format("/bad/1")),
    ]
    found = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules_from_text("block a.org/bad/"))
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == {1, 2, 3, 4, 5}


def test_other_pages_of_a_site_are_no_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://bad.org/x?id=1", link.format("/view?id=1")), (2, "http://bad.org/view?id=1", ""), (3, "http://bad.org/view?id=2", ""), (4, "http://bad.org/view", ""),
        (5, "http://m.org/x", ""), (6, "http://www.org/x", ""), (7, "http://www.m.org/x", ""), (8, "http://bad.org/y?a", link.format("?id=3")), (9, "http://bad.org/y?id=3", ""),
    ]
    rules = rules_from_text("block bad.org/x\nblock www.org/x\nblock bad.org/y")
    found = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == {1, 2, 6, 8, 9}


def test_mixture_keeps_every_document_and_its_limit(spark):
    docs = table(spark, [prose(i, 50) for i in range(200)]).withColumn("source", F.when(F.col("doc_id") <= 150, "big").when(F.col("doc_id") <= 190, "small"))
    mixed = mixing.mix_sources(docs, repetition_limit=2.0).groupBy("source").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("d"))
    found = {r.source: (r.n, r.d) for r in mixed.collect()}
    assert found["big"] == (150, 150)
    assert found[None] == (20, 10)
    assert 40 < found["small"][0] < 80 and found["small"][1] == 40


def test_budget_and_entropy_set_the_mixture(spark):
    docs = table(spark, [prose(i, 10) for i in range(100)]).withColumn("source", F.when(F.col("doc_id") <= 80, "a").otherwise("b"))
    mixed = mixing.mix_sources(docs, budget=400, target_entropy=float(np.log(2)) - 1e-9).groupBy("source").count()
    # the document that reaches the budget is still taken
    assert all(r["count"] in (20, 21) for r in mixed.collect()) and mixed.count() == 2


def test_packing_restores_every_token(spark):
    texts = [None, "", "Hello, World!", "a\x1cb c\xa0d", prose(1, 900), *[prose(i, 10 * i) for i in range(1, 20)]]
    rows = packing.pack_documents(table(spark, texts), tokenizer(), capacity=256).collect()
    from tokenizers import Tokenizer
    from zlib import crc32

    encoder, places = Tokenizer.from_file(tokenizer()), {}
    for i, text in enumerate(texts, 1):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in pieces] == [
            (s, len(ids[s : s + 256]), crc32(np.array(ids[s : s + 256], "<u4").tobytes())) for s in range(0, len(ids), 256)
        ]
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for at in places.values():
        ends = np.cumsum([n for _, n in sorted(at)])
        assert [o for o, _ in sorted(at)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_words_encode_as_in_their_text():
    encoder = packing.WordEncoder(tokenizer())
    # made-up scraps of many scripts, marks and separators
    scraps = list("abzABZ012'sStTlLdD.,!?-_*&<|>()~\"\\éÉüßçİıǅȺΣσς²ª×…中я\u0301\u0307\u200b\x1c\x85\xa0\u3000\t\n  🎉\x7f\x00")
    draw = random.Random(3)
    texts = ["".join(draw.choices(scraps + ["<|endoftext|>", "'ll"], k=draw.randint(0, 12))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_local_search_empties_a_bin():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])
    bins = packing.fit_bins(lengths, 10)
    assert np.bincount(bins, lengths).max() <= 10 and bins.max() + 1 == 3


def test_swaps_consider_every_pair_of_a_bin():
    pieces, lengths = np.arange(6), np.array([1, 2, 4, 8, 16, 16])
    together = {int(lengths[p].sum()) for p in packing._pairs(pieces, lengths)}
    assert together == {int(lengths[a] + lengths[b]) for a in pieces for b in pieces[:a]}


def test_two_short_pieces_swap_for_a_longer_one():
    lengths = np.array([30, 30, 30, 4, 3, 10])
    bins = packing._local_search(lengths, np.array([0, 0, 0, 0, 0, 1]), 100)
    assert sorted(np.bincount(bins, lengths)) == [7, 100]


def test_variety_counts_the_whole_text():
    fresh, stale = [f"word{i}" for i in range(200)], ["again", "and"] * 900
    assert quality.cast_votes(" ".join(fresh))[4] == 1 and quality.cast_votes(" ".join(fresh + stale))[4] == -1


def test_maximal_passages_are_the_best_runs():
    rng = random.Random(3)
    for _ in range(200):
        hits = [(i, rng.choice([1.0, 2.0])) for i in range(30) if rng.random() < 0.3]
        found = toxicity.maximal_passages(hits, -0.75)
        scores = [dict(hits).get(i, -0.75) for i in range(30)]
        best = max((sum(scores[a:b]) for a in range(30) for b in range(a + 1, 31)), default=0)
        assert max((f[2] for f in found), default=-0.75) == pytest.approx(best)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def test_toxic_words_are_learned(spark):
    # made-up insults
    bad = [prose(i, 60) + f" {WORDS[i]} snarg {prose(i + 500, 30)} blorf" for i in range(40)]
    labelled = table(spark, bad + [prose(i, 90) for i in range(100, 300)]).withColumn("toxic", (F.col("doc_id") <= 40).cast("int"))
    model = toxicity.calibrate(toxicity.learn_odds(labelled), labelled)
    tests = table(spark, [prose(900, 50) + " snarg " + prose(901, 50), prose(902, 100), None, ""])
    scores = [r.s for r in tests.orderBy("doc_id").select(toxicity.score_passages(F.col("text"), model)["score"].alias("s")).collect()]
    assert scores[0] > 0.9 and max(scores[1:]) < 0.5


def test_labels_beyond_the_limit_are_drawn(spark):
    # made-up insults; labels may repeat, be null or belong to no document
    docs = table(spark, [prose(i, 80) + " vilescum " + prose(i + 900, 5) for i in range(1, 201)] + [prose(i, 90) for i in range(201, 601)])
    labels = docs.select("doc_id", (F.col("doc_id") <= 200).cast("int").alias("toxic"))
    odd = spark.createDataFrame([(3, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    labels = labels.union(labels.where("doc_id < 50")).union(odd)
    whole = toxicity.learn_toxicity(docs, labels)
    some = toxicity.learn_toxicity(docs, labels, most_labels=300)
    assert abs(whole.prior - 1 / 3) < 1e-9 and some.prior != whole.prior
    assert "vilescum" in whole.odds and "vilescum" in some.odds


def test_languages_are_told_apart(spark):
    # made-up languages with different letters in different orders
    make = lambda seed, parts: " ".join("".join(random.Random(seed * 99 + i).choices(parts, k=3)) for i in range(40))
    texts = [make(i, ["ka", "lo", "mi"] if i % 2 else ["ak", "ol", "im"]) for i in range(60)]
    docs = table(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "one").otherwise("two"))
    prototypes = language_id.learn_prototypes(docs.where("doc_id <= 40"))
    tests = docs.where("doc_id > 40").select("lang", language_id.predict_language(F.col("text"), prototypes).alias("p"))
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in tests.collect())
    odd = table(spark, [None, "", "12 !"]).select(language_id.predict_language(F.col("text"), prototypes)["lang"].alias("l"))
    assert {r.l for r in odd.collect()} == {"und"}


def test_junk_scores_below_prose(spark):
    # made-up junk
    good = [". ".join(prose(i * 50 + j, 9) for j in range(12)) + "." for i in range(150)]
    junk = [" ".join([w for w in WORDS[i : i + 8] for _ in range(12)]) for i in range(30)] + [prose(i, 60).replace(" ", "### ") for i in range(30)]
    docs = table(spark, good + junk)
    model = quality.learn_quality(docs)
    rows = docs.select("doc_id", quality.score_quality(F.col("text"), model).alias("s")).collect()
    right = [(r.s >= 0.5) == (r.doc_id <= 150) for r in rows]
    assert np.mean(right) > 0.9


def test_copies_and_null_texts_are_thinned_out(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(quality, "_fit_linear", lambda rows, target: learned.append(len(rows)))
    for text in (None, prose(1, 30)):
        quality.learn_quality(table(spark, [text] * 2000), sample=200)
    assert all(100 < n < 300 for n in learned) and len(learned) == 2


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["x"]).limit(0)
    labelled = docs.withColumn("toxic", F.lit(0)).withColumn("lang", F.lit("en"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        exact_duplicates(docs), similar_texts.similar_text_groups(docs), secret_scan.find_secrets(docs), mixing.mix_sources(docs),
        packing.pack_documents(docs, tokenizer()), nearest_vectors(vectors, F.col("vec_id") >= 0), filter_urls(pages, ()),
        docs.select(toxicity.score_passages(F.col("text"), toxicity.calibrate(toxicity.learn_odds(labelled), labelled))),
        docs.select(language_id.predict_language(F.col("text"), language_id.learn_prototypes(labelled))),
        docs.select(quality.score_quality(F.col("text"), quality.learn_quality(docs))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
