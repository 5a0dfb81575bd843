from __future__ import annotations

import random

import numpy as np

from hirelens.llm import contamination

from conftest import sf_dir


def sentence(seed, n):
    """Words made up for the test."""
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 8))) for _ in range(n)]


def test_passages_are_found_with_some_words_changed(spark, documents):
    items = {i: sentence(i, 40) for i in range(5)} | {5: sentence(5, 8), 6: sentence(6, 3)}
    fill = lambda seed: sentence(1000 + seed, 200)
    changed = list(items[1])
    for at in (5, 11, 17, 23, 29, 35):
        changed[at] = "other"
    spoiled = [w if i % 3 else "other" for i, w in enumerate(items[2])]
    cases = [
        (fill(0) + items[0] + fill(1), {0}),
        (fill(2) + changed + fill(3), {1}),
        (fill(4) + spoiled + fill(5), set()),
        (fill(6) + items[3][10:30] + fill(7), {3}),
        (fill(8) + items[3][10:18] + fill(9), set()),
        (items[4] + items[0] + [w.upper() for w in items[5]], {4, 0, 5}),
        (fill(10) + items[6] + fill(11), set()),
        (fill(12), set()),
        ([], set()),
        (items[2], {2}),
    ]
    docs = documents([", ".join(words) for words, _ in cases] + [None])
    table = spark.createDataFrame([*((i, " ".join(w)) for i, w in items.items()), (7, None), (8, "")], "item_id long, text string")
    found = contamination.contaminated(docs, table).collect()
    by_doc = {i: {r.item_id for r in found if r.doc_id == i} for i in range(len(cases) + 1)}
    assert by_doc == {i: want for i, (_, want) in enumerate([*cases, ([], set())])}
    first = next(r for r in found if r.doc_id == 1)
    assert (first.first_word, first.n_words, first.n_equal) == (200, 40, 34)


def test_items_inside_longer_items_are_found(spark, documents):
    longer = sentence(0, 40)
    items = [(0, " ".join(longer)), (1, " ".join(longer[10:17]))]
    docs = documents([" ".join(sentence(1, 50) + longer[8:17] + sentence(2, 50))])
    found = contamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.item_id, r.first_word, r.n_words) for r in found] == [(1, 52, 7)]


def test_short_items_are_found_with_any_one_word_changed(spark, documents):
    items = {n: sentence(n, n) for n in range(5, 12)}
    cases = [(n, at) for n in items for at in range(n)]
    fill = lambda seed: sentence(1000 + seed, 20)
    texts = [fill(n) + items[n][:at] + ["other"] + items[n][at + 1 :] + fill(at) for n, at in cases]
    table = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = contamination.contaminated(documents([" ".join(words) for words in texts]), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, n) for i, (n, _) in enumerate(cases)]


def test_long_items_do_not_widen_the_passages_of_others(spark, documents, monkeypatch):
    items = {0: sentence(0, 20), 1: sentence(1, 300), 2: sentence(2, 5000)}
    fill = sentence(3, 900)
    docs = documents([" ".join(fill + items[i] + fill) for i in items])
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    widths, cut = [], contamination.passages

    def passages(*args):
        found = cut(*args).cache()
        widths.append({r.id: len(r.words) for r in found.collect()})
        return found

    monkeypatch.setattr(contamination, "passages", passages)
    found = {tuple(r) for r in contamination.contaminated(docs, table).collect()}
    assert found == {(i, i, 900, len(w), len(w)) for i, w in items.items()}
    assert [set(w) for w in widths] == [{0}, {1}, {2}] and widths[0][0] < 100


def test_the_filter_grows_with_the_seeds(spark, monkeypatch):
    monkeypatch.setattr(contamination, "SMALLEST_FILTER", 5)
    for n in (0, 1000, 40_000):
        seeds = spark.range(n).selectExpr("xxhash64(id) AS seed")
        known = contamination.seed_filter(seeds)
        assert n * contamination.BITS_PER_SEED <= 8 * len(known) <= max(32, 2 * n * contamination.BITS_PER_SEED)
        assert np.unpackbits(known).mean() < 0.05
        own = np.array([r.seed for r in seeds.collect()], np.int64).view(np.uint64)
        for bits in contamination._probes(own, 8 * len(known)):
            assert ((known[bits.astype(np.int64) >> 3] >> (bits & np.uint64(7)).astype(np.uint8)) & 1).all()


def test_documents_agree_with_a_search_for_whole_items(spark):
    folder = sf_dir("sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, items).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    whole = {(d, r.item_id) for r in items.collect() for d, t in texts.items() if r.text in (t or "")}
    assert whole and whole <= found and len(found) <= 1.2 * len(whole)


def test_empty_tables(spark, no_documents, odd_documents):
    items = spark.createDataFrame([(1, "some words of a test item that nobody has seen before")], "item_id long, text string")
    assert contamination.contaminated(no_documents, items).count() == 0
    assert contamination.contaminated(odd_documents, items).count() == 0
    assert contamination.contaminated(odd_documents, items.where("item_id < 0")).count() == 0


def test_longest_overlap_equals_brute_force():
    chance = np.random.default_rng(4)
    for _ in range(300):
        same = chance.random(chance.integers(1, 25)) < 0.7
        best = 0
        for a in range(len(same)):
            for b in range(a + 1, len(same) + 1):
                if same[a] and same[b - 1] and same[a:b].mean() >= 0.8 - 1e-12:
                    best = max(best, b - a)
        a, b = contamination.longest_overlap(same, 0.8)
        assert b - a >= best and (b == a or same[a:b].mean() >= 0.8 - 1e-9), same
