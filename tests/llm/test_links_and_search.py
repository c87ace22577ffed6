"""N-gram joins, spelling variants, hard negatives and vector search against brute force."""

import itertools

import numpy as np
import pytest

from loadatlas.llm import hard_negatives, near_dups, ngram_join, spelling, topk


def _sets(texts: dict, words: int) -> dict:
    out = {}
    for doc_id, text in texts.items():
        tokens = (text or "").lower().split()
        grams = {tuple(tokens[i: i + words]) for i in range(len(tokens) - words + 1)}
        out[doc_id] = grams or ({tuple(tokens)} if tokens else set())
    return out


def _components(texts: dict, words: int, percent: int) -> dict:
    sets = _sets(texts, words)
    group = {d: d for d in texts}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a, b in itertools.combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and root(a) != root(b):
            group[max(root(a), root(b))] = min(root(a), root(b))
    return {d: (len(sets[d]), root(d)) for d in texts}


def _altered_texts(count: int, seed: int) -> dict:
    """Made-up texts: copies of two templates with some words replaced, repeats and odd ones."""
    rng = np.random.default_rng(seed)
    templates = [[f"w{rng.integers(400)}" for _ in range(n)] for n in (60, 90)]
    texts = {}
    for doc_id in range(count):
        words = list(templates[doc_id % 2])
        for at in rng.integers(0, len(words), rng.integers(0, 5)):
            words[at] = f"new{rng.integers(50)}"
        texts[doc_id] = " ".join(words[rng.integers(0, 4):])
    texts |= {1000: None, 1001: "", 1002: " \n ", 1003: "One two", 1004: "one TWO", 1005: "one", 1006: "long " * 40000}
    return texts


@pytest.mark.parametrize("percent", [85, 60])
def test_similar_documents_equal_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(ngram_join, "STAR_ROUNDS", 1)
    monkeypatch.setattr(ngram_join, "LIST_ROWS", 16)
    texts = _altered_texts(160, percent)
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, component_id string")
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in ngram_join.similar_documents(docs, words=4, percent=percent).collect()}
    assert found == _components(texts, 4, percent)


def test_similar_documents_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (5, text), (5, text), (4, text), (7, None)]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == sorted(
        [(None, None), (5, 4), (5, 4), (4, 4), (7, 7)], key=str)
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_crowded_regions_of_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "REACH", 8)
    monkeypatch.setattr(near_dups, "FIRST_REACH", 1)
    texts = _altered_texts(160, 3)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in near_dups.near_duplicates(docs, shingle_words=4).collect()}
    assert found == _components(texts, 4, 80)


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    words = {"".join(rng.choice(list("abé"), rng.integers(5, 9))) for _ in range(400)}
    counts = {w: int(rng.choice([1, 4, 5, 6, 30, 200])) for w in sorted(words)}
    lines = [" ".join([w.replace("a", "A")] * n) for w, n in counts.items()] + [None, "", "12 ... ăă"]
    docs = spark.createDataFrame([(t, 1) for t in lines], "text string, n int").repartition(3)
    got = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if _one_edit(w, v)] for w in kept}
    form = {}
    for w, around in near.items():
        best = min(around, key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best and kept[best] >= 5 * kept[w] else None
    assert set(got) == set(kept) and any(form.values())
    for w in kept:
        root = w
        while form[root]:
            root = form[root]
        assert (got[w].form, got[w].root, got[w].n, got[w].n_near, got[w].form_n) == (
            form[w], root, kept[w], len(near[w]), kept.get(form[w]))
    assert spelling.spelling_variants(docs.where("text is null")).count() == 0


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    exact = np.floor(64 * (centres[rng.integers(0, 6, 500)] + rng.normal(size=(500, 8)) * 0.4)).astype(int)
    exact[100] = exact[101]
    labels = rng.integers(0, 4, 500)
    rows = [(i, int(x), v.tolist()) for i, (x, v) in enumerate(zip(labels, exact))]
    odd = [(900, None, [1] * 8), (901, 1, None), (None, 1, [1] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, v array<long>")
    got = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 25 = 0"), tree_rows=100)
    want = []
    for a in range(0, 500, 25):
        order = sorted((-int(exact[a] @ exact[i]), i) for i in range(500) if i != a)
        for score, p in [x for x in order if labels[x[1]] == labels[a]][:5]:
            fit = [(s, n) for s, n in order if labels[n] != labels[a] and 50 * -score <= 100 * -s <= 95 * -score][:3]
            want += [(a, p, r + 1, n, -score, -s) for r, (s, n) in enumerate(fit)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors).count() == 0


def test_top_k_over_many_tasks(spark):
    """Blocks of queries and of candidates must meet wherever the shuffle sends them."""
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    vectors = spark.range(200).selectExpr("id as vec_id", "array(id % 17, id % 5, 3) as v")
    spark.conf.set(adaptive, "false")
    try:
        got = topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=3, bucket_rows=32, query_rows=4).collect()
    finally:
        spark.conf.set(adaptive, "true")
    exact = np.array([[i % 17, i % 5, 3] for i in range(200)])
    want = []
    for q in range(0, 200, 20):
        best = sorted((-int(exact[q] @ exact[c]), c) for c in range(200) if c != q)[:3]
        want += [(q, r + 1, c, -s) for r, (s, c) in enumerate(best)]
    assert sorted(map(tuple, got)) == want
