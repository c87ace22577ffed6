"""Text operators against plain Python versions, on small made-up texts with odd rows among them."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadatlas.llm import (id_files, near_dups, packing, pieces, quality, repeated_passages, toxicity)
from loadatlas.llm.token_ids import tokenizer_path

WORDS = "the of and river stone garden letter market winter copper silver window yellow harbour".split()
SCHEMA = "doc_id long, text string, lang string, score string"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: plain, copied, edited, very long, empty, null, with repeated lines and marks."""
    rng = np.random.default_rng(5)
    texts = [sentence(rng, int(n)) for n in rng.integers(1, 120, 60)]
    passage = sentence(rng, 40)
    texts += [texts[3], texts[3], passage, f"Before. {passage} after", f"é{passage}\n{passage}"]
    base = sentence(rng, 100).split()
    for i in range(12):  # edited copies
        edited = list(base)
        edited[8 * i] = "changed"
        texts.append(" ".join(edited))
    texts += [None, "", " \n ", "one", "Don't STOP... <|endoftext|> ½ x́\x1c日本", "### a | b\nline\nline\n",
              sentence(rng, 30_000), "=" * 300]
    return [(i, t, "en", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, (None, "no key " * 20, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ids(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
            for i, t, *_ in rows}


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i: i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def test_packing_places_every_id_once(docs, rows, ids):
    got = [r for r in packing.pack_documents(docs, tokenizer_path(), capacity=256, with_ids=True).collect()
           if r.doc_id is not None]
    parts, filled = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_path(), capacity=256).collect():
        filled[r.sequence_id].append((r.offset, r.length))
    for r in got:
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        parts[r.doc_id].append((r.start, bytes(r.ids)))
    assert {k: b"".join(b for _, b in sorted(v)) for k, v in parts.items()} == {
        k: v.tobytes() for k, v in ids.items()}
    for spans in filled.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0  # nothing needs padding


def test_fullest_multiset_is_the_best_one():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = rng.integers(1, 30, 8).tolist()
        space = int(rng.integers(1, 90))
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= space}
        counts = collections.Counter(lengths)
        chosen = packing.fullest_multiset(counts, space)
        assert sum(k * n for k, n in chosen.items()) == max(sums)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_token_files_round_trip(spark, docs, ids, workdir):
    id_files.write_id_files(docs, f"{workdir}/ids", tokenizer_path())
    got = sorted(id_files.read_documents(spark, f"{workdir}/ids", with_ids=True).collect(), key=lambda r: r.start)
    assert got[0].doc_id is None and [r.doc_id for r in got[1:]] == sorted(ids)
    at = 0
    for r in got:
        assert r.start == at and zlib.crc32(bytes(r.ids)) == r.ids_crc32
        at += r.n_tokens
        if r.doc_id is not None:
            assert bytes(r.ids) == ids[r.doc_id].tobytes()


def test_byte_planes_restore_any_ids():
    values = np.random.default_rng(1).integers(0, 1 << 32, 1000, dtype=np.uint32)
    for n in (0, 1, 64, 1000):
        sizes, planes = id_files.compress_ids(values[:n], block_ids=64)
        assert (id_files.restore_ids(sizes, planes, n, block_ids=64) == values[:n]).all()


def test_pieces_equal_the_library(docs, rows):
    import sentencepiece

    path = tokenizer_path(name="piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in pieces.encode_pieces(docs, path, with_ids=True).collect()}
    for i, text, *_ in rows:
        assert np.frombuffer(bytes(got[i].ids), "<u4").tolist() == model.encode(text or "")
        assert got[i].restored


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in quality.apply_quality_rules(docs).collect()}
    assert len(got) == len(rows) + 1 and got[0].score == "clash"
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(tuple(words[k: k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if windows[tuple(words[k: k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in quality.COUNTS) == want
        failed = want[0] < 20 or 100 * want[4] > 30 * want[0]
        assert got[i].base_failed == failed and not (failed and got[i].kept)


def test_quality_rejects_unlike_text(spark):
    rng = np.random.default_rng(3)
    good = [(i, sentence(rng, 200), "en", "") for i in range(30)]
    bad = [(100, "### $$$ %%% " * 5 + " ".join(f"{a}&&&{b}###" for a, b in rng.integers(0, 999, (60, 2))), "en", "")]
    got = {r.doc_id: r.kept for r in quality.apply_quality_rules(spark.createDataFrame(good + bad, SCHEMA)).collect()}
    assert all(got[i] for i in range(30)) and not got[100]


def test_repeated_passages(docs, rows):
    text = {i: (t or "").encode() for i, t, *_ in rows}
    first = {}
    for i in sorted(text):
        for p in range(len(text[i]) - 49):
            first.setdefault(text[i][p: p + 50], i)
    for shard_bytes in (1 << 23, 4_000):
        got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(
            docs, shard_bytes=shard_bytes, carry=("score",)).collect()}
        assert got[None].n_removed == 0 and got[0].score == "clash"
        for i, data in text.items():
            gone = np.zeros(len(data), bool)
            for p in range(len(data) - 49):
                if first[data[p: p + 50]] < i:
                    gone[p: p + 50] = True
            left = bytes(np.frombuffer(data, np.uint8)[~gone])
            spans = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
            assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
                len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())


def test_near_duplicates(docs, rows):
    sets = {i: shingles(t, 4) for i, t, *_ in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    got = {r.doc_id: r for r in near_dups.near_duplicates(docs, shingle_words=4).collect()}
    assert got[None].component_id is None and got[None].kept
    assert {i: (got[i].n_shingles, got[i].component_id, got[i].kept) for i in sets} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts; the insults stand in for toxic content."""
    rng = np.random.default_rng(8)
    toxic = rng.random(3000) < 0.2
    names = [f"name{i}" for i in range(400)]
    texts = [" ".join([*rng.choice(names, 60), *rng.choice(["idiot", "moron", "scum"], 4)][: 64 if t else 60])
             for t in toxic]
    docs = spark.createDataFrame([*((i, t, "en", "clash") for i, t in enumerate(texts)), (None,) * 4], SCHEMA)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 2] + [(None, 1), (2, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model).withColumn("held", toxicity.held_out("doc_id")).collect()
    held = [r for r in scored if r.held]
    assert len(held) > 800
    assert np.mean([r.predicted == int(toxic[r.doc_id]) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 3001


def test_empty_tables(spark, workdir):
    docs = spark.createDataFrame([], SCHEMA)
    model = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    id_files.write_id_files(docs, f"{workdir}/none", tokenizer_path())
    for df in (toxicity.score_toxicity(docs, model), quality.apply_quality_rules(docs),
               near_dups.near_duplicates(docs), repeated_passages.remove_repeated_passages(docs),
               packing.pack_documents(docs, tokenizer_path()), id_files.read_documents(spark, f"{workdir}/none"),
               pieces.encode_pieces(docs, tokenizer_path(name="piece_bpe_32k.model"))):
        assert df.count() == 0


def test_parity_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [set(rng.choice(pool, n, replace=False).tolist()) for n in (1, 5, 40, 400, 2500) for _ in range(4)]
    flat = np.concatenate([np.array(sorted(s), np.uint64) for s in sets])
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    sketches = near_dups._parity_sketch(near_dups.mix(flat), first)
    for a, x in zip(sets, sketches):
        for b, y in zip(sets, sketches):
            assert np.bitwise_count(x ^ y).sum() <= len(a ^ b)


def groups(texts, percent):
    """The smallest index that links lead to from each text, by comparing all pairs."""
    sets = [shingles(t, 5) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if 100 * both >= percent * (len(a) + len(sets[j]) - both):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    return dict(enumerate(root))


def test_text_at_the_edge_of_a_large_group(spark):
    """Texts made up for the test: one base text with a few words changed in each of many copies."""
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(600):
        words = list(base)
        for at in rng.choice(200, rng.integers(1, 7), replace=False):
            words[at] = f"x{i}-{at}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dups.near_duplicates(docs).collect()}
    assert got == groups(texts, 80)


def test_groups_in_a_region_beyond_the_reach(spark, monkeypatch):
    """Texts made up for the test: all fill in one form, and some entries are edited copies of others."""
    monkeypatch.setattr(near_dups, "FIRST_REACH", 1)
    monkeypatch.setattr(near_dups, "REACH", 1)
    rng = np.random.default_rng(6)
    form = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(300):
        own = [f"x{i}-{at}" for at in range(30)]
        texts.append(" ".join(form + own))
        own[int(rng.integers(8, 22)):] = [f"y{i}-{at}" for at in range(int(rng.integers(5, 20)))]
        texts.append(" ".join(form + own))
    order = rng.permutation(len(texts)).tolist()
    docs = spark.createDataFrame([(i, texts[at]) for i, at in enumerate(order)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dups.near_duplicates(docs, percent=85).collect()}
    assert got == groups([texts[at] for at in order], 85)
