"""Clustering, spelling variants and token files against direct computation."""

import hashlib
import io
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bookframe.llm import clustering, spellings, token_files


# --- clustering

def cluster_directly(rows, dims, k, rounds, seed=1):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    closest = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(closest(v), []).append(v)
        for c, vs in members.items():
            centroids[c] = [sum(x) // len(vs) for x in zip(*vs)]
    return {i: (closest(v), distance(v, centroids[closest(v)]), centroids[closest(v)]) for i, v in kept}


def test_clusters_equal_direct_computation(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 1, (6, 5))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.2, 5)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000, None), (1001, [0.5] * 4), (1002, [0.5] * 4 + [None]), (1003, [0.5] * 4 + [float("nan")]),
             (1004, [0.5] * 4 + [float("inf")]), (1005, []), (1006, rows[0][1]), (1007, [-100.0, 3e4, 0.0, 0.0, -1e-9])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    found = {r.vec_id: r for r in clustering.cluster_vectors(df, dims=5, k=7, rounds=3).collect()}
    expected = cluster_directly([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v])
                                 for i, v in rows], 5, 7, 3)
    assert {i: (r.cluster, r.distance) for i, r in found.items()} == {i: e[:2] for i, e in expected.items()}
    assert {r.inertia for r in found.values()} == {sum(e[1] for e in expected.values())}
    for i, r in found.items():
        assert r.cluster_inertia == sum(e[1] for e in expected.values() if e[0] == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, expected[i][2])).encode()).hexdigest()


def test_clusters_of_few_repeated_or_no_vectors(spark):
    schema = "vec_id long, vector array<double>, cluster string"
    assert clustering.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1.0, 2.0, 3.0], "x")] * 3 + [(None, [9.0, 2.0, 3.0], None)]
    found = clustering.cluster_vectors(spark.createDataFrame(rows, schema), dims=3, k=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, found[0].inertia - 3 * found[-1].distance)] + [
        (1, r.distance) for r in found if r.vec_id == 1]
    assert len(found) == 4


# --- spelling variants

def variants_directly(docs, noise=0, least_length=7, ratio=10):
    counts = Counter()
    for doc_id, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in word)
            if noise and (h := crc32(f"{doc_id}:{word}".encode())) % noise == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= 2}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    rows = {}
    for w, n in words.items():
        others = [o for o in words if near(w, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        rows[w] = (best if best and words[best] >= ratio * n else None, n, len(others))
    def end(w):
        while rows[w][0]:
            w = rows[w][0]
        return w
    return {w: (f, end(w), n, near_n, words[f] if f else None) for w, (f, n, near_n) in rows.items()}


def as_dict(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def corpus(seed=3, size=400):
    """Made-up texts in which words lose, gain or change letters."""
    rng = np.random.default_rng(seed)
    base = ["".join(rng.choice(list("enaitorsé"), rng.integers(7, 11))) for _ in range(60)]
    docs = []
    for i in range(size):
        words = []
        for w in rng.choice(base, 30, p=np.arange(60, 0, -1) / 1830):
            if rng.random() < 0.1:
                at = rng.integers(len(w))
                w = w[:at] + str(rng.choice(["", "e", "Ä", w[at] + "n"])) + w[at + rng.integers(2):]
            words.append(w.upper() if rng.random() < 0.1 else str(w))
        docs.append((i, " ".join(words)))
    return docs + [(size, None), (size + 1, ""), (size + 2, "x" * 3000 + " " + "x" * 3001), (size + 3, "x" * 3000 + " " + "x" * 3001)]


@pytest.mark.parametrize("tile", [spellings.TILE, 8])
def test_variants_equal_direct_computation(spark, monkeypatch, tile):
    monkeypatch.setattr(spellings, "TILE", tile)
    docs = corpus()
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, word string")
    expected = variants_directly(docs, noise=31)
    assert sum(e[0] is not None for e in expected.values()) > 20
    assert as_dict(spellings.variants(df, noise=31)) == expected


def test_variants_follow_chains_and_break_ties(spark):
    text = " ".join(["letterss"] * 2 + ["letters"] * 20 + ["lettersx"] * 20 + ["lettera"] * 200 + ["letterb"] * 200)
    found = as_dict(spellings.variants(spark.createDataFrame([(1, text)], "doc_id long, text string")))
    assert found["letterss"] == ("letters", "lettera", 2, 2, 20)
    assert found["letters"] == ("lettera", "lettera", 20, 4, 200)
    assert found["letterb"][:2] == (None, "letterb")


def test_variants_of_an_empty_table(spark):
    assert spellings.variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# --- token files

@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), min_size=1, max_size=500))
@settings(max_examples=200, deadline=None)
def test_blocks_give_back_their_ids(ids):
    ids = np.array(ids, np.uint32)
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_any_range_of_tokens_is_read_from_a_file():
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 50_000, n).astype(np.uint32) for n in (0, 1, 70_000, 5, 0, 600_000, 8192)]
    file = io.BytesIO()
    writer = token_files.Writer(file)
    for i, ids in enumerate(docs):
        writer.add(i, ids)
    writer.close()
    reader, every = token_files.Reader(file), np.concatenate(docs)
    assert reader.tokens == len(every) and list(np.diff(np.append(reader.starts, reader.tokens))) == [len(d) for d in docs]
    for start, end in [(0, len(every)), (5, 5), (8191, 8193), (69_999, 400_000), (len(every) - 1, len(every))]:
        assert (reader.ids(start, end) == every[start:end]).all()
    with pytest.raises(ValueError):
        token_files.Reader(io.BytesIO(file.getvalue()[:-3]))


@given(st.lists(st.text("ab'st .,!  \n\t12éß\x1c 日(<|", max_size=20), min_size=1, max_size=20))
@settings(max_examples=300, deadline=None)
def test_ids_are_those_of_the_library_for_the_whole_text(texts):
    encoder = token_files.encoder(token_files.default_tokenizer())
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_documents_read_back_from_token_files(spark, out_dir):
    texts = ["one two three", None, "", "a <|endoftext|> b", "word " * 30_000, "double  spaces \n and lines", "one two three"]
    rows = [(i * 7 % 11, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0), (3, "same id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    files = token_files.write_token_files(docs, token_files.default_tokenizer(), f"{out_dir}/ids", files=3)
    found = token_files.read_documents(files, f"{out_dir}/ids", at_once=100).orderBy("start").collect()
    library = token_files.encoder(token_files.default_tokenizer()).library
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        expected[doc_id, len(ids), crc32(np.array(ids, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()


def test_token_files_of_an_empty_table(spark, out_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(docs, token_files.default_tokenizer(), f"{out_dir}/none")
    assert token_files.read_documents(files, f"{out_dir}/none").count() == 0
