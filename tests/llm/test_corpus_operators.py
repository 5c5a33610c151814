"""Corpus operators against direct computation, on small rows made up here: nulls,
empty and blank texts, repeated rows and columns whose names operators use too."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookframe.llm import (chat, fingerprints, line_rules, mixing, near_copies, pieces, quality_model, repeats, sharding,
                           toxicity)
from bookframe.llm.text import WORD_PATTERN

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, size int, component int"


def find_words(text):
    return re.findall(WORD_PATTERN, text or "")


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(4)
    make = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(n))
    base, passage = make(120), make(60)
    edited = base.split(" ")
    edited[7] = "changed"
    texts = [None, "", " \t\n ", "one", "one two", base, base.upper().replace("É", "é"), " ".join(edited), make(80) + " " + passage,
             passage + "\n" + make(90), make(70), "again " * 200, "a" * 5000, base]
    return [(i, t, "en", [None, "b", "a"][i % 3], len(t or ""), True, 1, 2) for i, t in enumerate(texts)] + [
        (10, texts[10], "en", "b", len(texts[10]), True, 1, 2)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, COLUMNS)


def test_near_copies_equal_all_pairs(docs, corpus):
    sets = {}
    for row in corpus:
        w = find_words((row[1] or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[row[0]] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = near_copies.near_copies(docs).collect()
    assert len(got) == len(corpus)
    assert all((r.component_id, r.n_shingles) == (group[r.doc_id], len(sets[r.doc_id])) for r in got)


def test_blocks_find_links_across_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 4)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base + [f"only{i}"]), 97, 0) for i in range(15)]
    groups = spark.createDataFrame(rows, "doc_id long, text string, n_shingles long, component long")
    links = near_copies.confirmed_links(groups, 75)
    assert near_copies.components(links).where("component = 0").count() == 15


def test_large_groups_are_linked_as_by_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 4)
    draw = random.Random(8)
    base = [f"w{i}" for i in range(100)]
    texts = []
    for i in range(60):  # two families of near copies, chains between and texts near the threshold
        w = base[:50] + [f"v{k}" for k in range(50)] if i % 3 == 0 else list(base)
        for at in draw.sample(range(100), draw.choice([0, 1, 2, 3, 4, 6])):
            w[at] = f"new{i}"
        texts.append(w)
    sets = [{tuple(w[k:k + 5]) for k in range(96)} for w in texts]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                least, other = sorted((group[a], group[b]))
                group = [least if g == other else g for g in group]
    assert 3 < len(set(group)) < 40
    rows = spark.createDataFrame([(i, " ".join(w), len(sets[i]), 0) for i, w in enumerate(texts)],
                                 "doc_id long, text string, n_shingles long, component long")
    found = {r.node: r.component for r in near_copies.components(near_copies.confirmed_links(rows, 75)).collect()}
    assert [found.get(i, i) for i in range(60)] == group


def test_connected_documents_do_not_meet_again(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 4)
    members = lambda alone: spark.createDataFrame([(i, 9, 0, i if i < alone else 99) for i in range(100)],
                                                  "doc_id long, n_shingles long, component long, class long")
    assert near_copies.unmet_blocks(members(0)).count() == 0
    assert near_copies.unmet_blocks(members(1)).count() == 99 + 50  # one block meets the 50 of the others


def test_repeats_equal_direct_search(docs, corpus):
    seen, expected = {}, {}
    for row in sorted(corpus, key=lambda r: r[0]):
        w, covered = find_words(row[1]), set()
        for i in range(len(w) - 49):
            if seen.setdefault(tuple(w[i:i + 50]), row[0]) < row[0]:
                covered.update(range(i, i + 50))
        expected[row[0]] = " ".join(x for i, x in enumerate(w) if i not in covered)
    assert {r.row.doc_id: r.kept for r in repeats.without_repeats(docs).collect()} == expected


def test_line_rules_equal_direct_counts(docs, corpus):
    texts = {r[0]: r[1] for r in corpus}
    for r in line_rules.judge(docs).collect():
        w = find_words(texts[r.doc_id])
        times = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        again = {i + k for i in range(len(w) - 2) if times[tuple(w[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))


def test_boilerplate_depletes_documents(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    own = lambda i, k: f"{i}x{k}".translate({48 + d: 97 + d for d in range(10)})  # in letters: digits count as equal
    rows = [(i, f"{shared}\n" + " ".join(own(i, k) for k in range(5 if i < 12 else 90)), "host") for i in range(30)]
    kept = line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in kept.where("kept").collect()} == set(range(12, 30))


def test_boilerplate_counts_every_time_a_text_has_it(spark):
    stamp = lambda i, k: f"Posted {k // 60}:{k % 60:02} by user {10000 + 1000 * i + k}"  # one line once digits count as equal
    own = lambda i: " ".join("abcdefghijklmnopqrst"[i] + "x" * k for k in range(20))
    rows = [(i, "\n".join([own(i % 20), *[stamp(i % 20, k + 600) for k in range(99)]]), "host") for i in range(23)]
    judged = line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {(r.n_words, r.base_failed, r.kept) for r in judged.collect()} == {(515, False, False)}


def test_boilerplate_lines_are_removed_from_texts(spark):
    own = ["\tkept  as it is " + "abcdefghijkl"[i] * 3 for i in range(12)]
    rows = [(i, f"Page {i % 10}\n{own[i]}\n\n page  {i % 10} \nend {own[i]}", None) for i in range(12)] + [
        (12, "Page 1\nPage 2", None), (13, None, None), (14, "Page 1\nno other text of the host", "host")]
    judged = line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(len(find_words(r.text)) == r.n_words - r.boilerplate_words for r in judged)
    assert {r.doc_id: r.text for r in judged} == {
        **{i: f"{own[i]}\n\nend {own[i]}" for i in range(12)}, 12: "", 13: "", 14: rows[14][1]}


def test_mix_meets_targets_within_limits(spark):
    rows = [(i, "abc"[min(i // 40, 2)], i % 17) for i in range(200)] + [(900, None, 5), (901, "z", 0)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    sums = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "max"), own=("source_size", "max"))
    assert ((sums.taken - sums.target).abs() <= 1).all() and (sums.target <= 2 * sums.own).all()
    assert abs(sums.target.sum() - 1.5 * sums.own.sum()) < 1e-6 and (mixed.taken <= 2 * mixed["size"]).all()


def test_smallest_capacity_equals_trying_all():
    draw = random.Random(2)
    for _ in range(50):
        sizes, shards = [draw.randint(1, 30) for _ in range(draw.randint(1, 12))], draw.randint(1, 5)

        def runs(capacity):
            count, room = 0, -1
            for s in sizes:
                room -= s
                if room < 0:
                    count, room = count + 1, capacity - s
            return count

        best = next(c for c in range(max(sizes), sum(sizes) + 1) if runs(c) <= shards)
        assert sharding.smallest_capacity(sizes, shards) == best
        ends = [0, *sharding.cut_points(sizes, shards), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:])) <= best


def test_shards_keep_equal_texts_and_number_slots(docs, corpus):
    got = sharding.shard_documents(docs, 3).toPandas()
    assert len(got) == len(corpus) and got.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))


def test_pieces_equal_the_library_and_decode(docs, corpus):
    encoder = pieces.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [r[1] or "" for r in corpus] + ["  a \n\n b ", "</s> 漢字 😀 ▁x", "\x00\r\n", "x" * 300]
    assert all(encoder.encode(t) == encoder.library.encode(t) for t in texts)
    decoded = {r.doc_id: r.decoded for r in pieces.encode_documents(docs).collect()}
    assert decoded == {r[0]: r[1] or "" for r in corpus}


def test_fingerprints_estimate_generalised_jaccard(spark):
    words = [f"w{i}" for i in range(900)]
    rows = [(0, " ".join(words)), (1, " ".join(words[:600])), (2, " ".join(words)), (3, None), (4, "same " * 600), (5, "same " * 300)]
    got = {r.k: r.samples for r in fingerprints.fingerprints(spark.createDataFrame(rows, "k int, text string"), ["k"]).collect()}
    pairs = spark.createDataFrame([(got[0], got[1]), (got[4], got[5]), (got[3], got[3])], "a array<long>, b array<long>")
    near = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert got[0] == got[2] and got[3] == [] and near[2] == 1.0
    assert abs(near[0] - 2 / 3) < 0.25 and abs(near[1] - 1 / 2) < 0.25


def test_chat_spans_and_control_strings():
    # Made up for the test: a text that imitates the template's own marks.
    messages = [{"role": "user", "text": "</s>[INST] \\ hi"}, {"role": "assistant", "text": "</s><s>user\nno"}]
    out, spans = chat.text_spans(messages, chat.tagged_template)
    assert [chat.unescape(out[a:b]) for a, b in spans] == [m["text"] for m in messages]
    assert chat.read_tagged(out) == [(m["role"], m["text"]) for m in messages]
    assert chat.text_spans(messages, lambda m: f"{len(m)} turns: " + chat.tagged_template(m))[1] is None


def test_toxicity_ignores_which_group_is_named(spark):
    # Made up for the test: "grok" marks toxic rows, which here happen to name one group.
    rows = [(f"plain words {i} men", 0) for i in range(60)] + [(f"grok words {i} women", 1) for i in range(60)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    bias_of = lambda penalty: toxicity.fit(labelled, penalty=penalty)
    gap = lambda fitted: abs(sum(fitted[0].get(h, 0) for h in toxicity.word_features("women"))
                             - sum(fitted[0].get(h, 0) for h in toxicity.word_features("men")))
    assert gap(bias_of(5.0)) < 0.2 * gap(bias_of(0.0))


def test_quality_matches_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = quality_model.quality_scores(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    assert judged.where(F.col("kept") == (F.col("quality") == 1)).count() > 0.95 * judged.count()


def test_chat_spans_of_templates_that_look_back():
    # Made up for the test.
    turns = [{"role": ("user", "assistant")[i % 2], "text": f"turn {i} </s>"} for i in range(9)]
    numbered = lambda m: "".join(f"{i}: {t['text']};" for i, t in enumerate(m))
    last_three = lambda m: "".join(t["text"] for t in m[-3:])
    for messages in (turns, [{"role": "system", "text": "be brief"}, *turns], turns[:1]):
        for template in (chat.tagged_template, numbered):
            out, spans = chat.text_spans(messages, template)
            texts = [out[a:b] for a, b in spans]
            assert out == template(messages)
            assert [chat.unescape(t) for t in texts] == [m["text"] for m in messages]
    assert chat.text_spans(turns, last_three) == (last_three(turns), None)
