import json

import pytest

from bookframe.operators import feed
from bookframe.plans import feed as feed_jobs
from bookframe.sources.tables import read_table
from conftest import sf_dir
from helpers import frames_df
from replay import replay

IMAGE = json.dumps([42, {"as": [["100.50", "1.25", "1700000000.000000"], ["101.00", "2.00", "1700000000.000000"]],
                         "bs": [["100.00", "1.50", "1700000000.000000"], ["99.50", "2.50", "1700000000.000000"]]},
                    "book-10", "XBT/USD"])
UPDATE = json.dumps([42, {"a": [["100.50", "0", "1700000001.000000"]], "b": [["99.75", "3.00", "1700000001.000000"]]},
                     "book-10", "XBT/USD"])


def _prices(side):
    return [(lv["price"], lv["volume"]) for lv in side]


def test_junk_frames_are_rejected_with_reasons(spark):
    frames = frames_df(spark, ["", "null", "[]", "[1,{\"a\":", '{"event":"heartbeat"}',
                               json.dumps([1, {"b": [["n/a", "1"]]}, "book-10", "X/Y"]),
                               json.dumps([1, {"b": [["1", "1"]]}, "book-10", 7])])
    got = {r.msg_offset: r.reason for r in feed.frame_rejects(feed.decode(frames)).collect()}
    assert got == {1: "not_json", 2: "not_book", 3: "not_book", 4: "not_json", 5: "not_book",
                   6: "bad_number", 7: "not_book"}


def test_delta_explode_rules(spark):
    # made up for the test: a skipped one-item level, a bad number after a good level, an empty payload
    msgs = [json.dumps([1, {"bs": [["10", "1"], ["5"], ["9", "2"]], "as": []}, {"a": [["11", "1"], ["x", "1"], ["12", "1"]]},
                        {"b": [["8", "1"]]}, "book-10", "P/Q"]),
            json.dumps([1, {}, {"c": "123"}, "book-10", "P/Q"])]
    rows = feed.book_delta_explode(feed.book_messages(feed.decode(frames_df(spark, msgs)))) \
        .orderBy("msg_offset", "payload_pos", "side", "level_pos").collect()
    first = [r for r in rows if r.msg_offset == 1]
    assert all(r.rejected for r in first)
    assert [(r.payload_pos, r.side, r.level_pos, r.price) for r in first] == [
        (0, "bid", 0, 10.0), (0, "bid", 2, 9.0), (1, "ask", 0, 11.0)]
    assert first[0].is_reset and not first[2].is_reset
    second = [r for r in rows if r.msg_offset == 2]
    assert [(r.payload_pos, r.side) for r in second] == [(0, None), (1, None)]
    assert not any(r.rejected for r in second)


def _frames(spark, root):
    return read_table(spark, root, "book_frames").selectExpr(
        "msg_offset", "unix_micros(received_at) AS us", "value").collect()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_snapshots_match_sequential_replay(spark, data):
    root = sf_dir(data)
    expected, books = replay([(r.msg_offset, r.us, r.value) for r in _frames(spark, root)])
    got = feed_jobs.book_snapshots(spark, root).selectExpr(
        "pair", "msg_offset", "transform(bids, x -> struct(x.price, x.volume)) b",
        "transform(asks, x -> struct(x.price, x.volume)) a", "sequence", "unix_micros(timestamp) ts").collect()
    got = {(r.pair, r.msg_offset): ([tuple(x) for x in r.b], [tuple(x) for x in r.a], r.sequence, r.ts)
           for r in got}
    assert got == expected
    state = {(r.pair, r.side, r.price): (r.volume, r.msg_offset)
             for r in feed_jobs.book_level_state(spark, root).collect()}
    assert state == {(p, s, pr): v for p, b in books.items() for s in ("bid", "ask") for pr, v in b[s].items()}


def test_subscription_resolves_watchlists(spark):
    root = sf_dir("sf0.001")
    wanted = feed.requested_pairs(read_table(spark, root, "watchlists"), read_table(spark, root, "symbol_routes"))
    pairs = {(r.list_name, r.pair) for r in wanted.collect()}
    assert ("default", "XPP/USD") in pairs  # 'xpp' routes through its legacy code
    assert all(p == p.strip().upper() for _, p in pairs)
    assert not any(p == "" for _, p in pairs)


def test_heavy_pairs_are_exact(spark):
    root = sf_dir("sf0.001")
    msgs = feed_jobs.messages(spark, root)
    total = msgs.count()
    exact = {r.pair: r["count"] for r in msgs.groupBy("pair").count().collect()}
    got = {r.pair: r.est_messages for r in feed_jobs.heavy_pairs(spark, root).collect()}
    assert set(got) == {p for p, c in exact.items() if c >= 0.02 * total}
    assert all(got[p] == exact[p] for p in got)


def test_book_at_time_matches_replay_of_earlier_captures(spark):
    import datetime as dt
    root = sf_dir("odd")
    frames = _frames(spark, root)
    us = sorted(r.us for r in frames)
    cut = us[len(us) // 2]
    _, books = replay([(r.msg_offset, r.us, r.value) for r in frames if r.us <= cut])
    as_of = dt.datetime.fromtimestamp(cut / 1e6, tz=dt.timezone.utc)
    got = {r.pair: r for r in feed_jobs.book_at_time(spark, root, as_of=as_of).collect()}
    for pair, b in books.items():
        bids = sorted(b["bid"].items(), key=lambda kv: -kv[0])[:10]
        asks = sorted(b["ask"].items(), key=lambda kv: kv[0])[:10]
        assert [(x["price"], x["volume"]) for x in got[pair].bids] == [(p, v[0]) for p, v in bids]
        assert [(x["price"], x["volume"]) for x in got[pair].asks] == [(p, v[0]) for p, v in asks]
    assert set(got) == set(books)


def test_subscribed_snapshots_equal_the_full_rebuild_for_those_pairs(spark):
    root = sf_dir("sf0.001")
    wanted = {r.pair for r in feed.requested_pairs(read_table(spark, root, "watchlists"),
                                                   read_table(spark, root, "symbol_routes"))
              .where("list_name = 'default'").collect()}
    full = [r for r in feed_jobs.book_snapshots(spark, root).collect() if r.pair in wanted]
    sub = feed_jobs.subscribed_snapshots(spark, root, "default").collect()
    assert sorted(map(repr, sub)) == sorted(map(repr, full)) and len(sub) > 0
