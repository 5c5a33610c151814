"""Row-level feed outputs checked against the single-process parser."""

import json
import math
import re
from collections import Counter
from decimal import Decimal

import pytest

from bookframe.operators import feed
from bookframe.plans import feed as feed_jobs
from bookframe.sources.tables import read_table
from conftest import sf_dir
from helpers import aliases_df, frames_df
from replay import levels_of, parse


def _expected(rows):
    deltas, rejects, events = set(), {}, {}
    seen = set()
    for off, recv_us, value in sorted(rows, key=lambda r: r[0]):
        if off in seen:
            continue
        seen.add(off)
        status, pair, _, payloads = parse(value)
        if status != "book":
            rejects[off] = status
            continue
        entries, rejected = levels_of(payloads)
        if rejected:
            rejects[off] = "bad_number"
        emitted = {e[0] for e in entries if e[2] is not None}
        for (p, is_reset, side, j, price, volume, ts) in entries:
            if side is None and p in emitted:
                continue
            deltas.add((pair, off, p, is_reset, side, j, price, volume, ts, rejected))
        if not rejected:
            ts = [e[6] for e in entries if e[2] is not None and e[6] is not None]
            events[off] = (pair, max(ts) if ts else recv_us, bool(ts))
    return deltas, rejects, events


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_feed_rows_match_parser(spark, data):
    root = sf_dir(data)
    rows = read_table(spark, root, "book_frames").selectExpr(
        "msg_offset", "unix_micros(received_at) AS us", "value").collect()
    deltas, rejects, events = _expected([(r.msg_offset, r.us, r.value) for r in rows])
    got_d = {(r.pair, r.msg_offset, r.payload_pos, r.is_reset, r.side, r.level_pos, r.price, r.volume, r.ts,
              r.rejected)
             for r in feed_jobs.book_delta_explode(spark, root).selectExpr(
                 "*", "unix_micros(level_ts) AS ts").collect()}
    assert got_d == deltas
    got_r = {r.msg_offset: r.reason for r in feed_jobs.frame_rejects(spark, root).collect()}
    assert got_r == rejects
    got_e = {r.msg_offset: (r.pair, r.ts, r.has_level_time) for r in feed_jobs.message_event_time(spark, root)
             .selectExpr("*", "unix_micros(event_time) AS ts").collect()}
    assert got_e == events


def test_accepted_messages_symbols_and_subscriptions(spark):
    root = sf_dir("odd")
    accepted = {}
    for r in read_table(spark, root, "book_frames").collect():
        status, pair, channel, payloads = parse(r.value)
        if status == "book":
            accepted[r.msg_offset] = (r.received_at, pair, channel, len(payloads))
    found = feed_jobs.book_message_filter(spark, root).collect()
    assert len(found) == len(accepted) > 0
    assert {r.msg_offset: (r.received_at, r.pair, r.channel, r.n_payloads) for r in found} == accepted

    pairs = Counter(m[1] for m in accepted.values())
    aliases = {r.pair: r.symbol for r in read_table(spark, root, "pair_aliases").collect()}
    assert {r.pair: (r.symbol, r.known, r.n_messages) for r in feed_jobs.symbol_normalize(spark, root).collect()} == {
        p: (aliases.get(p, p), p in aliases, n) for p, n in pairs.items()}

    routes = {r.code: r.pair for r in read_table(spark, root, "symbol_routes").collect()}
    wanted = set()
    for r in read_table(spark, root, "watchlists").collect():
        entry = (r.entry or "").strip().upper()
        pair = entry if "/" in entry else routes.get(entry)
        wanted |= {(r.list_name, offset, pair) for offset, m in accepted.items() if m[1] == pair}
    subscribed = feed_jobs.subscription_filter(spark, root).select("list_name", "msg_offset", "pair").collect()
    assert len(subscribed) == len(wanted) > 0 and set(map(tuple, subscribed)) == wanted


def test_top_levels_are_the_best_of_the_final_books(spark):
    root = sf_dir("odd")
    books = {}
    for r in feed_jobs.book_level_state(spark, root).collect():
        books.setdefault((r.pair, r.side), []).append((-r.price if r.side == "bid" else r.price, r.price, r.volume))
    expected = {(*key, i + 1, *level[1:]) for key, rows in books.items() for i, level in enumerate(sorted(rows)[:3])}
    assert set(map(tuple, feed_jobs.book_top_levels(spark, root, depth=3).collect())) == expected and expected


def trades_of(value):
    try:
        message = json.loads(value)
    except ValueError:
        return
    if not (isinstance(message, list) and len(message) == 4 and message[2] == "trade" and isinstance(message[3], str)
            and isinstance(message[1], list)):
        return
    number = lambda x: float(x) if isinstance(x, (str, int, float)) and not isinstance(x, bool) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", str(x)) else None
    for place, t in enumerate(message[1]):
        if isinstance(t, list) and len(t) >= 4 and t[3] in ("b", "s"):
            price, volume, time = map(number, t[:3])
            if price and volume and time is not None and 0 < price < math.inf and 0 < volume < math.inf:
                yield place, message[3], {"b": "buy", "s": "sell"}[t[3]], price, volume, int(Decimal(str(t[2])) * 10**6)


def test_trades_of_the_capture(spark):
    """The table's trades, and made-up messages with shapes that it lacks."""
    odd = ['[1,[["5.5","1","1772409600.123456","b","l",""],[5,2,1772409600,"s","m"],["x","1","1","b"],"no",["1","0","1","b"]],"trade","N/A"]',
           '[1,[["1","1","1"]],"trade","N/A"]', '[1,{"a":1},"trade","N/A"]', '[1,[["1","1","1","b"]],"Trade","N/A"]',
           '[1,[["1","1","1","b"]],"trade",7]', '[1,[["1e400","1","1","b"],["1","1",true,"b"],["1","1","1","B"]],"trade","N/A"]',
           '[1,[["1","1","1","b"]],"trade","N/A"] x', '[1,[["1","1","1","b"]],"trade","N/A",2]']
    table = read_table(spark, sf_dir("odd"), "book_frames")
    made_up = frames_df(spark, odd, start=-100)
    frames = table.unionByName(made_up).unionByName(made_up)
    aliases = read_table(spark, sf_dir("odd"), "pair_aliases")
    symbols = {r.pair: r.symbol for r in aliases.collect()}
    expected = {(r.msg_offset, place, pair, symbols.get(pair, pair), *rest)
                for r in frames.collect() for place, pair, *rest in trades_of(r.value)}
    found = feed.trade_tape(frames, aliases).selectExpr(
        "msg_offset", "trade_pos", "pair", "symbol", "side", "price", "volume", "unix_micros(trade_ts)").collect()
    assert len(found) == len(expected) > 5 and set(map(tuple, found)) == expected


def test_only_frames_that_may_be_trades_are_parsed_for_the_tape(spark):
    # Made-up frames: one spells the word with an escape, one has it in another place.
    trade = '[1,[["5.5","2","1.5","b","m",""]],"%s","A/B"]'
    frames = frames_df(spark, [trade % "trade", trade % "tr\\u0061de", trade % "spread", '["trade",{"b":[]},"book-10","A/B"]', "{}"])
    tape = feed.trade_tape(frames, aliases_df(spark, {}))
    assert sorted((r.msg_offset, r.price, r.side) for r in tape.collect()) == [(1, 5.5, "buy"), (2, 5.5, "buy")]
    plan = feed.decode_trades(frames)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    first_filter = [node for node in plan if node.lstrip(" :+-").startswith("Filter")][-1]
    assert "Contains(value" in first_filter.split("parseJson")[0]
