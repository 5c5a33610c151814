"""Sequential, single-process replay of book frames, used as the brute-force
check of the parallel book operators.  It follows the message rules directly:
parse, accept, apply level by level, emit after each clean message."""

from __future__ import annotations

import json
import re
from decimal import Decimal

DECIMAL = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _reject_constant(name):
    raise ValueError(name)


def parse(value):
    """(status, pair, channel, payloads) of one frame text."""
    if value is None:
        return "not_json", None, None, []
    try:
        v = json.loads(value, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "not_json", None, None, []
    if not (isinstance(v, list) and len(v) >= 4 and isinstance(v[-2], str) and v[-2].startswith("book-")
            and isinstance(v[-1], str)):
        return "not_book", None, None, []
    payloads = [x for x in v[1:-2] if isinstance(x, dict)]
    if not payloads:
        return "not_book", None, None, []
    return "book", v[-1], v[-2], payloads


def _num(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return str(x)
    if isinstance(x, str) and DECIMAL.match(x):
        return x
    return None


def levels_of(payloads):
    """Application-ordered level changes and the rejected flag.

    Each item is (payload_pos, is_reset, side, level_pos, price, volume, ts_us)
    with side None for a payload placeholder."""
    out, rejected = [], False
    for i, p in enumerate(payloads):
        is_reset = "bs" in p or "as" in p
        emitted = []
        marker = (i, is_reset, None, None, None, None, None)
        out.append(marker)
        for side, img, upd in (("bid", "bs", "b"), ("ask", "as", "a")):
            lv = p.get(img)
            if not (isinstance(lv, list) and len(lv) > 0):
                lv = p.get(upd)
            if not isinstance(lv, list):
                lv = []
            for j, level in enumerate(lv):
                if not (isinstance(level, list) and len(level) >= 2):
                    continue
                ps, vs = _num(level[0]), _num(level[1])
                ts = _num(level[2]) if len(level) >= 3 else None
                if ps is None or vs is None or (len(level) >= 3 and ts is None):
                    rejected = True
                    break
                ts_us = int(Decimal(ts) * 1000000) if ts is not None else None
                emitted.append((i, is_reset, side, j, float(ps), float(vs), ts_us))
            if rejected:
                break
        out.extend(emitted)
        if rejected:
            break
    return out, rejected


def replay(frames, depth=10):
    """Snapshots per clean message: {(pair, msg_offset): (bids, asks, sequence, event_ts_us)},
    and the final book {pair: {"bid": {price: (volume, offset)}, "ask": {...}}}.

    ``frames`` is an iterable of (msg_offset, received_at_us, value)."""
    seen, books, seqs, snaps = set(), {}, {}, {}
    for off, recv_us, value in sorted(frames, key=lambda r: r[0]):
        if off in seen:
            continue
        seen.add(off)
        status, pair, _, payloads = parse(value)
        if status != "book":
            continue
        book = books.setdefault(pair, {"bid": {}, "ask": {}})
        entries, rejected = levels_of(payloads)
        ts = [e[6] for e in entries if e[2] is not None and e[6] is not None]
        for (i, is_reset, side, j, price, volume, _) in entries:
            if side is None:
                if is_reset:
                    book["bid"].clear()
                    book["ask"].clear()
                continue
            if volume == 0:
                book[side].pop(price, None)
            else:
                book[side][price] = (volume, off)
        if rejected:
            continue
        if book["bid"] and book["ask"]:
            seqs[pair] = seqs.get(pair, 0) + 1
            bids = sorted(book["bid"].items(), key=lambda kv: -kv[0])[:depth]
            asks = sorted(book["ask"].items(), key=lambda kv: kv[0])[:depth]
            snaps[(pair, off)] = ([(p, v[0]) for p, v in bids], [(p, v[0]) for p, v in asks], seqs[pair],
                                  max(ts) if ts else recv_us)
    return snaps, books
