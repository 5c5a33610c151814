"""Format conversations for training and find out which characters to learn from.

A chat template is a black box from messages to text.  To find where each turn
lands, the turns are rendered one more at a time: what a rendering adds to the
one before is the turn's part.  Inside that part, the text lies where renderings
of two probe texts begin and stop to differ.  A template that changes earlier
output when a turn is added gives no such parts and is reported instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = dict[str, str]
Template = Callable[[Sequence[Message]], str]

# Strings with a meaning to the model or to common chat formats.
CONTROL = re.compile(r"<s>|</s>|\[INST\]|\[/INST\]|<<SYS>>|<</SYS>>|<\|")


def escape(text: str) -> str:
    """The text with control strings broken by a backslash after their first
    character, and backslashes doubled."""
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def tagged_template(messages: Sequence[Message]) -> str:
    """``<s>role``, a line feed, the text and ``</s>`` for every turn."""
    return "".join(f"<s>{escape(m['role']).replace(chr(10), chr(92) + chr(10))}\n{escape(m['text'])}</s>" for m in messages)


def read_tagged(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts back from the output of ``tagged_template``."""
    turns = re.findall(r"<s>((?:\\.|[^\\\n])*)\n(.*?)</s>", formatted, flags=re.DOTALL)
    return [(unescape(role), unescape(text)) for role, text in turns]


def _spans(messages: Sequence[Message], template: Template, recent: bool) -> tuple[str, list[tuple[int, int]]] | None:
    """What the turns' parts add up to, and start and end of every text in it; None
    when adding a turn changes output before it.  With ``recent``, a turn is rendered
    behind the one or two turns before it only, otherwise behind all."""
    lead = int(bool(messages) and messages[0]["role"] == "system")
    parts, spans, length = [], [], 0
    start, before = 0, ""
    for i, message in enumerate(messages):
        if recent and i > lead + 2 and (i - lead) % 2:  # go on from a turn on the same side as the first
            start = i - 1
            before = template(messages[start:i])
        now, one, two = (template([*messages[start:i], m]) for m in (message, message | {"text": "A"}, message | {"text": "Z"}))
        if not all(out.startswith(before) for out in (now, one, two)):
            return None
        part, one, two = (out[len(before):] for out in (now, one, two))
        first = len(os.path.commonprefix([one, two]))
        spans.append((length + first, length + len(part) - (len(one) - first - 1)))
        parts.append(part)
        length += len(part)
        before = now
    return "".join(parts), spans


def text_spans(messages: Sequence[Message], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The formatted conversation, and start and end of every turn's text in it,
    or None when the template rewrites earlier turns.

    Rendering every turn behind the last few is enough when the parts add up to the
    whole conversation's output, and takes time in proportion to its length.  Only
    for templates that look further back is every prefix rendered in full."""
    whole = template(messages)
    for recent in (True, False):
        found = _spans(messages, template, recent)
        if found and found[0] == whole:
            return found
    return whole, None


def _formatted(turns: DataFrame, template: Template) -> DataFrame:
    """``conv_id`` and the fields of ``format_conversations`` as one struct ``f``."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    together = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf("formatted string, roles array<string>, starts array<int>, ends array<int>, rewrites_history boolean")
    def kernel(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for conversations in batches:
            rows = []
            for conversation in conversations:
                messages = [{"role": t["role"], "text": t["text"]} for t in conversation]
                out, spans = text_spans(messages, template)
                starts, ends = (None, None) if spans is None else ([s for s, _ in spans], [e for _, e in spans])
                rows.append((out, [m["role"] for m in messages], starts, ends, spans is None))
            yield pd.DataFrame(rows, columns=["formatted", "roles", "starts", "ends", "rewrites_history"])

    return together.select("conv_id", kernel("turns").alias("f"))


def format_conversations(turns: DataFrame, template: Template = tagged_template) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``roles``, ``starts`` and ``ends`` of
    the turns' texts in it, and ``rewrites_history``, with null starts and ends.

    Turns go by ``turn``, then role and text; repeated rows stay.  Null roles and
    texts count as empty, a null ``conv_id`` as one conversation."""
    return _formatted(turns, template).select("conv_id", "f.*")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back from the output alone: number and
    digest of the turns, and length and digest of the assistant's texts, the part
    under the loss mask."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for done in batches:
            rows = []
            for out, who, first, last in zip(done["formatted"], done["roles"], done["starts"], done["ends"]):
                turns_read = read_tagged(out)
                learned = "".join(unescape(out[s:e]) for r, s, e in zip(who, first, last) if r == "assistant")
                digest = sha256("".join(f"{r}\n{t}\n" for r, t in turns_read).encode()).hexdigest()
                rows.append((len(turns_read), digest, len(learned), sha256(learned.encode()).hexdigest(), len(out)))
            yield pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    # The struct goes in whole: taken apart, it would be computed once per field.
    return _formatted(turns, tagged_template).select("conv_id", kernel("f").alias("d")).select("conv_id", "d.*")
