"""SentencePiece encoding and decoding for vocabularies of the merge type.

A text becomes a row of characters; the agenda holds every adjacent pair whose
joined string is a vocabulary piece, best score first and leftmost on ties, and
the best pair is merged until none is left.  Characters outside the vocabulary
become byte pieces.  Merges never cross certain boundaries (before a run of
space marks, around line feeds), which is verified on the vocabulary when it is
loaded, so texts are cut there and repeated segments are merged once per worker.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure

SPACE_MARK = "▁"
SEGMENT = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}\n]+|{SPACE_MARK}+|\n")

# Merged segments a worker remembers, and the longest segment it remembers.
# They bound the worker's memory and do not change any result.
CACHED_SEGMENTS = 400_000
CACHED_LENGTH = 48

ENCODED = "ids array<int>, decoded string"


class MergeEncoder:
    """Encodes texts with the pieces and scores of one SentencePiece model."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_path)
        lib = self.library
        self.ids: dict[str, int] = {}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for i in range(lib.get_piece_size()):
            if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i):
                continue
            piece = lib.id_to_piece(i)
            if len(piece) > 1 and ("\n" in piece or re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece)):
                raise ValueError(f"piece {piece!r} crosses a segment boundary")
            self.ids[piece] = i
        # Smaller ranks merge first; pieces of equal score share a rank.
        places = {s: r for r, s in enumerate(sorted({lib.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.rank = {piece: places[lib.get_score(i)] for piece, i in self.ids.items()}
        self.never = len(places)
        self.cache: dict[str, list[int]] = {}

    def merge_word(self, segment: str) -> list[int]:
        """Ids of a short segment.  The agenda is a list with the rank of every
        adjacent pair, whose minimum is found by scanning: for a few characters
        that is faster than keeping a heap in order."""
        rank, never = self.rank.get, self.never
        parts = list(segment)
        agenda = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while agenda and (best := min(agenda)) != never:
            i = agenda.index(best)
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(parts[i] + parts[i + 1], never)
            if i:
                agenda[i - 1] = rank(parts[i - 1] + parts[i], never)
        return self.look_up(parts)

    def merge_long(self, segment: str) -> list[int]:
        """Ids of a segment of any length, with the agenda as a heap.

        ``length[i]`` is the length of the symbol that starts at ``i`` (0 once it
        is merged away) and ``start[j]`` the start of the symbol that ends at ``j``.
        """
        rank, end = self.rank, len(segment)
        length = [1] * end
        start = list(range(-1, end))
        agenda = [(rank[pair], i, 2) for i in range(end - 1) if (pair := segment[i:i + 2]) in rank]
        heapq.heapify(agenda)
        while agenda:
            _, left, size = heapq.heappop(agenda)
            first = length[left]
            right = left + first
            # A pair is stale once either side has taken part in another merge.
            if not first or right == end or first + length[right] != size:
                continue
            follower = left + size
            length[left], length[right], start[follower] = size, 0, left
            if follower < end:
                stop = follower + length[follower]
                if (pair := segment[left:stop]) in rank:
                    heapq.heappush(agenda, (rank[pair], left, stop - left))
            if left:
                leader = start[left]
                if (pair := segment[leader:follower]) in rank:
                    heapq.heappush(agenda, (rank[pair], leader, follower - leader))
        return self.look_up([segment[i:i + n] for i, n in enumerate(length) if n])

    def look_up(self, symbols: list[str]) -> list[int]:
        """Ids of merged symbols; bytes for those outside the vocabulary."""
        ids: list[int] = []
        for symbol in symbols:
            found = self.ids.get(symbol)
            if found is None:
                ids.extend([self.byte_ids[b] for b in symbol.encode()])
            else:
                ids.append(found)
        return ids

    def library_ids(self, segment: str) -> list[int]:
        """The library's ids of one segment.  It puts a space mark before every
        text, so a segment without one is read behind a line feed."""
        if segment[0] == SPACE_MARK:
            return self.library.encode(segment[1:]) if len(segment) > 1 else [self.ids[SPACE_MARK]]
        return self.library.encode("\n" + segment)[2:]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin and end ids."""
        if not text:
            return []
        ids: list[int] = []
        cache = self.cache
        for segment in SEGMENT.findall(SPACE_MARK + text.replace(" ", SPACE_MARK)):
            found = cache.get(segment)
            if found is None:
                short = len(segment) <= CACHED_LENGTH
                found = self.merge_word(segment) if short else self.merge_long(segment)
                if found != self.library_ids(segment):
                    raise ValueError(f"the library encodes {segment[:80]!r} differently")
                if short:
                    if len(cache) >= CACHED_SEGMENTS:
                        cache.clear()
                    cache[segment] = found
            ids += found
        return ids


_encoders: dict[str, MergeEncoder] = {}


def encoder(model_path: str) -> MergeEncoder:
    """The process's encoder for a model, loaded once."""
    if model_path not in _encoders:
        _encoders[model_path] = MergeEncoder(model_path)
    return _encoders[model_path]


def encode_and_decode(text: Column, model_path: str) -> Column:
    """A struct per text: its piece ids and the text that the library decodes
    from them.  Every segment that a worker merges is checked against the
    library's own encoding; a difference fails the job.

    A null text counts as empty and gives no ids and an empty decoded text.
    ``model_path`` must be readable on every executor.
    """

    @F.pandas_udf(ENCODED)
    def kernel(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = encoder(model_path)
        for texts in batches:
            plain = [t or "" for t in texts]
            ids = [own.encode(t) for t in plain]
            yield pd.DataFrame({"ids": ids, "decoded": [own.library.decode(i) if i else "" for i in ids]})

    return kernel(text)


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and the fields of ``encode_and_decode`` for every document.

    Repeated rows are encoded each; extra columns are ignored."""
    encoded = docs.select("doc_id", encode_and_decode(F.col("text"), model_path or default_model()).alias("e"))
    return encoded.select("doc_id", "e.ids", "e.decoded")


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the
    text decoded from them, for comparing encoders across systems."""
    configure(spark)
    encoded = encode_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
