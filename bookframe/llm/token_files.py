"""Files of token ids for training, in patched frame-of-reference blocks.

A block holds up to 8,192 ids.  It stores the least of them, and how far each one
lies above that in as many bits as nine tenths of them need.  The others are
exceptions: their place and the bits that did not fit follow in two lists.  A file
is a row of blocks, then where each block starts, then the id and the first token
of every document, so any range of tokens is read without the blocks before it.

Every task writes the documents of one range of ids to a file of its own with a
new name and reports it; the reports form the list of files.  A task that is run
again leaves a file that no list names.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, run_dir

BLOCK = 8192
FITTING = 0.9
HEAD = struct.Struct("<IHHB")  # least id, count less 1, exceptions, bits
TAIL = struct.Struct("<QQQ8s")  # documents, blocks, tokens, mark
MARK = b"IDBLOCK1"

FILES = "part int, path string, tokens long, documents long"

# A space between two visible characters starts a new piece of text for the
# tokenizer whatever stands around it, and so does a sign after a letter.
VISIBLE = "!-~¡-¬®-ɏ"
LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
CUT = re.compile(f"(?<=[{VISIBLE}])(?= [{VISIBLE}])|(?<=[{LETTER}])(?=[!-&(-/:-@])")
WORD = re.compile(f"[{VISIBLE}](.*[{VISIBLE}])?", re.DOTALL)

# Pieces a worker remembers ids of; a bound on memory that changes no result.
CACHED_PIECES = 1_000_000


def pack(ids: np.ndarray) -> bytes:
    """One block of at least one and at most ``BLOCK`` ids below 2**32."""
    least = int(ids.min())
    above = (ids - least).astype("<u4")
    needed = np.frexp(above.astype(np.float64))[1]
    width = int(np.searchsorted(np.cumsum(np.bincount(needed)), FITTING * len(ids)))
    odd = np.flatnonzero(needed > width)
    bits = np.unpackbits(above.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little") if width else above[:0]
    return b"".join([HEAD.pack(least, len(ids) - 1, len(odd), width), np.packbits(bits, bitorder="little").tobytes(),
                     odd.astype("<u2").tobytes(), (above[odd] >> np.uint32(width)).astype("<u4").tobytes()])


def unpack(block: bytes) -> np.ndarray:
    """The ids of a block."""
    least, count, exceptions, width = HEAD.unpack_from(block)
    count += 1
    ids = np.zeros((count, 4), np.uint8)
    at = HEAD.size + (count * width + 7) // 8
    if width:
        bits = np.unpackbits(np.frombuffer(block, np.uint8, at - HEAD.size, HEAD.size), count=count * width, bitorder="little")
        packed = np.packbits(bits.reshape(count, width), axis=1, bitorder="little")
        ids[:, :packed.shape[1]] = packed
    above = ids.view("<u4").reshape(-1)
    places = np.frombuffer(block, "<u2", exceptions, at)
    above[places] |= np.frombuffer(block, "<u4", exceptions, at + 2 * exceptions) << np.uint32(width)
    return above + np.uint32(least)


class Writer:
    """Writes documents' ids to an open binary file, a block at a time."""

    def __init__(self, file):
        self.file, self.tokens, self.waiting, self.n_waiting = file, 0, [], 0
        self.blocks, self.doc_ids, self.starts, self.at = [], [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.starts.append(self.tokens)
        self.tokens += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= 64 * BLOCK:
            self.write_blocks(BLOCK)

    def write_blocks(self, least: int) -> None:
        """Write out waiting ids as long as there are ``least``."""
        ids = np.concatenate([np.zeros(0, np.uint32), *self.waiting])
        done = 0
        while len(ids) - done >= least:
            block = pack(ids[done:done + BLOCK])
            self.blocks.append(self.at)
            self.at += self.file.write(block)
            done += BLOCK
        self.waiting, self.n_waiting = [ids[done:]], max(len(ids) - done, 0)

    def close(self) -> None:
        self.write_blocks(1)
        for index in (self.blocks + [self.at], self.doc_ids, self.starts):
            self.file.write(np.array(index, "<i8").tobytes())
        self.file.write(TAIL.pack(len(self.doc_ids), len(self.blocks), self.tokens, MARK))


NO_ID = -(1 << 63)  # stands for a missing document id


class Reader:
    """Reads ids from an open seekable file that ``Writer`` wrote."""

    def __init__(self, file):
        self.file = file
        size = file.seek(0, os.SEEK_END)
        file.seek(size - TAIL.size)
        documents, blocks, self.tokens, mark = TAIL.unpack(file.read(TAIL.size))
        if mark != MARK:
            raise ValueError("not a file of token ids, or cut short")
        file.seek(size - TAIL.size - 8 * (blocks + 1 + 2 * documents))
        index = np.frombuffer(file.read(8 * (blocks + 1 + 2 * documents)), "<i8")
        self.blocks, self.doc_ids, self.starts = np.split(index, [blocks + 1, blocks + 1 + documents])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Tokens ``start`` to ``end``, the last not included."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK + 1
        self.file.seek(int(self.blocks[first]))
        data = self.file.read(int(self.blocks[last] - self.blocks[first]))
        cuts = self.blocks[first:last + 1] - self.blocks[first]
        return np.concatenate([unpack(data[a:b]) for a, b in zip(cuts, cuts[1:])])[start - first * BLOCK:end - first * BLOCK]


class Encoder:
    """The library's encoding of whole texts, worked out once for every distinct word."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_path)
        self.known: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[list[str]]) -> list[bytes]:
        """Ids, as 32-bit numbers, of texts that are given cut into pieces."""
        new = list({p for text in pieces for p in text if p not in self.known})
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known.clear()
            new = list({p for text in pieces for p in text})
        for piece, found in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()
        return [b"".join([self.known[p] for p in text]) for text in pieces]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of every text."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        distinct, code = words.dictionary.to_pylist(), words.indices.to_numpy()
        # Ids of each distinct word behind a space, unless they depend on the text around it.
        plain = np.array([WORD.fullmatch(w) is not None for w in distinct], bool)
        ids = self.encode_pieces([CUT.split(" " + w) if p else [] for w, p in zip(distinct, plain)])
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        table, starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        ends = split.offsets.to_numpy()
        for text, first, end in zip(texts, ends, ends[1:]):
            others = code[first + 1:end]
            if not plain[code[first:end]].all():
                yield np.frombuffer(self.encode_pieces([CUT.split(text)])[0], "<u4")
                continue
            size = sizes[others]
            places = np.repeat(starts[others] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            start = self.encode_pieces([CUT.split(distinct[code[first]])])[0]
            yield np.concatenate([np.frombuffer(start, "<u4"), table[places]])


_encoders: dict[str, Encoder] = {}


def encoder(tokenizer_path: str) -> Encoder:
    """The process's encoder for a vocabulary, loaded once."""
    if tokenizer_path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        _encoders[tokenizer_path] = Encoder(tokenizer_path)
    return _encoders[tokenizer_path]


def file_system(path: str):
    """The file system of a shared path, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, files: int | None = None) -> DataFrame:
    """Encode ``text`` of all ``docs`` and write the ids, with ``end_id`` after every
    document, to files in ``folder`` in ascending order of ``doc_id``.

    Returns the list of files (``part``, ``path``, ``tokens``, ``documents``), which is
    also kept as Parquet in the folder ``files`` there.  A null text is empty.  Rows
    without an id come first; rows that share one are documents of their own, ordered
    by a hash of their text.  ``files`` is the largest number of files, by default
    the session's number of shuffle partitions.  ``tokenizer_path`` must be readable
    on every executor, and ``folder`` shared by all."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(tokenizer_path)
        system, base = file_system(folder)
        part = TaskContext.get().partitionId()
        path = f"{base}/part-{part:05d}-{uuid.uuid4().hex}.ids"
        writer = None
        end = np.array([end_id], np.uint32)
        for batch in batches:
            if writer is None and len(batch):
                system.create_dir(base, recursive=True)
                writer = Writer(system.open_output_stream(path))
            for doc_id, ids in zip(batch["doc_id"], own.encode([t or "" for t in batch["text"]])):
                writer.add(None if pd.isna(doc_id) else int(doc_id), np.append(ids, end))
        if writer is not None:
            writer.close()
            writer.file.close()
            yield pd.DataFrame({"part": [part], "path": [path], "tokens": [writer.tokens], "documents": [len(writer.starts)]})

    # The last key parts repeated rows, which could otherwise only go to one file.
    order = [F.col("doc_id"), F.xxhash64("text"), F.col("row")]
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    ranged = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
    listed = ranged.sortWithinPartitions(*order).select("doc_id", "text").mapInPandas(write, FILES)
    listed.write.mode("errorifexists").parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_documents(files: DataFrame, folder: str, at_once: int = 1 << 20) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of every document in the listed files, read back from them.

    A task reads one file, about ``at_once`` tokens at a time or one document."""
    from pyspark.sql import Window

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one short row per file
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = file_system(folder)
        for batch in batches:
            for path, first in zip(batch["path"], batch["first"]):
                with system.open_input_file(path) as file:
                    reader = Reader(file)
                    ends = np.append(reader.starts[1:], reader.tokens)
                    done = 0
                    while done < len(ends):
                        base = int(reader.starts[done])
                        stop = max(int(np.searchsorted(ends, base + at_once, "right")), done + 1)
                        data = reader.ids(base, int(ends[stop - 1])).astype("<u4")
                        starts = reader.starts[done:stop]
                        sums = [crc32(data[a:b]) for a, b in zip(starts - base, ends[done:stop] - base)]
                        doc_ids = pd.Series(reader.doc_ids[done:stop], dtype="Int64")
                        yield pd.DataFrame({"doc_id": doc_ids.mask(doc_ids == NO_ID), "start": starts + first,
                                            "n_tokens": ends[done:stop] - starts, "ids_crc32": sums})
                        done = stop

    return (placed.repartition(max(files.count(), 1))
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus's token ids to files below the shared folder, and return
    where each document lies in them, with a checksum of its ids."""
    configure(spark)
    folder = run_dir(spark, "token-files")
    files = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer(), folder)
    return read_documents(files, folder)
