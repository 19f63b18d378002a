"""Harmonic packing of tokenised documents into fixed-length sequences.

Piece lengths fall into reciprocal-capacity classes: class k takes lengths up to
``capacity // k`` (and above ``capacity // (k + 1)``), and each of its sequences
holds exactly k pieces. A task therefore never has to search for a sequence that
fits, and tasks work independently of each other.

Documents are cut freely: whole sequences first, then the rest along the cheapest
way into class lengths, found once by dynamic programming over padding and cuts.
What is left in open sequences when a task ends is laid end to end; the very last
stretch becomes sequences whose lengths are powers of two, which need no padding.

Defined cases: a NULL or empty text is the end-of-document id alone; repeated
rows are packed each for itself; an empty table gives an empty result; other
input columns are not carried along.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The vocabulary's own split pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_CHARS = 1 << 20
PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def _encoding(ranks_file: str, added_file: str | None = None) -> tiktoken.Encoding:
    """The vocabulary with the added tokens that a tokenizer's JSON file lists."""
    added = {}
    if added_file:
        with open(added_file, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The text's ids, added tokens included; very long texts go in parts, cut where no token can span."""
    if len(text) <= TEXT_CHARS:
        return encoding.encode_to_numpy(text, allowed_special="all")
    parts, a = [], 0
    while a < len(text):
        cut = re.compile(r"(?<=\S)\s").search(text, a + TEXT_CHARS)
        b = cut.start() if cut else len(text)
        parts.append(encoding.encode_to_numpy(text[a:b], allowed_special="all"))
        a = b
    return np.concatenate(parts)


@lru_cache(maxsize=4)
def cut_plan(capacity: int, cost_of_cut: int = 6) -> tuple[int, ...]:
    """For each rest length, the length of its first piece.

    A piece of length n shares its sequence with capacity // n pieces, so its
    part of the padding is (capacity mod n) / (capacity // n).
    """
    best, first = [0.0] + [0.0] * capacity, [0] * (capacity + 1)
    sizes = sorted({capacity // k for k in range(1, capacity + 1)})
    for n in range(1, capacity + 1):
        best[n], first[n] = capacity / (capacity // n) - n, n
        for size in sizes:
            if size >= n:
                break
            cost = capacity / (capacity // size) - size + cost_of_cut + best[n - size]
            if cost < best[n]:
                best[n], first[n] = cost, size
    return tuple(first)


class _Packer:
    """One task's open sequences, one for each class."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, tokens, total in pieces:
            self.done.append((doc_id, start, len(tokens), tokens.tobytes(), total, self.next, offset))
            offset += len(tokens)
        self.next += 1

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        plan, start, total = cut_plan(self.capacity), 0, len(ids)
        while start < total:
            rest = total - start
            size = self.capacity if rest >= self.capacity else plan[rest]
            waiting = self.open.setdefault(self.capacity // size, [])
            waiting.append((doc_id, start, ids[start:start + size], total))
            if len(waiting) == self.capacity // size:
                self.close(self.open.pop(self.capacity // size))
            start += size

    def finish(self) -> None:
        """Lay the pieces of open sequences end to end."""
        left = [piece for k in sorted(self.open) for piece in self.open[k]]
        total, at = sum(len(piece[2]) for piece in left), 0
        self.open = {}
        while total:
            room = self.capacity if total >= self.capacity else 1 << (total.bit_length() - 1)
            total -= room
            sequence = []
            while room:
                doc_id, start, tokens, whole = left[at]
                sequence.append((doc_id, start, tokens[:room], whole))
                if len(tokens) > room:
                    left[at] = (doc_id, start + room, tokens[room:], whole)
                else:
                    at += 1
                room -= len(sequence[-1][2])
            self.close(sequence)


def pack(docs: DataFrame, ranks_file: str, id: str = "doc_id", text: str = "text", capacity: int = 1024,
         end_id: int = 0, added_file: str | None = None) -> DataFrame:
    """One row per piece: its ids (little-endian 32-bit), place in the document and in the sequence.

    A document's ids are those of its text and then ``end_id``. Added tokens of
    ``added_file``, a tokenizer's JSON file, get their own ids wherever a text has them. Sequence ids are
    unique over the table; offsets run from 0 without gaps.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_file, added_file)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)

        def ready(least: int) -> Iterator[pa.RecordBatch]:
            if len(packer.done) >= least:
                columns = zip(*packer.done)
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)
                packer.done = []

        for batch in batches:
            for doc_id, whole in zip(batch.column(0), batch.column(1)):
                packer.add(doc_id.as_py(), np.append(encode(encoding, whole.as_py()), np.uint32(end_id)).astype("<u4"))
                yield from ready(4096)
        packer.finish()
        yield from ready(1)

    rows = docs.select(F.col(id).cast("long"), F.coalesce(F.col(text), F.lit("")))
    return rows.mapInArrow(run, PIECES)
