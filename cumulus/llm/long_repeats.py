"""Removing every byte that lies in a long string found more than once.

Whole texts are compared as UTF-8 bytes. A string of ``length`` bytes counts as
repeated if it also starts anywhere else, in any document; overlaps count.

All strings of that length would be far too many to compare one by one. Each has
a representative: the smallest-hashed short piece inside it, so equal strings
have equal ones. Neighbouring strings with one representative form a unit.
First units are counted, by representative and by their whole stretch of text:
a unit whose representative is unique has no repeat, one whose stretch recurs
consists of repeats. The units in between, mostly at the edges of copied
passages, are cut into ranges at fixed distances from the representative, so that
equal strings lie in equal ranges. A range whose strings have only unique bytes in
common has no repeat, one whose stretch recurs consists of repeats, and only what
is left is compared string by string. Of stretches already known to recur, one
copy stays in play, as it may be the only partner of an open string. All counts are
grouped hashes, so a passage in any share of the documents is no task of its own.

Defined cases: a NULL or empty text has nothing to remove; rows that repeat each
other lose all their long texts; an empty table gives an empty result. Result
columns replace input columns of the same name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.batches import add_columns
from cumulus.llm.tokens import _byte_values, _powers, counted, mix, pieces, utf8
from cumulus.session import work_folder

PIECE = 50
SLICE = 1 << 20


class _Strings:
    """Hashes of any stretches of a text buffer."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers.upto(len(data) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_values(False)[data] * up[:-1], dtype=np.uint64)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    least, have = values, 1
    while 2 * have <= width:
        least, have = np.minimum(least[:-have], least[have:]), 2 * have
    return np.minimum(least[:len(values) - width + 1], least[width - have:]) if have < width else least


def _units(data: np.ndarray, offsets: np.ndarray, length: int):
    """Row, first and last string start, representative's place and hash, and stretch's hash of every unit."""
    strings = _Strings(data)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(data) - PIECE + 1)
    small = strings.hashes(at, at + PIECE)
    ranked = (small >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    best = (_sliding_least(ranked, length - PIECE + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(best)]
    inside = np.flatnonzero(np.arange(len(best)) + length <= offsets[row + 1])
    new = np.ones(len(inside), bool)
    new[1:] = (best[inside][1:] != best[inside][:-1]) | (row[inside][1:] != row[inside][:-1])
    first = np.flatnonzero(new)
    a, b = inside[first], inside[np.append(first[1:], len(inside)) - 1] if len(first) else inside[first]
    return row[a], a, b, best[a], small[best[a]], strings.hashes(a, b + length)


def _members(lists: pa.ListArray, *names: str) -> list[np.ndarray]:
    """For a column of struct lists, every member's row and the named fields."""
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return [row, *(lists.flatten().field(name).to_numpy(zero_copy_only=False) for name in names)]


def _batch(schema: str, *columns) -> pa.RecordBatch:
    """A record batch from arrays in the order of a DDL schema; hashes become signed."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    signed = [c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c for c in columns]
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c.astype(kinds[kind].to_pandas_dtype()), kinds[kind]) for c, (_, kind) in zip(signed, fields)],
        [name for name, _ in fields])


def _kept(frame: DataFrame, path: str) -> DataFrame:
    """The frame, written to shared storage and read back."""
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _having(frame: DataFrame, keys: DataFrame, path: str) -> DataFrame:
    """The rows whose key is in ``keys``.

    The keys are kept first. Then both sides of the join come straight from a
    shuffle, and adaptive execution can split a frequent key's rows.
    """
    return frame.join(_kept(keys, path).hint("merge"), keys.columns, "left_semi")


def _recurring(frame: DataFrame, key: str, path: str) -> DataFrame:
    """The rows whose key more than one row has."""
    return _having(frame, frame.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key), path)


def _open_and_partners(frame: DataFrame, shared: str, path: str) -> DataFrame:
    """One row for each stretch, ``known`` if its strings are known to repeat.

    Known ones stay only where an open one has the same ``shared`` hash.
    """
    others = [c for c in frame.columns if c not in ("stretch", "known")]
    one = frame.groupBy("stretch").agg(F.count("*").alias("n"), F.first("known").alias("was_known"), *[F.first(c).alias(c) for c in others])
    one = one.select(*others, ((F.col("n") > 1) | F.col("was_known")).alias("known"))
    return _having(one, one.where("not known").select(shared).distinct(), path)


def _free_name(name: str, frame: DataFrame) -> str:
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name = f"_{name}"
    return name


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """(row_key, first, last): the starts of all strings of ``length`` bytes found more than once.

    ``texts`` has ``row_key`` and ``text``.
    """
    folder = work_folder(texts.sparkSession, "repeats")
    width = math.isqrt(length - PIECE) + 1
    unit_schema = "row_key long, first int, last int, anchor int, piece long, stretch long"

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SLICE):
            data, offsets = utf8(batch.column("text"))
            row, a, b, anchor, piece, stretch = _units(data, offsets, length)
            start = offsets[row]
            yield _batch(unit_schema, batch.column("row_key").take(pa.array(row)), a - start, b - start, anchor - start, piece, stretch)

    found = texts.mapInArrow(units, unit_schema)
    suspects = _kept(_recurring(found, "piece", f"{folder}/pieces").withColumn("known", F.lit(False)), f"{folder}/suspects")
    settled = _recurring(suspects, "stretch", f"{folder}/recurring_units")

    # The bytes of every unit still in play, so that texts are not needed again.
    in_play = _open_and_partners(suspects, "piece", f"{folder}/open_pieces").groupBy("row_key").agg(
        F.collect_list(F.struct("first", "last", "anchor", "known")).alias("units"))
    bytes_schema = "row_key long, unit int, last int, anchor int, known boolean, bytes binary"

    def unit_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SLICE):
            data, offsets = utf8(batch.column("text"))
            row, first, last, anchor, known = _members(batch.column("units"), "first", "last", "anchor", "known")
            sizes = last.astype(np.int64) - first + length
            item, place = counted(sizes)
            stretches = pa.Array.from_buffers(pa.binary(), len(row), [
                None, pa.py_buffer(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)),
                pa.py_buffer(data[(offsets[row] + first)[item] + place])])
            yield _batch(bytes_schema, batch.column("row_key").take(pa.array(row)), first, last, anchor, known, stretches)

    stretches = _kept(texts.join(in_play.hint("merge"), "row_key").mapInArrow(unit_bytes, bytes_schema), f"{folder}/stretches")
    range_schema = "row_key long, unit int, first int, last int, known boolean, core long, stretch long"

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "bytes", SLICE):
            data, offsets = utf8(batch.column("bytes"))
            unit, end, anchor, known = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("unit", "last", "anchor", "known"))
            nearest = (anchor - end) // width
            row, place = counted((anchor - unit) // width - nearest + 1)
            latest = anchor[row] - (nearest[row] + place) * width
            first, last = np.maximum(latest - width + 1, unit[row]), np.minimum(latest, end[row])
            shift = offsets[row] - unit[row]
            strings = _Strings(data)
            yield _batch(range_schema, batch.column("row_key").take(pa.array(row)), unit[row], first, last, known[row],
                         strings.hashes(latest + shift, latest - width + 1 + length + shift),
                         strings.hashes(first + shift, last + length + shift))

    cut = stretches.mapInArrow(ranges, range_schema)
    shared = cut.groupBy("core").agg(F.count("*").alias("n"), F.min("known").alias("all_known")).where("n > 1 and not all_known")
    cut = _kept(_having(cut, shared.select("core"), f"{folder}/shared_cores"), f"{folder}/ranges")
    settled_ranges = _recurring(cut, "stretch", f"{folder}/recurring_ranges").where("not known")

    last_ones = _open_and_partners(cut, "core", f"{folder}/open_cores").groupBy("row_key", "unit").agg(
        F.collect_list(F.struct("first", "last", F.col("known").alias("partner"))).alias("ranges"))
    string_schema = "row_key long, first int, known boolean, string long"

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "bytes", SLICE):
            data, offsets = utf8(batch.column("bytes"))
            row, first, last, known = _members(batch.column("ranges"), "first", "last", "partner")
            item, place = counted(last.astype(np.int64) - first + 1)
            row, start = row[item], first[item] + place
            at = start - batch.column("unit").to_numpy()[row] + offsets[row]
            yield _batch(string_schema, batch.column("row_key").take(pa.array(row)), start, known[item], _Strings(data).hashes(at, at + length))

    single = _kept(stretches.select("row_key", "unit", "bytes").join(last_ones.hint("merge"), ["row_key", "unit"])
                   .mapInArrow(strings, string_schema), f"{folder}/strings")
    single = _recurring(single, "string", f"{folder}/recurring_strings").where("not known")
    place = ["row_key", "first", "last"]
    return settled.select(place).unionByName(settled_ranges.select(place)).unionByName(
        single.withColumn("last", F.col("first")).select(place))


def remove_long_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Every row with ``kept`` (its remaining bytes), ``n_bytes``, ``n_removed``, ``n_spans`` and ``removed``.

    ``removed`` lists the removed stretches as (start, end) in bytes. ``length``
    is PIECE bytes at least.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    key = F.xxhash64(*[F.col(c) for c in docs.columns if c != text][:1], whole)
    row_key, repeats = _free_name("row_key", docs), _free_name("repeats", docs)
    spans = repeated_starts(docs.select(key.alias("row_key"), whole.alias("text")), length).groupBy(F.col("row_key").alias(row_key)).agg(
        F.collect_set(F.struct("first", "last")).alias(repeats))
    joined = docs.select("*", key.alias(row_key)).join(spans, row_key, "left").drop(row_key)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = utf8(batch.column(text))
        row, first, last = _members(batch.column(repeats), "first", "last")
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, first + offsets[row], 1)
        np.add.at(change, last + length + offsets[row], -1)
        gone = np.cumsum(change[:-1]) > 0
        before = np.concatenate(([False], gone[:-1]))
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after = np.concatenate((gone[1:], [False]))
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        starts, ends = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after) + 1
        left = np.concatenate(([0], np.cumsum(~gone)))[offsets]
        rows = np.searchsorted(offsets, starts, "right") - 1
        span_bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        removed = pa.ListArray.from_arrays(pa.array(span_bounds.astype(np.int32)), pa.StructArray.from_arrays(
            [pa.array(starts - offsets[rows]), pa.array(ends - offsets[rows])], ["start", "end"]))
        remaining = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [
            None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[~gone]))]).cast(pa.binary())
        return [remaining, pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(left)), pa.array(np.diff(span_bounds)), removed]

    return add_columns(joined, text, "kept binary, n_bytes long, n_removed long, n_spans long, "
                       "removed array<struct<start: long, end: long>>", compute).drop(repeats)
