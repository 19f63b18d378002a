"""Exact near-duplicate join on word shingles, by grouped prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Sets are ordered alike, frequent shingles last, so linked sets must
share a shingle within a short prefix. Documents with equal sets are one, and
documents with equal prefix and size form a group; the join works on groups.

A large family of near copies would link every member with every other. Since
the result is the connected classes, links are found in two steps. First every
group is compared with the smallest group it shares a prefix shingle with, and
every member with its group's leader: one comparison per document. Then only
members that still lie in different classes and share a prefix shingle are
compared. No link between different classes is lost.

Most unequal pairs fall to an exact bound before their sets are fetched: each
set carries the parities of its shingles in 2048 bits, and two sets differ in at
least as many shingles as their parities differ in bits.

Defined cases: a NULL or empty text has an empty set and links with nothing; a
text with fewer words than a shingle has its whole word sequence as its only
one; rows that share an id are one document, linked with what any of them links
with; rows with a NULL id are left out; an empty table gives an empty result;
other columns are not carried along.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import connected_components
from cumulus.llm.tokens import SLICE_BYTES, Splitter, distinct_per_row, lists, mix, pieces, shingles, utf8
from cumulus.session import materialize

LOAD_BITS = 18
BROADCAST_PAIRS = 1_000_000
#: Texts that are compared with one other in a task.
MEMBERS = 256
#: 64-bit words of shingle parities; they tell sets of up to about 9,000 shingles apart.
PARITY_WORDS = 32
PARITIES = [f"p{k}" for k in range(PARITY_WORDS)]


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every row's distinct shingle hashes, ascending, and the row bounds."""
    words = Splitter().words(*utf8(texts))
    return distinct_per_row(*shingles(words, len(texts), size))


def _frequency_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How over-full each of 2**LOAD_BITS shingle buckets is, as a small number.

    The table has a fixed size however large the corpus is. It only orders the
    shingles, so two shingles in one bucket cost time, never a link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << LOAD_BITS, np.int64)
        for batch in pieces(batches, "text", SLICE_BYTES):
            sets, _ = _shingle_sets(batch.column(0), size)
            total += np.bincount((sets >> np.uint64(64 - LOAD_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used // 1024, "place": used % 1024, "n": total[used]})

    rows = texts.select("text").mapInArrow(count, "bucket long, place long, n long")
    totals = rows.groupBy("bucket", "place").agg(F.sum("n").alias("n")).toArrow()
    load = np.zeros(1 << LOAD_BITS)
    load[totals["bucket"].to_numpy() * 1024 + totals["place"].to_numpy()] = totals["n"].to_numpy()
    usual = max(load.mean(), 1.0) + 4 * math.sqrt(max(load.mean(), 1.0))
    return np.clip(np.ceil(np.log2(np.maximum(load / usual, 1))), 0, 63).astype(np.uint8)


def _fingerprints(texts: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document the size of its set, a hash of it, its prefix and its parities."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SLICE_BYTES):
            sets, firsts = _shingle_sets(batch.column(1), size)
            n = np.diff(firsts)
            row = np.repeat(np.arange(len(n)), n)
            level = shared.value[(sets >> np.uint64(64 - LOAD_BITS)).astype(np.int64)]
            order = np.lexsort((sets, level, row))
            prefix = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            place = np.arange(len(sets)) - firsts[row]
            chosen = order[place < prefix[row]]
            whole = np.concatenate(([0], np.cumsum(mix(sets), dtype=np.uint64))).astype(np.uint64)
            bit = (mix(sets + np.uint64(1)) >> np.uint64(53)).astype(np.int64)
            parity = np.zeros((len(n), PARITY_WORDS), np.uint64)
            np.bitwise_xor.at(parity, (row, bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
            bounds = np.concatenate(([0], np.cumsum(prefix)))
            tops = np.concatenate(([0], np.cumsum(mix(sets[chosen] + np.uint64(2)), dtype=np.uint64))).astype(np.uint64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n, pa.int64()), pa.array((whole[firsts[1:]] - whole[firsts[:-1]]).view(np.int64)),
                pa.array((tops[bounds[1:]] - tops[bounds[:-1]]).view(np.int64)), lists(sets[chosen], bounds),
                *[pa.array(parity[:, k].view(np.int64)) for k in range(PARITY_WORDS)],
            ], ["id", "n", "set_hash", "prefix_hash", "prefix", *PARITIES])

    return texts.mapInArrow(run, "id long, n long, set_hash long, prefix_hash long, prefix array<long>, "
                            + ", ".join(f"{p} long" for p in PARITIES))


def _may_link(percent: int) -> Column:
    """Whether sizes and parities of sides a and b allow the threshold.

    At similarity p / 100, two sets differ in (100 - p) / (100 + p) of their
    summed sizes at most.
    """
    a, b = F.col("a.n"), F.col("b.n")
    differing = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITIES), F.lit(0))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * differing <= (100 - percent) * (a + b))


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """How many values two ascending arrays without repeats share."""
    both = np.concatenate((x, y))
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the threshold, compared exactly.

    The pairs are broadcast to the texts while there are at most BROADCAST_PAIRS, and
    shuffled with them beyond that. Texts travel rather than their sets, which take
    several times the space. Each b goes to its a; an a with many of them is sent to
    several tasks, so that each has MEMBERS or so to compare.
    """
    pairs = materialize(pairs.distinct())
    near = F.broadcast if pairs.count() <= BROADCAST_PAIRS else (lambda frame: frame)
    shares = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS).alias("shares"))
    dealt = pairs.join(near(shares), "a").select("a", F.pmod(F.xxhash64("b"), "shares").alias("share"), "b")
    wanted = dealt.select(F.col("a").alias("id"), "a", "share", F.lit(0).alias("member")).distinct().unionByName(
        dealt.select(F.col("b").alias("id"), "a", "share", F.lit(1).alias("member")))
    rows = texts.join(near(wanted), "id").repartition("a", "share").sortWithinPartitions("a", "share", "member")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every group is one text, or those of all rows with its id, followed by its members.
        leaders, open_group = [], False
        for batch in pieces(batches, "text", SLICE_BYTES):
            sets, firsts = _shingle_sets(batch.column(3), size)
            found = []
            for row, (a, b, member) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(3)))):
                own = sets[firsts[row]:firsts[row + 1]]
                if not member:
                    leaders = [*leaders, own.copy()] if open_group else [own.copy()]
                    open_group = True
                    continue
                open_group = False
                if any((100 + percent) * _common(x, own) >= percent * (len(x) + len(own)) for x in leaders):
                    found.append((a, b))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])

    return rows.select("a", F.col("id").alias("b"), "member", "text").mapInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                           min_percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) per document; a class is named by its smallest id."""
    texts = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    prints = materialize(_fingerprints(texts, shingle_words, min_percent, _frequency_levels(texts, shingle_words)))
    return _classes(prints, texts, shingle_words, min_percent).select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def _classes(prints: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    filled = prints.where("n > 0")
    sets = filled.groupBy("set_hash", "n").agg(F.min("id").alias("id"), *[
        F.any_value(c).alias(c) for c in ("prefix_hash", *PARITIES)])
    sets = materialize(sets)
    heads = sets.groupBy("prefix_hash", "n").agg(F.min_by(F.struct("id", *PARITIES), "id").alias("head"))
    heads = heads.select("n", "prefix_hash", "head.*")

    # Shingles found in the prefixes of two groups or more, with those groups.
    groups = prints.join(heads.select("id"), "id", "left_semi").select("id", "n", F.explode("prefix").alias("shingle"))
    often = groups.groupBy("shingle").agg(F.count("*").alias("k"), F.min("id").alias("leader"), F.min_by("n", "id").alias("leader_n")).where("k > 1")
    entries = materialize(groups.join(often, "shingle").select("shingle", "id", "n", "leader", "leader_n"))

    # Sizes rule out most pairs before the parities are attached.
    near_sizes = 100 * F.least("n", "leader_n") >= percent * F.greatest("n", "leader_n")
    to_leader = entries.where((F.col("id") != F.col("leader")) & near_sizes).select(
        F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    slim = heads.select("id", "n", *PARITIES)
    across = to_leader.join(slim.select(F.col("id").alias("a"), F.struct("n", *PARITIES).alias("x")), "a").join(
        slim.select(F.col("id").alias("b"), F.struct("n", *PARITIES).alias("y")), "b")
    across = across.select(F.struct("a", "x.*").alias("a"), F.struct("b", "y.*").alias("b"))
    inside = sets.alias("s").join(heads.alias("h"), ["prefix_hash", "n"]).where("s.id <> h.id").select(
        F.struct(F.col("h.id").alias("a"), F.col("n"), *[F.col(f"h.{p}") for p in PARITIES]).alias("a"),
        F.struct(F.col("s.id").alias("b"), F.col("n"), *[F.col(f"s.{p}") for p in PARITIES]).alias("b"))
    likely = across.unionByName(inside).where(_may_link(percent)).select("a.a", "b.b").groupBy("b").agg(F.min("a").alias("a"))
    first = materialize(_verified(likely.select("a", "b"), texts, size, percent))
    found = connected_components(first)

    # Members of groups that share a shingle but not yet a class.
    members = sets.join(heads.select("prefix_hash", "n", F.col("id").alias("head")), ["prefix_hash", "n"]).join(
        found, "id", "left").select("id", "n", "head", F.coalesce("component", "id").alias("class"), *PARITIES)
    members = materialize(members)
    spread = members.groupBy("head").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    shared = entries.select("shingle", F.col("id").alias("head")).join(spread, "head")
    mixed = shared.groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("shingle")
    alone = spread.where("low < high").select(F.col("head").alias("shingle"), "head")
    open_entries = shared.join(mixed, "shingle", "left_semi").select("shingle", "head").unionByName(alone)
    side = materialize(open_entries.join(members, "head").drop("head"))
    rest = side.alias("a").join(side.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") < F.col("b.class")) & _may_link(percent))
    second = _verified(rest.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), texts, size, percent)

    links = first.unionByName(second)
    copies = filled.join(sets.select("set_hash", "n", F.col("id").alias("set_id")), ["set_hash", "n"]).select("id", "set_id")
    repeated = copies.groupBy("id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a < b").select("a", "b")
    classes = connected_components(links.unionByName(repeated))
    named = copies.join(classes.withColumnRenamed("id", "set_id"), "set_id", "left").groupBy("id").agg(
        F.min(F.coalesce("component", "set_id")).alias("component"))
    sizes = prints.groupBy("id").agg(F.max("n").alias("n"))
    return sizes.join(named, "id", "left").select("id", "n", F.coalesce("component", "id").alias("component"))
