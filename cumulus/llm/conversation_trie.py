"""Which conversations begin alike: a trie of their turns, with totals for every subtree.

Training on conversations that share their first turns can process those turns once. A
node stands for one sequence of turns (role and text); the conversations that begin with
it are its members. Nodes are told apart by a chained 128-bit hash, so Spark finds them by
grouping and no trie is ever built in one place.

Totals of subtrees need every node to reach all its ancestors. In a conversation of
thousands of turns that would be far too many pairs, and going up turn by turn far too
many rounds. So depths are cut into bands of a fixed height. A node explodes only to its
ancestors in its band. The nodes at the bands' tops form a trie of their own, which is
``band`` times less deep and is treated in the same way, until one band holds it. Then the
completed totals of the tops go back down, each to its ancestors in the band above. With
bands of eight, a million turns take seven steps up and seven down.

Defined cases: NULL roles and texts count as empty; NULL turn numbers come first, and
turns with equal numbers are ordered by a digest; repeated rows are turns of their own.
Rows with a NULL id are left out. Conversations without turns are members of the root if
they are listed. Without any conversation the result is empty. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.session import materialize

ROOT = b"\0" * 16
#: Ids of one node are joined to texts of about so many characters before they meet in one task.
BLOCK = 1 << 16


class Path:
    """The nodes above the next turn of a conversation that it explodes to.

    ``levels[k]`` holds those whose depth is a multiple of ``band ** k``, from the top of
    the current band of that level on.
    """

    def __init__(self, band: int):
        self.band, self.depth, self.node, self.levels = band, 0, ROOT, [[ROOT]]

    def step(self, digest: bytes) -> list[list[bytes]]:
        """Go on to the next turn's node and return its ancestors by level."""
        self.depth += 1
        self.node = blake2b(self.node + digest, digest_size=16).digest()
        above, width = [], 1
        for level in self.levels:
            if self.depth % width:
                return above
            above.append(list(level))
            width *= self.band
            if self.depth % width == 0:
                level.clear()
            level.append(self.node)
        if self.depth % width == 0:
            self.levels.append([ROOT, self.node])
            above.append([ROOT])
        return above


OCCURRENCE = "id {id}, depth long, node binary, above array<array<binary>>, chars long, ends boolean"


def _occurrences(turns: DataFrame, conversations: DataFrame | None, id: str, turn: str, role: str, text: str, band: int) -> DataFrame:
    """One row for every conversation and each of its depths, from 0."""
    who, said = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in (role, text))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.char_length(who).cast("string"), F.lit(":"), who, said), 256)), 1, 16)
    rows = turns.select(turns[id].alias("id"), turns[turn].cast("long").alias("turn"), digest.alias("digest"), F.char_length(said).cast("long").alias("chars"))
    if conversations is not None:
        listed = conversations.select(conversations[id].alias("id")).distinct()
        rows = rows.unionByName(listed, allowMissingColumns=True)
    # The rows that only list a conversation have no digest and come first.
    rows = rows.where("id IS NOT NULL").repartition("id").sortWithinPartitions("id", F.col("digest").isNotNull(), "turn", "digest")
    schema = OCCURRENCE.format(id=turns.schema[id].dataType.simpleString())

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "depth", "node", "above", "chars", "ends"]
        current, path, waiting, kind = None, None, None, None

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.binary(), pa.list_(pa.list_(pa.binary())), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(column, k) for column, k in zip(zip(*found), kinds)], names)

        for batch in batches:
            found, kind = [], batch.column(0).type
            for key, digest, chars in zip(*(batch.column(c).to_pylist() for c in ("id", "digest", "chars"))):
                if path is None or key != current:
                    if waiting is not None:
                        found.append((*waiting, True))
                    current, path = key, Path(band)
                    waiting = (key, 0, ROOT, [], 0)
                if digest is not None:
                    found.append((*waiting, False))
                    above = path.step(digest)
                    waiting = (key, path.depth, path.node, above, chars)
            if found:
                yield batch_of(found)
        if waiting is not None:
            yield batch_of([(*waiting, True)])

    return rows.mapInArrow(follow, schema)


def _ending_ids(occurrences: DataFrame) -> DataFrame:
    """(node, ends_sha256): a checksum of the ids of the conversations that end at a node, in order.

    A node may have any share of all ids. They are sorted by range over all tasks and
    joined to blocks there; only the blocks' texts go through one hash, which cannot be
    divided.
    """
    ends = occurrences.where("ends").select("node", "id").repartitionByRange("node", "id").sortWithinPartitions("node", "id")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, ids, size = None, None, [], 0
        for batch in batches:
            found = []
            for key, id in zip(*(column.to_pylist() for column in batch.columns)):
                if key != node or size > BLOCK:
                    if ids:
                        found.append((node, first, ",".join(ids)))
                    node, first, ids, size = key, id, [], 0
                ids.append(str(id))
                size += len(ids[-1]) + 1
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), (pa.binary(), batch.column(1).type, pa.string()))], ["node", "id", "ids"])
            kind = batch.column(1).type
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([first], kind), pa.array([",".join(ids)])], ["node", "id", "ids"])

    kind = occurrences.schema["id"].dataType.simpleString()
    blocks = ends.mapInArrow(join, f"node binary, id {kind}, ids string").repartition("node").sortWithinPartitions("node", "id")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if key == node:
                    state.update(b",")
                else:
                    if state is not None:
                        found.append((node, state.hexdigest()))
                    node, state = key, sha256()
                state.update(ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), (pa.binary(), pa.string()))], ["node", "ends_sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return blocks.mapInArrow(digest, "node binary, ends_sha256 string")


def subtree_totals(nodes: DataFrame, values: list[str], band: int, deepest: int) -> DataFrame:
    """(node, values): each value summed over the node's whole subtree.

    ``nodes`` has ``node``, ``depth``, ``above`` and the values. See the module's text for
    the steps; ``deepest`` is the greatest depth.
    """
    sums = [F.sum(v).alias(v) for v in values]

    def on(width: int) -> Column:
        return F.col("depth") % width == 0

    # Up: what lies between a band's top and the next one, for tops of growing distance.
    places = nodes.select("node", "depth", "above")
    partial, width = [nodes.select("node", "depth", "above", *values)], 1
    while width <= deepest:
        level, width = len(partial) - 1, width * band
        top = F.when(on(width), F.col("node")).otherwise(F.get(F.get("above", level), F.lit(0)))
        grouped = partial[-1].select(top.alias("node"), *values).groupBy("node").agg(*sums)
        partial.append(materialize(grouped.join(places.where(on(width)), "node")))
    # Down: the tops are complete; each hands its total to the nodes above it in its band.
    complete = partial.pop()
    while partial:
        level = len(partial) - 1
        inside = partial.pop().where(~on(width))
        between = F.slice(F.get("above", level), 2, 1 << 30)
        reached = inside.select(F.explode(F.concat(between, F.array("node"))).alias("node"), *values).unionByName(
            complete.where("depth > 0").select(F.explode(between).alias("node"), *values))
        width //= band
        totals = reached.groupBy("node").agg(*sums).join(places, "node")
        complete = complete.unionByName(totals.select(*complete.columns))
        if partial:
            complete = materialize(complete)
    return complete.select("node", *values)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text", band: int = 8) -> DataFrame:
    """One row per node of the trie.

    ``conv_id`` is the smallest member and ``depth`` the number of turns; together they
    name the node. Further: ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (characters of
    the subtree's turns that need not be processed again, one turn for each member but
    one), and ``ends_sha256``, of the ids of the conversations that end here.
    ``conversations`` may list ids that have no turns.
    """
    seen = materialize(_occurrences(turns, conversations, id, turn, role, text, band))
    alike = seen.groupBy("node").agg(F.count("*").alias("n_convs"), F.min("id").alias("conv_id"), F.first(F.struct("depth", "above", "chars")).alias("at"))
    alike = materialize(alike.select("node", "n_convs", "conv_id", "at.*", F.element_at(F.get("at.above", F.lit(0)), -1).alias("parent")))
    children = alike.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(alike.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"], band, deepest)
    whole = nodes.drop("n_leaves", "saved_tokens", "above").join(totals, "node").join(_ending_ids(seen), "node", "left")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
