"""Repairing the structure of conversations with the cheapest edits, and an audit of them.

A conversation should be an optional system turn followed by pairs of a user and an
assistant turn. Damaged ones have turns that are blank, repeated, cut off or given the
wrong role. Every turn is kept, given another role or deleted, and empty turns can be
inserted; each edit has a cost. The audit is the row of edits, one letter each, that
costs least; of equally cheap ones the first in ASCII order.

The search goes through the turns once. For each thing that can be expected next it
holds the best audit so far, as a linked node that shares all earlier edits with the
others. Nodes know their ancestors 1, 2, 4, ... edits back and a hash of all edits up to
them, so two equally cheap audits are compared by a search for their longest common
prefix, in logarithmic time. Equal hashes are then verified edit by edit; what has been
verified once is merged and never walked again.

Spark sorts the turns by conversation and number and streams them through the search. It
needs no texts, only each turn's faults and a digest, so that is all that is shuffled and a
conversation of any length takes little memory. Texts are streamed once more, to apply
the audits.

Defined cases: NULL roles and texts count as one space; NULL turn numbers come first, and
turns with equal numbers are ordered by role and digest. Turns with a NULL id form one
conversation. A table without turns gives no row. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.expressions import let, strip_blanks
from cumulus.llm.tokens import pieces

PAIRS = frozenset(("su", "ua", "au"))
MODULUS = (1 << 61) - 1
BASE = 0x1F3D5B79A2C4E687 % MODULUS

#: What the repaired turns so far end in: nothing, a system turn, a user turn or a whole pair.
NOTHING, SYSTEM, USER, PAIR = range(4)
#: Where a turn whose role begins with the letter leads from each of them.
AFTER = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, PAIR: USER}, "a": {USER: PAIR}}
ROLES = {"u": "user", "a": "assistant"}


@dataclass(frozen=True)
class Costs:
    """What each edit costs; ``truncated`` is added for a cut-off turn that is not deleted."""

    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edit:
    """The last edit of an audit, linked to the one before it."""

    __slots__ = ("letter", "depth", "hash", "up", "same")

    def __init__(self, letter: str, before: Edit | None):
        self.letter = letter
        self.same = self  # the node that stands for all verified to be equal
        if before is None:
            self.depth, self.hash, self.up = 0, 0, ()
            return
        self.depth = before.depth + 1
        self.hash = (before.hash * BASE + ord(letter)) % MODULUS
        up, k = [before], 0
        while k < len(up[k].up):
            up.append(up[k].up[k])
            k += 1
        self.up = tuple(up)

    def ancestor(self, depth: int) -> Edit:
        node, steps = self, self.depth - depth
        while steps:
            k = steps.bit_length() - 1
            node, steps = node.up[k], steps - (1 << k)
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.depth:
            found.append(node.letter)
            node = node.up[0]
        return "".join(reversed(found))


def _standing(node: Edit) -> Edit:
    while node.same is not node:
        node.same = node.same.same
        node = node.same
    return node


def _really_equal(x: Edit, y: Edit) -> bool:
    """Whether two nodes of one depth and hash hold the same edits; if so, they are merged."""
    walked = []
    while (a := _standing(x)) is not (b := _standing(y)):
        if a.letter != b.letter:
            return False
        walked.append((a, b))
        x, y = a.up[0], b.up[0]
    for a, b in walked:
        _standing(a).same = _standing(b)
    return True


def comes_first(x: Edit, y: Edit) -> bool:
    """Whether audit ``x`` is at or before ``y`` in ASCII order."""
    shared = min(x.depth, y.depth)
    a, b = x.ancestor(shared), y.ancestor(shared)
    if a.hash == b.hash and _really_equal(a, b):
        return x.depth <= y.depth
    for k in range(len(a.up) - 1, -1, -1):
        if k < len(a.up) and a.up[k].hash != b.up[k].hash:
            a, b = a.up[k], b.up[k]
    if a.letter == b.letter or not _really_equal(a.up[0], b.up[0]):
        return x.letters() <= y.letters()  # two different audits shared a hash
    return a.letter < b.letter


class Search:
    """The cheapest audits of the turns seen so far, by what the repaired ones end in."""

    def __init__(self, costs: Costs):
        if costs.insert <= 0:
            raise ValueError("an insertion must cost something")
        self.costs = costs
        self.best: dict[int, tuple[int, Edit]] = {NOTHING: (0, Edit("", None))}
        self._insert()

    @staticmethod
    def _offer(best: dict, ending: int, before: tuple[int, Edit], letter: str, cost: int) -> None:
        known, cost = best.get(ending), before[0] + cost
        if known is not None and known[0] < cost:
            return
        edit = Edit(letter, before[1])
        # Neither of two equally cheap audits of the same turns begins with the other, as
        # insertions are not free; so whatever follows, the one that is first stays first.
        if known is None or known[0] > cost or not comes_first(known[1], edit):
            best[ending] = (cost, edit)

    def _insert(self) -> None:
        for ending in (NOTHING, SYSTEM, PAIR):
            if ending in self.best:
                self._offer(self.best, USER, self.best[ending], "I", self.costs.insert)
        if USER in self.best:
            self._offer(self.best, PAIR, self.best[USER], "I", self.costs.insert)

    def turn(self, initial: str, must_go: bool, truncated: bool) -> None:
        """Take in the next turn."""
        best: dict[int, tuple[int, Edit]] = {}
        more = self.costs.truncated if truncated else 0
        for ending, before in self.best.items():
            self._offer(best, ending, before, "D", self.costs.delete)
            if must_go:
                continue
            if (kept := AFTER.get(initial, {}).get(ending)) is not None:
                self._offer(best, kept, before, "K", self.costs.keep + more)
            self._offer(best, PAIR if ending == USER else USER, before, "R", self.costs.rerole + more)
        self.best = best
        self._insert()

    def result(self) -> tuple[int, str]:
        """Cost and letters of the best audit that leaves whole pairs or nothing."""
        whole = [self.best[e] for e in (NOTHING, PAIR) if e in self.best]
        least = min(cost for cost, _ in whole)
        edits = [edit for cost, edit in whole if cost == least]
        best = edits[0] if len(edits) == 1 or comes_first(*edits) else edits[1]
        return least, best.letters()


class Conversation:
    """Figures and search of one conversation, given its turns in order."""

    def __init__(self, costs: Costs):
        self.search, self.seen = Search(costs), set()
        self.first = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial: str | None = None

    def turn(self, number: int | None, initial: str, digest: bytes, blank: bool, open_ended: bool) -> None:
        if number is not None and number != self.last:
            self.first, self.last = number if self.first is None else self.first, number
            self.numbers += 1
        duplicate = not blank and digest in self.seen
        truncated = open_ended and not blank and not duplicate
        self.seen.add(digest)
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        self.illegal += self.initial is not None and self.initial + initial not in PAIRS
        self.initial = initial
        self.search.turn(initial, blank or duplicate, truncated)

    def figures(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.search.result()


AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _turns(turns: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    who, said = (F.coalesce(turns[c].cast("string"), F.lit(" ")) for c in (role, text))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.char_length(who).cast("string"), F.lit(":"), who, said), 256)), 1, 16)
    return turns.select(turns[id].alias("id"), turns[turn].cast("long").alias("turn"), who.alias("role"), said.alias("text"), digest.alias("digest"))


def audit_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                        costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: ``conv_id``, its faults, and the cheapest ``audit`` with its ``cost``.

    ``gaps`` counts turn numbers missing between the first and the last. A turn counts
    once, as ``blank``, else as ``duplicate`` of an earlier one, else as ``truncated``, which
    is to end in something other than a full stop, exclamation or question mark.
    ``illegal`` counts neighbours whose roles do not follow each other. The letters of an
    audit are K (kept), R (given the other role), D (deleted) and I (an empty turn inserted).
    """
    def faults(said: Column) -> Column:
        return F.struct((said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("open_ended"))

    rows = _turns(turns, id, turn, role, text)
    rows = rows.select("id", "turn", "role", "digest", let(strip_blanks(F.col("text")), faults).alias("faults"))
    rows = rows.select("id", "turn", "role", "digest", "faults.*").repartition("id").sortWithinPartitions("id", "turn", "role", "digest")
    schema = f"conv_id {turns.schema[id].dataType.simpleString()}, {AUDIT}"

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, ids, figures, kind = None, None, [], [], None
        for batch in batches:
            kind = batch.column(0).type
            for key, number, who, digest, blank, open_ended in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation is None or key != current:
                    if conversation is not None:
                        ids.append(current)
                        figures.append(conversation.figures())
                    current, conversation = key, Conversation(costs)
                conversation.turn(number, who[:1], digest, blank, open_ended)
            if ids:
                yield _audits(ids, figures, kind)
                ids, figures = [], []
        if conversation is not None:
            yield _audits([current], [conversation.figures()], kind)

    return rows.mapInArrow(audit, schema)


def _audits(ids: list, figures: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = [pa.array(column, pa.string() if k == 6 else pa.int64()) for k, column in enumerate(zip(*figures))]
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), *columns], ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def apply_audits(turns: DataFrame, audits: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: (conv_id, position, role, text), positions from 0.

    Each task has whole conversations, one after the other and in order.
    """
    rows = _turns(turns, id, turn, role, text).select("id", F.lit(1).alias("part"), "turn", "role", "digest", "text")
    first = audits.select(F.col("conv_id").alias("id"), F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.lit(None).cast("binary").alias("digest"), F.col("audit").alias("text"))
    rows = first.unionByName(rows).repartition("id").sortWithinPartitions("id", "part", "turn", "role", "digest")
    schema = f"conv_id {turns.schema[id].dataType.simpleString()}, position long, role string, text string"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, at, position, ending = "", 0, 0, NOTHING
        for batch in pieces(batches, "text"):
            out = []

            def leave(key, who, said):
                nonlocal position, ending
                ending = AFTER[who[0]][ending]
                out.append((key, position, who, said))
                position += 1

            def expected() -> str:
                return ROLES["a" if ending == USER else "u"]

            for key, part, who, said in zip(*(batch.column(c).to_pylist() for c in ("id", "part", "role", "text"))):
                if not part:
                    letters, at, position, ending = said, 0, 0, NOTHING
                else:
                    letter, at = letters[at], at + 1
                    if letter != "D":
                        leave(key, who if letter == "K" else expected(), said)
                while at < len(letters) and letters[at] == "I":
                    leave(key, expected(), "")
                    at += 1
            if out:
                keys, *rest = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(keys, batch.column(0).type), *map(pa.array, rest)], ["conv_id", "position", "role", "text"])

    return rows.select("id", "part", "role", "text").mapInArrow(repair, schema)


def repaired_digests(turns: DataFrame, audits: DataFrame, **columns: str) -> DataFrame:
    """(conv_id, repaired_sha256) of every conversation with a turn left: its lines ``role:text``, joined by line breaks."""
    repaired = apply_audits(turns, audits, **columns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

        for batch in batches:
            kind = batch.column(0).type
            for key, position, who, said in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if state is not None:
                        yield done()
                    current, state = key, sha256()
                else:
                    state.update(b"\n")
                state.update(f"{who}:{said}".encode("utf-8", "replace"))
        if state is not None:
            yield done()

    return repaired.mapInArrow(digest, f"conv_id {turns.schema[columns.get('id', 'conv_id')].dataType.simpleString()}, repaired_sha256 string")
