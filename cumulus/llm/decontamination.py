"""Finding benchmark items inside training documents.

The items form a BM25 inverted index with block maxima. Every passage of every
document is a query: passages overlap by half and are twice as long as the
longest item, so each copy of an item lies whole in one of them. All items above
a score threshold are retrieved with block-max WAND and then verified by the
share of five-word runs of their question and of their answer in the passage; an
item without a separate answer is verified as a whole. An item of one or two words
could stand in any text, so it only counts as found in a document that says nothing else.
Before that, all passages of a batch are bounded together: an item's light terms
alone stay below the threshold, so a passage without enough of its heavy terms
needs no search.

Scores are divided by the item's score for itself, so the threshold is a share
of the item and fits short and long items alike.

Defined cases: items and documents with a NULL text or without words match
nothing; repeated items are reported each; repeated documents are answered
alike; empty tables give an empty result; other columns are not carried along.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.tokens import Splitter, pieces, shingles, utf8, Words

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
GRAM = 5
#: Shorter items must be a document's whole text.
LEAST_WORDS = 3
BLOCK = 8
MAX_ITEMS = 50_000
LEAK = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _grams(hashes: np.ndarray, size: int) -> np.ndarray:
    words = Words(hashes, np.zeros(len(hashes), np.int64), hashes, hashes)
    return shingles(words, 1, size)[0]


class ItemIndex:
    """Inverted index of benchmark items with BM25 weights as shares of each item's own score."""

    def __init__(self, item_ids: list, texts: list[str], answers: list[str | None], min_score: float,
                 k1: float = 1.2, b: float = 0.75):
        data, offsets = utf8(pa.array([f"{t} {a or ''}" for t, a in zip(texts, answers)], pa.string()))
        words = Splitter(SEPARATORS).words(data, offsets)
        bounds = words.row_bounds(len(texts))
        lengths = np.diff(bounds)
        self.ids, self.longest = item_ids, int(lengths.max(initial=1))
        pairs = np.zeros(len(words.hashes), [("term", np.uint64), ("item", np.int64)])
        pairs["term"], pairs["item"] = words.hashes, words.rows
        pairs, counts = np.unique(pairs, return_counts=True)
        self.terms, firsts, frequency = np.unique(pairs["term"], return_index=True, return_counts=True)
        rarity = np.log(1 + (len(texts) - frequency + 0.5) / (frequency + 0.5))
        weight = np.repeat(rarity, frequency) * counts * (k1 + 1) / (
            counts + k1 * (1 - b + b * lengths[pairs["item"]] / max(lengths.mean(), 1)))
        weight /= np.bincount(pairs["item"], weight, len(texts))[pairs["item"]]
        self.postings = [(pairs["item"][a:a + n].tolist(), weight[a:a + n].tolist()) for a, n in zip(firsts, frequency)]
        self.most = [max(w) for _, w in self.postings]
        self.block_most: list[dict[int, float]] = []
        for items, weights in self.postings:
            blocks: dict[int, float] = {}
            for item, w in zip(items, weights):
                blocks[item // BLOCK] = max(blocks.get(item // BLOCK, 0.0), w)
            self.block_most.append(blocks)
        self.min_score = min_score
        self._keep_heavy_terms(np.repeat(np.arange(len(self.terms)), frequency), pairs["item"], weight, len(texts))
        self.grams = [self._item_grams(words.hashes[a:b], answer) for a, b, answer in zip(bounds, bounds[1:], answers)]

    def _keep_heavy_terms(self, term: np.ndarray, item: np.ndarray, weight: np.ndarray, n_items: int) -> None:
        """Split each item's terms: light ones sum to half the threshold at most, the rest are heavy."""
        order = np.lexsort((weight, item))
        running = np.cumsum(weight[order])
        before = np.concatenate(([0.0], running))[np.searchsorted(item[order], np.arange(n_items))]
        light = np.zeros(len(item), bool)
        light[order] = running - before[item[order]] <= self.min_score / 2
        self.needed = self.min_score - np.bincount(item[light], weight[light], n_items)
        self.heavy_items, self.heavy_weights = item[~light], weight[~light]
        self.heavy_counts = np.bincount(term[~light], minlength=len(self.terms))
        self.heavy_starts = np.cumsum(self.heavy_counts) - self.heavy_counts

    def _hopeful(self, term: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The passages whose heavy terms leave some item within reach.

        Passage p covers words up to ``last[p]`` and, as passages overlap by
        half, a word lies in the last passage begun before it and maybe in the
        one before that.
        """
        counts = self.heavy_counts[term]
        word = np.repeat(np.arange(len(term)), counts)
        entry = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts) + self.heavy_starts[term[word]]
        newest = np.searchsorted(first, word, "right") - 1
        keys, weights = [], []
        for back in (0, 1):
            passage = newest - back
            inside = (passage >= 0) & (word < last[passage])
            keys.append(passage[inside] * len(self.needed) + self.heavy_items[entry[inside]])
            weights.append(self.heavy_weights[entry[inside]])
        found, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, np.concatenate(weights), len(found))
        return np.unique(found[total >= self.needed[found % len(self.needed)] - 1e-9] // len(self.needed))

    @staticmethod
    def _item_grams(hashes: np.ndarray, answer: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """The run length, and the runs of the question and of the answer.

        Without a separate answer, all runs are the question's.
        """
        n = len(hashes)
        size = max(1, min(GRAM, n))
        grams = _grams(hashes, size)
        last = len(Splitter(SEPARATORS).words(*utf8(pa.array([answer or ""]))).hashes)
        if not last:
            return size, grams, grams[:0]
        split = max(0, min(len(grams) - 1, n - last - size // 2))
        return size, grams[:split], grams[split:]

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items scoring ``least`` or more for a set of terms, by block-max WAND."""
        found, at = [], {t: 0 for t in terms}

        def here(t: int) -> int:
            return self.postings[t][0][at[t]]

        def skip(t: int, item: int) -> None:
            at[t] = bisect_left(self.postings[t][0], item, at[t])
            if at[t] == len(self.postings[t][0]):
                del at[t]

        while at:
            order = sorted(at, key=here)
            bound, pivot = 0.0, None
            for k, t in enumerate(order):
                bound += self.most[t]
                if bound >= least:
                    pivot = here(t)
                    break
            if pivot is None:
                break
            while k + 1 < len(order) and here(order[k + 1]) == pivot:
                k += 1
            ahead, block = order[:k + 1], pivot // BLOCK
            if sum(self.block_most[t].get(block, 0.0) for t in ahead) < least:
                beyond = (block + 1) * BLOCK
                if k + 1 < len(order):
                    beyond = min(beyond, here(order[k + 1]))
                for t in ahead:
                    skip(t, max(beyond, pivot + 1))
            elif here(order[0]) == pivot:
                score = sum(self.postings[t][1][at[t]] for t in ahead)
                if score >= least:
                    found.append((pivot, score))
                for t in ahead:
                    skip(t, pivot + 1)
            else:
                for t in ahead:
                    if here(t) < pivot:
                        skip(t, pivot)
        return found

    def leaks(self, texts: pa.Array, min_overlap: float) -> list[tuple]:
        """(row, item number, score, question overlap, answer overlap) of every verified item."""
        data, offsets = utf8(texts)
        words = Splitter(SEPARATORS).words(data, offsets)
        if not len(words.hashes) or not len(self.terms):
            return []
        at = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == words.hashes)
        term = at[known]
        bounds = words.row_bounds(len(texts))
        counts = np.maximum(-(-np.diff(bounds) // self.longest) - 1, 1)
        row = np.repeat(np.arange(len(texts)), counts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = bounds[row] + step * self.longest
        last = np.minimum(first + 2 * self.longest, bounds[row + 1])
        a, b = np.searchsorted(known, first), np.searchsorted(known, last)
        best: dict[tuple[int, int], tuple] = {}
        for p in self._hopeful(term, a, b):
            for item, score in self.search(np.unique(term[a[p]:b[p]]).tolist(), self.min_score):
                size, question, answer = self.grams[item]
                if size < LEAST_WORDS and size != bounds[row[p] + 1] - bounds[row[p]]:
                    continue
                passage = _grams(words.hashes[first[p]:last[p]], size)
                shares = [float(np.isin(part, passage).mean()) if len(part) else None for part in (question, answer)]
                key = (int(row[p]), item)
                if all(share is None or share >= min_overlap for share in shares) and (key not in best or best[key][0] < score):
                    best[key] = (score, *shares)
        return [(*key, *value) for key, value in best.items()]


def find_leaks(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               question: str = "text", answer: str | None = None, min_score: float = 0.5, min_overlap: float = 0.5) -> DataFrame:
    """One row per document and benchmark item found in it.

    The overlap of a part without runs of its own, such as an answer that is not
    given, is NULL.

    An index holds MAX_ITEMS items at most; a larger benchmark is split over
    several indexes, each searched by every passage.
    """
    spark = docs.sparkSession
    usable = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(question).alias("question"),
                          (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer")).where("question is not null")
    parts = -(-usable.count() // MAX_ITEMS)
    queries = docs.select(F.col(id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = spark.createDataFrame([], LEAK)
    for part in range(parts):
        rows = usable.where(F.pmod(F.xxhash64("question"), F.lit(parts)) == part).orderBy("item_id", "question").collect()
        if not rows:
            continue
        index = spark.sparkContext.broadcast(ItemIndex([r.item_id for r in rows], [r.question for r in rows], [r.answer for r in rows], min_score))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "text"):
                leaks = index.value.leaks(batch.column(1), min_overlap)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(pa.array([k[0] for k in leaks], pa.int64())),
                    "item_id": pa.array([index.value.ids[k[1]] for k in leaks], pa.int64()),
                    **{name: pa.array([k[i] for k in leaks], pa.float64())
                       for i, name in enumerate(("score", "question_overlap", "answer_overlap"), 2)}})

        matches = queries.mapInArrow(run, LEAK)
        found = matches if part == 0 else found.unionByName(matches)
    return found
