"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary. A
word can be cut into pieces in many ways; its probability is the sum over all of
them, computed by the forward algorithm, and a text's is the product over its
words. Piece probabilities are learned by expectation-maximisation over the same
sums. Words are scored once per batch, however often they occur. Pieces and words
may have any length.

Defined cases: a NULL text or one without any letter is ``und`` with score 0;
rows without a language are not learned from; without any usable row every text
is ``und``; ties go to the language first in alphabetical order; repeated rows
are answered alike; an empty table gives an empty result. Result columns
replace input columns of the same name.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.batches import add_columns
from cumulus.llm.tokens import BLANK_BYTES, Splitter, counted, mix, utf8

#: Pieces of up to so many bytes are found by one number that holds them.
SHORT_PIECE = 8
#: Words of up to so many bytes are scored together; each further group has twice the length.
SHORT_WORD = 24
#: The fit learns longer words in parts of so many bytes.
LEARNED_WORD = 64
#: Words scored at once.
BLOCK = 1 << 14
SLOT_BITS = 20
ODD = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _piece_key(packed: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key for pieces of one length from a number for each."""
    return mix(packed + np.uint64(length * int(ODD) % 2**64))


def _longer(packed: np.ndarray, byte: np.ndarray, length: int) -> np.ndarray:
    """The numbers of pieces of ``length`` bytes from those of their first bytes and the last one."""
    return (packed << np.uint64(8)) | byte if length <= SHORT_PIECE else packed * ODD + byte + np.uint64(1)


class Vocabulary:
    """All vocabulary pieces that can stand in a word, in lower case.

    Every single byte is a piece, so every word has a segmentation. Short pieces
    are found by two-way hash slots. Long ones are looked up only behind bytes
    that begin one.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            found = {base64.b64decode(line.split()[0]).lower() for line in lines if line.strip()}
        found = {p for p in found if p and not set(p.removeprefix(b" ")) & set(BLANK_BYTES)} | {bytes([b]) for b in range(256)}
        self.pieces = sorted(found, key=lambda p: (len(p), p))
        self.longest = len(self.pieces[-1])
        short = sum(len(p) <= SHORT_PIECE for p in self.pieces)
        keys = np.concatenate([self._keys(length) for length in range(1, self.longest + 1)])
        self.keys = np.append(keys[:short], np.uint64(0))
        none = len(self.pieces)
        self.slots = [np.full(1 << SLOT_BITS, short, np.int32) for _ in range(2)]
        for number, key in enumerate(keys[:short].tolist()):
            for slots, at in zip(self.slots, self._places(key)):
                if slots[at] == short:
                    slots[at] = number
                    break
            else:
                raise ValueError("two pieces share both hash slots")
        order = np.argsort(keys[short:])
        self.long_keys = np.append(keys[short:][order], np.uint64(2**64 - 1))
        self.long_numbers = np.append(order + short, none)
        self.begins_long = np.zeros(1 << SLOT_BITS, bool)
        begins = np.array([int.from_bytes(p[:SHORT_PIECE], "big") for p in self.pieces[short:]], np.uint64)
        self.begins_long[self._places(_piece_key(begins, SHORT_PIECE))[0].astype(np.int64)] = True

    def _keys(self, length: int) -> np.ndarray:
        same = np.frombuffer(b"".join(p for p in self.pieces if len(p) == length), np.uint8).reshape(-1, length)
        packed = np.zeros(len(same), np.uint64)
        for k in range(length):
            packed = _longer(packed, same[:, k], k + 1)
        return _piece_key(packed, length)

    @staticmethod
    def _places(key):
        mask, shifts = (1 << SLOT_BITS) - 1, (44, 20)
        if isinstance(key, np.ndarray):
            mask, shifts = np.uint64(mask), tuple(map(np.uint64, shifts))
        return key >> shifts[0], (key >> shifts[1]) & mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each short piece, or ``len(pieces)`` where there is none."""
        first, second = (slots[at.astype(np.int64)] for slots, at in zip(self.slots, self._places(keys)))
        return np.where(self.keys[first] == keys, first, np.where(self.keys[second] == keys, second, len(self.pieces)))

    def find_long(self, keys: np.ndarray) -> np.ndarray:
        """The same for long pieces."""
        at = np.searchsorted(self.long_keys, keys)
        return np.where(self.long_keys[at] == keys, self.long_numbers[at], len(self.pieces))


@lru_cache(maxsize=1)
def _vocabulary(ranks_file: str) -> Vocabulary:
    return Vocabulary(ranks_file)


@dataclass
class LanguageModel:
    """Piece probabilities, one row per piece and one column per language."""

    languages: list[str]
    chances: np.ndarray
    ranks_file: str


def _distinct_words(texts: pa.Array):
    """All bytes, start and size of the distinct words, and for each word its row and which it is."""
    data, offsets = utf8(texts)
    words = Splitter().words(data, offsets)
    _, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    return data, words.starts[example], (words.ends - words.starts)[example], words.rows, which


def _matrices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    """(which words, their bytes as a matrix with a space first, their sizes with it), longest first, for words of similar size."""
    least, most = 0, SHORT_WORD
    while least < sizes.max(initial=0):
        group = np.flatnonzero((sizes > least) & (sizes <= most))
        group = group[np.argsort(-sizes[group], kind="stable")]
        for some in (group[k:k + BLOCK] for k in range(0, len(group), BLOCK)):
            matrix = np.zeros((len(some), sizes[some[0]] + 1), np.uint8)
            matrix[:, 0] = 32
            row, place = counted(sizes[some])
            matrix[row, place + 1] = LOWER[data[starts[some][row] + place]]
            yield some, matrix, sizes[some] + 1
        least, most = most, 2 * most


def _pieces_at(vocabulary: Vocabulary, matrix: np.ndarray, sizes: np.ndarray, start: int):
    """(length, rows, pieces) for the pieces that begin at ``start``."""
    none, width = len(vocabulary.pieces), matrix.shape[1] - start
    packed = np.zeros(len(matrix), np.uint64)
    for length in range(1, min(SHORT_PIECE, width) + 1):
        packed = _longer(packed, matrix[:, start + length - 1], length)
        keys = _piece_key(packed, length)
        piece = vocabulary.find(keys)
        rows = np.flatnonzero(piece < none)
        yield length, rows, piece[rows]
    if width <= SHORT_PIECE:
        return
    rows = np.flatnonzero(vocabulary.begins_long[(keys >> np.uint64(44)).astype(np.int64)])
    packed = packed[rows]
    for length in range(SHORT_PIECE + 1, min(vocabulary.longest, width) + 1):
        inside = sizes[rows] >= start + length
        rows, packed = rows[inside], packed[inside]
        if not len(rows):
            return
        packed = _longer(packed, matrix[rows, start + length - 1], length)
        piece = vocabulary.find_long(_piece_key(packed, length))
        hit = np.flatnonzero(piece < none)
        yield length, rows[hit], piece[hit]


def _word_chances(vocabulary: Vocabulary, chances: np.ndarray, matrix: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log-probability of every word in every language, over all segmentations; longest words first.

    Only the sums that a piece can still reach are held. They are scaled now and
    then, so that long words do not end in zeros.
    """
    window = min(vocabulary.longest, matrix.shape[1]) + 1
    forward = np.zeros((window, len(matrix), chances.shape[1]))
    forward[0] = 1
    scale, out = np.zeros(forward.shape[1:]), np.empty(forward.shape[1:])
    for start in range(matrix.shape[1]):
        n, still = (int(np.searchsorted(-sizes, -size, "left")) for size in (start, start + 1))
        here = forward[start % window, :n]
        for length, rows, piece in _pieces_at(vocabulary, matrix[:n], sizes[:n], start):
            forward[(start + length) % window, rows] += here[rows] * chances[piece]
        here[:] = 0
        out[still:n] = np.log(forward[(start + 1) % window, still:n] + 1e-300) + scale[still:n]
        if start % 16 == 15:
            top = forward[:, :n].max(axis=0) + 1e-300
            forward[:, :n] /= top
            scale[:n] += np.log(top)
    return out


def _learn(vocabulary: Vocabulary, texts: pa.Array, rounds: int, smoothing: float) -> np.ndarray:
    """Piece probabilities of one language by expectation-maximisation."""
    data, starts, sizes, _, which = _distinct_words(texts)
    word, part = counted(-(-sizes // LEARNED_WORD))
    weights = np.bincount(which, minlength=len(sizes)).astype(float)[word]
    starts, sizes = starts[word] + part * LEARNED_WORD, np.minimum(sizes[word] - part * LEARNED_WORD, LEARNED_WORD)
    groups = [(weights[some], ends, [list(_pieces_at(vocabulary, matrix, ends, s)) for s in range(matrix.shape[1])])
              for some, matrix, ends in _matrices(data, starts, sizes)]
    none = len(vocabulary.pieces)
    chances = np.full(none, 1 / none)
    for _ in range(rounds):
        expected = np.full(none, smoothing)
        for weight, ends, found in groups:
            rows = np.arange(len(ends))
            forward, backward = np.zeros((2, len(found) + 1, len(ends)))
            forward[0] = 1
            backward[ends, rows] = 1
            for s, pieces in enumerate(found):
                for length, some, piece in pieces:
                    forward[s + length, some] += forward[s, some] * chances[piece]
            for s in range(len(found) - 1, -1, -1):
                for length, some, piece in found[s]:
                    backward[s, some] += chances[piece] * backward[s + length, some]
            scale = weight / np.maximum(forward[ends, rows], 1e-300)
            for s, pieces in enumerate(found):
                for length, some, piece in pieces:
                    expected += np.bincount(piece, forward[s, some] * chances[piece] * backward[s + length, some] * scale[some], none)
        chances = expected / expected.sum()
    return chances


def fit_languages(labelled: DataFrame, ranks_file: str, id: str = "doc_id", text: str = "text", lang: str = "lang",
                  documents_per_language: int = 400, rounds: int = 4, smoothing: float = 0.1) -> LanguageModel:
    """Learn every language from about ``documents_per_language`` whole texts.

    The rows are chosen by a hash of their id at a rate set by the language's
    count, so a frequent language is no larger a task than a rare one.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = usable.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = usable.join(F.broadcast(counts), "lang").where(place * F.col("n") < documents_per_language).select("lang", "text")

    def learn(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        chances = _learn(_vocabulary(ranks_file), pa.array(rows["text"], pa.string()), rounds, smoothing)
        return pd.DataFrame({"lang": [key[0]], "chances": [chances.astype(np.float64).tobytes()]})

    found = sorted(chosen.groupBy("lang").applyInPandas(learn, "lang string, chances binary").collect())
    return LanguageModel([r.lang for r in found], np.array([np.frombuffer(r.chances) for r in found]).T, ranks_file)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every row with ``lang_pred`` and ``lang_score``, the share of its probability among the languages."""
    languages, chances, ranks_file = model.languages, model.chances, model.ranks_file
    if not languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(text)
        data, starts, sizes, rows, which = _distinct_words(texts)
        by_word = np.empty((len(sizes), len(languages)))
        for some, matrix, ends in _matrices(data, starts, sizes):
            by_word[some] = _word_chances(_vocabulary(ranks_file), chances, matrix, ends)
        total = np.stack([np.bincount(rows, by_word[which, k], batch.num_rows) for k in range(len(languages))], axis=1)
        total -= total.max(axis=1, keepdims=True)
        share = np.exp(total)
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        return [pa.array([languages[k] for k in best], pa.string()), pa.array(share[np.arange(len(best)), best], pa.float64())]

    scored = add_columns(docs, text, "lang_pred string, lang_score double", compute)
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return scored.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
                               "lang_score": F.when(lettered, F.col("lang_score")).otherwise(0.0)})
