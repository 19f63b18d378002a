"""Toxicity by multiple-instance learning: document labels, sentence scores.

Only whole documents are labelled, but offence sits in single sentences. Each
sentence gets a probability from its words, and a document is toxic unless all
its sentences are clean (noisy-or): ``1 - prod(1 - p)``. Training pushes the
document probability towards the label, which moves the weight of the words
that toxic documents share; the trained sentence scores then locate the
offending sentences. Labels are taken to be wrong at a small rate, so that a
mislabelled document does not make ordinary words suspicious. A word counts as
itself and by its first letters, so inflected and compound forms of one stem
learn together.

Defined cases: a NULL or empty text has no sentence and scores 0; rows without
a label are not learned from; without any usable label every score is 0;
repeated rows score alike; an empty table gives an empty result. Result columns
replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.batches import add_columns
from cumulus.llm.tokens import Splitter, Words, mix, pieces, utf8

#: Words are runs of letters, digits, apostrophes and all non-ASCII characters.
SEPARATORS = bytes(b for b in range(128) if not (chr(b).isalnum() or chr(b) == "'"))
SENTENCE_ENDS = np.frombuffer(b".!?\n", np.uint8)
FEATURE_BITS = 18
#: Stems are the first so many bytes of a word.
STEM_BYTES = (3, 4, 5, 6)
NO_FEATURE = 1 << FEATURE_BITS

LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)


@dataclass
class ToxicityModel:
    """Weights by feature number (the last is 0), and the log-odds of a sentence without any."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, words: Words) -> np.ndarray:
    """One row per word: the numbers of the word and of its stems."""
    top = np.uint64(64 - FEATURE_BITS)
    out = np.full((len(words.hashes), 1 + len(STEM_BYTES)), NO_FEATURE, np.int32)
    out[:, 0] = words.hashes >> top
    stem, length = np.zeros(len(out), np.uint64), words.ends - words.starts
    for k in range(max(STEM_BYTES)):
        byte = LOWER[data[np.minimum(words.starts + k, len(data) - 1)]]
        stem = (stem << np.uint64(8)) | byte
        if k + 1 in STEM_BYTES:
            found = length > k
            out[found, 1 + STEM_BYTES.index(k + 1)] = mix(stem[found] + np.uint64((k + 1) << 56)) >> top
    return out


def _sentences(batch_text: pa.Array, splitter: Splitter):
    """Per word its features; the first word of every sentence."""
    data, offsets = utf8(batch_text)
    words = splitter.words(data, offsets)
    features = _features(data, words)
    breaks = np.flatnonzero(np.isin(data, SENTENCE_ENDS))
    sentence = np.searchsorted(breaks, words.starts)
    new = np.ones(len(features), bool)
    new[1:] = (sentence[1:] != sentence[:-1]) | (words.rows[1:] != words.rows[:-1])
    firsts = np.flatnonzero(new)
    return data, words, features, firsts


def _totals(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, firsts) if len(firsts) else np.zeros(0)


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _chance(z: np.ndarray) -> np.ndarray:
    return np.exp(-_softplus(-z))


@dataclass
class _Part:
    """Labelled documents: the distinct (sentence, feature) pairs, each sentence's document and the labels."""

    sentence: np.ndarray
    feature: np.ndarray
    document: np.ndarray
    toxic: np.ndarray

    def keep(self, place: np.ndarray) -> None:
        """Number the features anew by ``place``; those at -1 go."""
        feature = place[self.feature]
        self.sentence, self.feature = self.sentence[feature >= 0], feature[feature >= 0]


def _part(batch: pa.RecordBatch, splitter: Splitter) -> tuple[_Part, np.ndarray]:
    """The part for a batch of (text, label), and in how many documents each feature is."""
    _, words, features, firsts = _sentences(batch.column(0), splitter)
    size = NO_FEATURE + 1
    sentence = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(features))))
    pairs = np.unique((sentence[:, None] * size + features).ravel())
    sentence, feature = (pairs // size).astype(np.int32), (pairs % size).astype(np.int32)
    document = words.rows[firsts].astype(np.int32)
    in_documents = np.bincount(np.unique(document[sentence].astype(np.int64) * size + feature) % size, minlength=size)
    return _Part(sentence, feature, document, batch.column(1).to_numpy(zero_copy_only=False) == 1), in_documents


def _gradient(part: _Part, weights: np.ndarray, label_noise: float) -> np.ndarray:
    """The slope of the noisy-or log loss, summed over a part's documents; the last is the bias's."""
    z = np.bincount(part.sentence, weights[part.feature], len(part.document)) + weights[-1]
    clean = np.exp(-np.bincount(part.document, _softplus(z), len(part.toxic)))
    seen = label_noise + (1 - 2 * label_noise) * (1 - clean)
    slope = np.where(part.toxic, -1 / seen, 1 / (1 - seen)) * (1 - 2 * label_noise) * clean
    by_sentence = slope[part.document] * _chance(z)
    gradient = np.bincount(part.feature, by_sentence[part.sentence], len(weights))
    gradient[-1] = by_sentence.sum()
    return gradient


def _train(parts: list[_Part], n_features: int, label_noise: float, penalty: float, steps: int) -> np.ndarray:
    """Adam on the noisy-or log loss; absolute weights are penalised, so most end at exactly 0."""
    n_documents = sum(len(part.toxic) for part in parts)
    w = np.append(np.zeros(n_features), -6.0)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        gradient = sum(_gradient(part, w, label_noise) for part in parts) / n_documents
        m = 0.9 * m + 0.1 * gradient
        v = 0.99 * v + 0.01 * gradient**2
        scale = 0.1 / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        w -= scale * m / (1 - 0.9**step)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - scale[:-1] * penalty, 0)
    return w


def _fit(batches: Iterator[pa.RecordBatch], min_documents: int, label_noise: float, penalty: float, steps: int):
    """Weights and bias from batches of (text, label).

    Texts are read in small pieces, of which only feature numbers stay, and the loss's
    slope is summed piece by piece.
    """
    splitter, parts = Splitter(SEPARATORS), []
    in_documents = np.zeros(NO_FEATURE + 1, np.int64)
    for batch in pieces(batches, "text", 1 << 19):
        part, counts = _part(batch, splitter)
        parts.append(part)
        in_documents += counts
    if not any(len(part.document) for part in parts):
        return None
    in_documents[NO_FEATURE] = 0
    common = np.flatnonzero(in_documents >= min_documents)
    place = np.full(NO_FEATURE + 1, -1, np.int32)
    place[common] = np.arange(len(common))
    for part in parts:
        part.keep(place)
    w = _train(parts, len(common), label_noise, penalty, steps)
    weights = np.zeros(NO_FEATURE + 1, np.float32)
    weights[common] = w[:-1]
    return weights, float(w[-1])


def fit_toxicity(labelled: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_documents: int = 6000, min_documents: int = 5, label_noise: float = 0.02,
                 penalty: float = 1e-4, steps: int = 150) -> ToxicityModel:
    """Learn from at most ``max_documents`` labelled rows, chosen by a hash of their id.

    The bound keeps the fit in one task's memory at any table size; whole texts
    are used. Only the weights, one number per feature, reach the driver.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.col(id).isNotNull())
    chosen = usable.select(id).orderBy(F.xxhash64(id), id).limit(max_documents)
    rows = usable.join(F.broadcast(chosen.distinct()), id, "left_semi").select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (found := _fit(batches, min_documents, label_noise, penalty, steps)) is not None:
            yield pa.RecordBatch.from_pydict({"weights": [found[0].tobytes()], "bias": [found[1]]})

    found = rows.repartition(1).mapInArrow(fit, "weights binary, bias double").first()
    if found is None:
        return ToxicityModel(np.zeros(NO_FEATURE + 1, np.float32), -np.inf)
    return ToxicityModel(np.frombuffer(found.weights, np.float32), found.bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", evidence_from: float = 0.2,
                   offending_from: float = 0.5) -> DataFrame:
    """Every row with ``toxicity`` (0 to 1) and its ``offending`` sentences.

    A sentence below ``evidence_from`` counts as clean. Otherwise the small doubt about
    every harmless sentence would add up, and any text would be toxic if long enough.
    ``offending`` lists the sentences that score ``offending_from`` or more,
    in order, with their text and score.
    """
    weights, bias = model.weights, model.bias
    kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        data, words, features, firsts = _sentences(batch.column(text), Splitter(SEPARATORS))
        z = _totals(weights[features].sum(axis=1, dtype=np.float64), firsts) + bias
        rows = words.rows[firsts]
        chance = _chance(z)
        score = 1 - np.exp(-np.bincount(rows, np.where(chance >= evidence_from, _softplus(z), 0), batch.num_rows))
        located: list[list] = [[] for _ in range(batch.num_rows)]
        lasts = np.append(firsts[1:], len(features)) - 1
        for k in np.flatnonzero(chance >= offending_from):
            sentence = data[words.starts[firsts[k]]:words.ends[lasts[k]]].tobytes().decode("utf-8", "replace")
            located[rows[k]].append({"sentence": sentence, "score": float(chance[k])})
        return [pa.array(score, pa.float64()), pa.array(located, kind)]

    return add_columns(docs, text, "toxicity double, offending array<struct<sentence: string, score: double>>", compute)
