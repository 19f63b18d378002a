"""Language identification against a sum over all segmentations. All texts are made up for the tests."""

import base64
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cumulus.llm.language_id import Vocabulary, _distinct_words, _matrices, _word_chances, fit_languages, identify_languages

PIECES = [b" the", b" the ", b"ing", b"th", b"he", b" in", b"under", b"standing", b"understanding", b" understandings", b"abababababab", b"ab", b"ERS", b"\xc3\xa9t"]


@pytest.fixture()
def ranks(scratch):
    with open(f"{scratch}/ranks", "wb") as file:
        file.writelines(base64.b64encode(piece) + b" %d\n" % i for i, piece in enumerate(PIECES))
    return f"{scratch}/ranks"


def log_sum(word: bytes, chances: dict[bytes, float]) -> float:
    """The logarithm of the sum over all segmentations, in exact integers and one division."""
    unit = 10**9
    forward = [1] + [0] * len(word)
    for end in range(1, len(word) + 1):
        # Every byte adds a factor of ``unit``, so sums of different piece counts can be added.
        forward[end] = sum(forward[start] * round(chances[word[start:end]] * unit) * unit ** (end - start - 1)
                           for start in range(end) if word[start:end] in chances)
    return math.log(forward[-1]) - len(word) * math.log(unit)


def test_words_of_any_length_sum_over_pieces_of_any_length(ranks):
    vocabulary = Vocabulary(ranks)
    assert vocabulary.longest == len(b" understandings") and b" the " not in vocabulary.pieces
    rng = random.Random(4)
    given = np.array([[rng.randrange(1, 1000) / 1e6 for _ in range(2)] for _ in vocabulary.pieces])
    words = ["the", "a", "Understandings", "understandinginthe", "été", "x\0y", "ab" * 200, "misunderstanding" * 5, "q" * 3000]
    data, starts, sizes, _, which = _distinct_words(pa.array([" ".join(words)]))
    found = np.empty((len(sizes), 2))
    for some, matrix, ends in _matrices(data, starts, sizes):
        found[some] = _word_chances(vocabulary, given, matrix, ends)
    for k in range(2):
        chances = dict(zip(vocabulary.pieces, given[:, k]))
        assert found[which, k] == pytest.approx([log_sum(f" {w}".lower().encode(), chances) for w in words], rel=1e-9)


def test_languages_are_told_apart(spark, ranks):
    rng = random.Random(5)
    words = {"aa": "the understanding of things in the evening".split(), "bb": "ja nee fiets straat huis water été".split()}
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(90, None, "aa"), (91, "", "bb"), (92, "the", None)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), ranks)
    asked = [(1, text("aa"), 7), (2, text("bb"), 7), (3, None, 7), (4, "12 !?", 7), (5, "", 7), (6, "huis" * 900, 7), (1, text("aa"), 7)]
    docs = spark.createDataFrame(asked, "doc_id long, text string, lang_score int")
    found = sorted((r.doc_id, r.lang_pred) for r in identify_languages(docs, model).collect())
    assert found == [(1, "aa"), (1, "aa"), (2, "bb"), (3, "und"), (4, "und"), (5, "und"), (6, "bb")]
    nothing = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"), ranks)
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
