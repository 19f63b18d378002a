"""Toxicity on documents made up for the test; the offending words are invented too."""

import random

import pytest

from cumulus.llm.toxicity import fit_toxicity, score_toxicity

WORDS = ["lorem", "stone", "river", "walked", "under", "bridge", "evening", "letter", "quiet", "garden", "window", "paper", "über", "thé"]
OFFENCE = ["grobvik", "snarfle", "plonkar"]
SCHEMA = "doc_id long, text string, toxic int"


def sentence(chance, toxic=False):
    words = chance.choices(WORDS, k=chance.randrange(4, 12))
    if toxic:
        words.insert(chance.randrange(len(words)), chance.choice(OFFENCE) + chance.choice(["", "s", "ed"]))
    return " ".join(words).capitalize() + "."


def document(chance, toxic):
    sentences = [sentence(chance) for _ in range(chance.randrange(3, 30))]
    if toxic:
        sentences[chance.randrange(len(sentences))] = sentence(chance, True)
    return " ".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    chance = random.Random(1)
    rows = [(i, document(chance, i % 4 == 0), int(i % 4 == 0) if i % 50 else 0) for i in range(600)]  # some labels are wrong
    return fit_toxicity(spark.createDataFrame([*rows, (None, "grobvik", 0), (7000, "grobvik", None), (7001, None, 0)], SCHEMA))


def scored(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in score_toxicity(docs, model).collect()}


def test_unseen_documents_are_told_apart_and_the_sentence_is_found(spark, model):
    chance = random.Random(2)
    labels = [i % 3 == 0 for i in range(300)]
    found = scored(spark, model, [document(chance, toxic) for toxic in labels])
    right = sum((found[i].toxicity >= 0.5) == toxic for i, toxic in enumerate(labels))
    assert right >= 0.95 * len(labels)
    located = [s.sentence for i, toxic in enumerate(labels) if toxic for s in found[i].offending]
    assert len(located) >= 90 and all(any(word in s.lower() for word in OFFENCE) for s in located)


def test_length_alone_makes_nothing_toxic(spark, model):
    chance = random.Random(3)
    clean = [document(chance, False) for _ in range(200)]
    bad = sentence(chance, True)
    found = scored(spark, model, ["\n".join(clean), "\n".join([*clean[:100], bad, *clean[100:]])])
    assert found[0].toxicity < 0.5 and not found[0].offending
    assert found[1].toxicity >= 0.5 and [s.sentence for s in found[1].offending] == [bad[:-1]]


def test_empty_texts_and_missing_labels(spark, model):
    found = scored(spark, model, [None, "", " ...\n"])
    assert all(r.toxicity == 0 and not r.offending for r in found.values())
    nothing = fit_toxicity(spark.createDataFrame([(1, "grobvik", None)], SCHEMA))
    assert scored(spark, nothing, ["grobvik"])[0].toxicity == 0
    assert score_toxicity(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []
