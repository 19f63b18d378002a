"""Near-duplicate classes and benchmark search against brute-force versions.

All texts are made up for the tests.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from cumulus.llm.components import connected_components
from cumulus.llm.decontamination import ItemIndex, find_leaks
from cumulus.llm.near_duplicates import near_duplicate_classes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, size):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_classes(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t, *_ in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {(i, len(sets[i]), root(i)) for i in sets}


def family(rng, count):
    """Copies of a few originals with some words changed, so that many pairs are close to the threshold."""
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "Ü"] * 30
    rows = []
    originals = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 30, 80, 200]))] for _ in range(6)]
    for i in range(count):
        words = list(rng.choice(originals))
        for _ in range(rng.randrange(len(words) // 12 + 1)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i * 3 % 997, " ".join(words), "clash"))
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, " \n ", "x"), (1003, "one", "x"), (1004, "ONE", "x"), (1005, "one two", "x")]
    return rows


@pytest.mark.parametrize("seed,size,percent", [(1, 3, 90), (2, 5, 80), (3, 1, 70)])
def test_classes_equal_those_of_all_pairs(spark, seed, size, percent):
    rows = family(random.Random(seed), 150)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string").repartition(3)
    found = near_duplicate_classes(docs, shingle_words=size, min_percent=percent).collect()
    assert {tuple(r) for r in found} == brute_classes(rows, size, percent)
    assert len(found) == len(rows)


def test_no_documents_give_no_classes(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(6, 40)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()
    expected = {(i, 100) for i in range(100, 161)} | {(i, 5) for i in range(5, 40)}
    assert {(r.id, r.component) for r in found} == expected and len(found) == len(expected)


def test_block_max_search_equals_scoring_every_item():
    rng = random.Random(4)
    vocabulary = [f"v{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(5, 40))) for _ in range(90)]
    index = ItemIndex(list(range(90)), texts, [None] * 90, 0.5)
    for _ in range(150):
        terms = sorted(rng.sample(range(len(index.terms)), rng.randrange(1, 60)))
        if rng.random() < 0.6:
            item = rng.randrange(90)
            terms = sorted(set(terms) | {t for t, (items, _) in enumerate(index.postings) if item in items})
        scores = {}
        for t in terms:
            for item, weight in zip(*index.postings[t]):
                scores[item] = scores.get(item, 0) + weight
        for least in (0.2, 0.5):
            expected = {i: s for i, s in scores.items() if s >= least}
            assert dict(index.search(terms, least)) == pytest.approx(expected)


def test_planted_items_are_found_and_others_are_not(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(900)] + ["the", "and"] * 100
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.randrange(12, 60))) for i in range(40)] + [(90, None), (91, ""), (92, items_short := "lone rare pair")]
    docs, expected = [], set()
    for d in range(120):
        parts = [text(rng.randrange(300))]
        if d % 3 == 0:
            item, passage = items[rng.randrange(40)]
            parts += [passage.upper() + "."] if d % 2 else ["\n" + passage]
            expected.add((d, item))
        docs.append((d, " ".join(parts + [text(rng.randrange(300))])))
    docs += [(200, None), (201, ""), (202, f"here is a {items_short} again")]
    expected.add((202, 92))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert found.where(F.col("question_overlap") < 0.5).count() == 0
    assert find_leaks(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_items_of_one_or_two_words_must_be_the_whole_text(spark):
    items = spark.createDataFrame([(1, "The"), (2, "old mill")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "The cat sat by the old mill."), (2, "the"), (3, " Old mill!\n"), (4, "The old mill")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(2, 1), (3, 2)}


def test_separate_answers_must_occur_too(spark):
    question, answer = "what did the old miller hide under the third stone step", "a rusty key wrapped in blue cloth"
    items = spark.createDataFrame([(1, question, answer)], "item_id long, text string, answer string")
    docs = spark.createDataFrame([(1, f"quiz night: {question}? {answer}!"), (2, f"{question}? nobody knows the reply to this one at all")],
                                 "doc_id long, text string")
    assert [r.doc_id for r in find_leaks(docs, items, answer="answer").collect()] == [1]


def test_items_without_an_answer_are_found_with_any_one_word_changed(spark):
    words = [f"word{i}" for i in range(30)]
    copies = [" ".join(["before", *words[:i], "other", *words[i + 1:], "after"]) for i in range(30)]
    items = spark.createDataFrame([(1, " ".join(words), None), (2, "quite another passage about nothing of the kind", None)],
                                  "item_id long, text string, answer string")
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    for answer in (None, "answer"):
        found = find_leaks(docs, items, answer=answer).collect()
        assert sorted((r.doc_id, r.item_id, r.answer_overlap) for r in found) == [(i, 1, None) for i in range(30)]
