"""Long repeats against a byte-by-byte version. All texts are made up for the test."""

import random
from collections import Counter

import pytest

from cumulus.llm.long_repeats import remove_long_repeats


def brute(rows, length):
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    often = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = [False] * (len(t) + 1)
        for k in range(len(t) - length + 1):
            if often[t[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        out.append((i, len(t), sum(gone), sum(g and not gone[k - 1] or g and k == 0 for k, g in enumerate(gone)),
                    bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("seed,length", [(1, 200), (2, 60), (3, 90)])
def test_exactly_the_repeated_strings_go(spark, seed, length):
    rng = random.Random(seed)
    words = ["alpha", "été", "x", "gamma ray", "\n", "delta", "日本", "e", "of the"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))
    shared = [text(rng.randrange(10, 90)) for _ in range(8)] + [text(60)[:length + k] for k in (-1, 0, 1)]
    rows = [(i, text(rng.randrange(60)) + "".join(rng.choice(shared) + text(rng.randrange(1, 20)) for _ in range(rng.randrange(4))), "c") for i in range(60)]
    rows += [(100, None, "c"), (101, "", "c"), (102, "ab" * 300, "c"), (103, "z" * (length + 5), "c"), (104, "z" * length, "c"), (105, rows[0][1], "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)
    found = remove_long_repeats(docs, length=length).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == brute(rows, length)


def test_input_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "x" * 300, "a", 5), (2, "y", "b", 6)], "doc_id long, text string, repeats string, row_key int")
    found = {r.doc_id: (r.repeats, r.row_key, r.n_removed) for r in remove_long_repeats(docs).collect()}
    assert found == {1: ("a", 5, 300), 2: ("b", 6, 0)}


def test_no_documents(spark):
    assert remove_long_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
