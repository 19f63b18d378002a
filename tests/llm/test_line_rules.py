"""Line deduplication and quality rules against plain Python versions.

All texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cumulus.llm.line_dedup import LineRuns, drop_repeated_lines
from cumulus.llm.quality_rules import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lost string, n_lines string"


def odd_texts(seed: int, count: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    lines = ["", "  ", "Short", "Ärger im Büro heute", "ärger im Büro heute", " The SAME line again. ", "the same line again.",
             "\tthe same line again.\r", "x" * 40, "exactly 10", "nine char", "a b c d e a b c d e", "* # $ % & | < >",
             "Home | News | Sport | Weather | Login", "one two three four five six", " padded by a hard space "]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(9)))) for i in range(count)]
    rows += [(count, None), (count + 1, ""), (count + 2, "word " * 3000), (count + 3, "\n" * 50),
             (count + 4, "\n".join(lines * 20))]
    rng.shuffle(rows)
    return [(i, t, "clash", None) for i, t in rows]


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})


def test_repeated_lines_stay_only_in_the_smallest_document(spark):
    rows = odd_texts(1)
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept), "clash")
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert out.columns == ["doc_id", "text", "lost", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.lost) for r in out.collect()} == expected


def test_line_dedup_of_an_empty_table_and_of_null_ids(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a line that repeats\nmine alone, said once", None, None), (5, "a line that repeats", None, None),
            (5, "a line that repeats", None, None)]
    texts = sorted(r.text for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect())
    assert texts == ["a line that repeats", "a line that repeats", "mine alone, said once"]


def test_runs_are_compacted_and_keep_the_first_owner(spark, scratch):
    runs = LineRuns(spark, scratch, fan_out=2)
    for batch in range(5):
        rows = [(batch * 10 + i, k) for i in range(3) for k in range(batch + 2)]
        runs.add(spark.createDataFrame(rows, "id long, k long").select(F.col("k").alias("h1"), (-F.col("k")).alias("h2"), "id"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {r.h1: r.owner for r in runs.owners().collect()} == {0: 0, 1: 0, 2: 10, 3: 20, 4: 30, 5: 40}


def figures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(inside), failed)


def test_quality_figures(spark):
    rows = odd_texts(2)
    out = clean_lines(spark.createDataFrame(rows, SCHEMA))
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in out.collect()}
    assert got == {i: figures(text) for i, text, *_ in rows}
    assert out.where("kept and base_failed").count() == 0
    assert clean_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_menus_and_boilerplate_go_and_prose_stays(spark):
    prose = "The river rose slowly through the night and nobody in the village slept well."
    menu = "Home | News | Sport | Weather | Login | Search"
    rows = [(1, f"{menu}\n{prose}\n{prose} Twice.", None, None), (2, "\n".join([menu, menu + " | More", "Contact", prose[:40]]), None, None)]
    out = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, SCHEMA), max_repeat_percent=100).collect()}
    assert out[1].kept and out[1].clean_text == f"{prose}\n{prose} Twice."
    assert not out[2].kept and not out[2].base_failed


def test_line_hashes_do_not_mix_up_lines(spark):
    """Distinct lines keep distinct texts through the hash."""
    rows = [(i, f"line number {i} of many\nline number {i + 1} of many", None, None) for i in range(300)]
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    digest = {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in out.collect()}
    assert digest[5] == hashlib.sha256(b"line number 6 of many").hexdigest()
