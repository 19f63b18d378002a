"""Line-first quality rules, written with built-in column functions only.

Every line is judged on its own: short lines without a closing mark, rows of
menu items and well-known boilerplate phrases go. A document that loses more
than a set share of its text this way is rejected; so is one with too few words
or with too many words in repeated five-word windows.

Defined cases: a NULL text counts as empty and is rejected for having no words;
a line without words neither counts as kept nor as lost text; repeated rows are
judged alike, each for itself; an empty table gives an empty result. Result
columns replace input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.expressions import BLANK_RUN, let, strip_blanks, text_or_empty, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: A line that ends in one of these reads as a finished sentence.
CLOSING_MARK = r"""[.!?:;…。！？"'”’»)\]]$"""
#: Marks between the items of a menu or breadcrumb.
ITEM_MARKS = r" [|•·›»>/] "
#: Phrases of page furniture and legal notices, compared in lower case.
BOILERPLATE = (
    r"all rights reserved|©|cookie policy|privacy policy|terms of (use|service)|accept (all )?cookies|"
    r"enable javascript|sign up for our newsletter|subscribe to our newsletter|click here to|"
    r"follow us on|share (this )?on (facebook|twitter)|skip to (main )?content|lorem ipsum"
)


def line_passes(line: Column, short_line_words: int = 6, menu_marks: int = 3) -> Column:
    """Whether a line reads as text rather than as navigation or boilerplate."""
    finished = line.rlike(CLOSING_MARK)
    long_enough = F.size(F.split(line, BLANK_RUN)) >= short_line_words
    menu = F.size(F.split(line, ITEM_MARKS)) > menu_marks
    return (finished | long_enough) & ~menu & ~F.lower(line).rlike(BOILERPLATE)


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words found twice or more.

    Windows are hashed and sorted with their positions, so equal ones meet as
    neighbours and the cost stays near linear for very long texts.
    """
    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, j: F.least(
            F.lit(window), F.coalesce(F.get(starts, j + 1) - p, F.lit(window))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    def starts_of_repeats(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda e, i: F.get(ordered, i - 1)["h"].eqNullSafe(e["h"])
                         | F.get(ordered, i + 1)["h"].eqNullSafe(e["h"]))
        return F.sort_array(F.transform(twins, lambda e: e["i"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(ordered, lambda o: let(starts_of_repeats(o), covered)))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - window),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
    return F.when(F.size(words) < window, F.lit(0).cast("long")).otherwise(let(hashes, count))


def clean_lines(docs: DataFrame, text: str = "text", min_words: int = 10, max_repeat_percent: int = 20,
                min_kept_percent: int = 50) -> DataFrame:
    """Every row with its figures, its cleaned text and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept_percent`` (share of the
    characters in lines with words that passed), ``clean_text`` (the passing
    lines) and ``kept``. No shuffle: each row is judged where it is read.
    """
    whole = text_or_empty(docs, text)
    figures = let(words_of(whole), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_window_words(words).alias("n_repeat_words")))
    symbols = sum((F.octet_length(whole) - F.octet_length(F.replace(whole, F.lit(s))) for s in SYMBOLS), F.lit(0))

    def judged(lines: Column) -> Column:
        passing = F.filter(lines, lambda line: line_passes(strip_blanks(line)))
        return let(passing, lambda good: F.struct(
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.char_length(F.array_join(lines, "")).cast("long").alias("all_chars"),
            F.char_length(F.array_join(good, "")).cast("long").alias("good_chars"),
            F.array_join(good, "\n").alias("clean_text")))

    with_words = F.filter(F.split(whole, "\n"), lambda line: strip_blanks(line) != "")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), figures.alias("words"),
                       symbols.cast("long").alias("symbols"), let(with_words, judged).alias("lines"))
    n, repeats = F.col("words.n_words"), F.col("words.n_repeat_words")
    failed = (n < min_words) | (100 * repeats > max_repeat_percent * n)
    share = F.when(F.col("lines.all_chars") > 0, 100.0 * F.col("lines.good_chars") / F.col("lines.all_chars")).otherwise(0.0)
    results = {
        "n_words": n, "word_chars": F.col("words.word_chars"), "n_symbols": F.col("symbols"),
        "n_dup_lines": F.col("lines.n_dup_lines"), "n_repeat_words": repeats, "base_failed": failed,
        "kept": ~failed & (share >= min_kept_percent), "kept_percent": share,
        "clean_text": F.col("lines.clean_text"),
    }
    taken = {name.lower() for name in results}
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in taken]
    return rows.select(*kept, *[value.alias(name) for name, value in results.items()])
