"""Finding license statements with ordered signature rules, by built-in column functions only.

A text becomes its words in lower case with one space between them. Texts without
any cue word are done. The others meet only the rules whose keyword they hold; each
such rule's expression gives the places where it matches, as word numbers.

Places of different rules overlap: "GNU Lesser General Public License" also reads as
a general public license. They are taken by where they start, longer ones first. One
that lies inside the place kept last, or overlaps its end, is dropped, unless its rule
has the higher priority: then it takes that place. A few phrases are counted wherever
they stand, and their labels always stay.

Defined cases: a NULL or empty text has no words, places or labels and scores 0;
repeated rows are scanned alike, each for itself; an empty table gives an empty result;
every place of a very long text is found. Result columns replace input columns of the
same name. There is no shuffle: each row is scanned where it is read.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.expressions import let, lower_ascii, text_or_empty
from cumulus.llm.license_rules import CUES, PHRASES, Rule, license_rules

#: Characters between words: all of ASCII but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Marks the first word of a match; it cannot stand in a word.
MARK = "\x01"
PLACE = "struct<start: int, end: int, priority: int, label: string, confidence: double>"
#: Kept places are gathered in lists of so many, as adding to a long list copies it.
LIST_LENGTH = 500


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case, each with a space on both sides; one space if there is none."""
    return F.concat(F.lit(" "), let(F.btrim(F.regexp_replace(lower_ascii(text), BETWEEN_WORDS, " ")),
                                    lambda words: F.when(words == "", "").otherwise(F.concat(words, F.lit(" ")))))


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _whole_words(pattern: str) -> str:
    return f"(?<= )(?:{pattern}) "


def word_places(words: Column, pattern: Column) -> Column:
    """(start, end) of every match, in words from 0, for an expression made by ``_whole_words``."""
    def numbered(found: Column) -> Column:
        marked = F.split(F.btrim(F.regexp_replace(words, pattern, F.lit(MARK + "$0"))), " ")
        starts = F.filter(F.transform(marked, lambda word, i: F.when(word.startswith(MARK), i)), lambda i: i.isNotNull())
        return F.zip_with(starts, found, lambda start, match: F.struct(
            start.alias("start"), (start + _count_spaces(match)).alias("end")))

    return let(F.regexp_extract_all(words, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, numbered(found)).otherwise(
        F.array().cast("array<struct<start: int, end: int>>")))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda at: F.struct(at["start"].alias("start"), at["end"].alias("end"), F.lit(label).alias("label")))


def _rule_table(rules: Sequence[Rule]) -> Column:
    """The rules as one constant; hundreds of separate literals would take seconds to plan."""
    table = [asdict(r) | {"keyword": f" {r.keyword} ", "pattern": _whole_words(r.pattern)} for r in rules]
    return F.from_json(F.lit(json.dumps(table)), "array<struct<label: string, keyword: string, pattern: string, priority: int, confidence: double>>")


def rule_places(words: Column, rules: Sequence[Rule]) -> Column:
    """Every place of every rule whose keyword is among the words."""
    tried = F.filter(_rule_table(rules), lambda rule: F.contains(words, rule["keyword"]))
    return F.flatten(F.transform(tried, lambda rule: F.transform(word_places(words, rule["pattern"]), lambda at: F.struct(
        at["start"].alias("start"), at["end"].alias("end"), rule["priority"].alias("priority"),
        rule["label"].alias("label"), rule["confidence"].alias("confidence")))))


def without_overlaps(places: Column) -> Column:
    """The places that stay, in order; no two of them share a word."""
    ordered = F.transform(F.array_sort(F.transform(places, lambda p: F.struct(
        p["start"].alias("start"), (-p["end"]).alias("longer"), (-p["priority"]).alias("higher"), p["label"].alias("label"), p.alias("place")))),
        lambda entry: entry["place"])

    def take(state: Column, place: Column) -> Column:
        kept = state["kept"]
        last = F.element_at(kept, -1)

        def with_kept(full: Column, new: Column) -> Column:
            return F.struct(full.alias("full"), new.alias("kept"))

        fits = (F.size(kept) == 0) | (place["start"] >= F.get(kept, F.size(kept) - 1)["end"])
        wins = place["priority"] > last["priority"]
        return (F.when(fits & (F.size(kept) < LIST_LENGTH), with_kept(state["full"], F.concat(kept, F.array(place))))
                .when(fits, with_kept(F.concat(state["full"], F.array(kept)), F.array(place)))
                .when(wins, with_kept(state["full"], F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(place))))
                .otherwise(state))

    none = F.array().cast(f"array<{PLACE}>")
    start = F.struct(F.array().cast(f"array<array<{PLACE}>>").alias("full"), none.alias("kept"))
    return F.aggregate(ordered, start, take, lambda state: F.flatten(F.concat(state["full"], F.array(state["kept"]))))


def scan_licenses(docs: DataFrame, text: str = "text", rules: Sequence[Rule] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """Every row with its license statements.

    Adds ``n_words``; ``phrase_places``, the (start, end, label) of every phrase;
    ``licenses``, the (start, end, priority, label, confidence) of every place kept of
    the rules; ``license_labels``, the labels of both; and ``license_score``, the
    greatest confidence among all places. A phrase counts with full confidence.
    """
    rules = license_rules() if rules is None else rules
    phrases = PHRASES if phrases is None else phrases
    phrase_kind = "array<struct<start: int, end: int, label: string>>"

    def statements(words: Column) -> Column:
        cued = F.lit(False)
        for cue in CUES:
            cued = cued | F.contains(words, F.lit(cue))
        stated = F.flatten(F.array(*[_labelled(word_places(words, F.lit(_whole_words(phrase))), label) for label, phrase in phrases.items()]))
        held = F.lit(False)
        for phrase in phrases.values():
            held = held | F.contains(words, F.lit(f" {phrase} "))
        return F.struct(
            (_count_spaces(words) - 1).cast("long").alias("n_words"),
            F.when(held, stated).otherwise(F.array().cast(phrase_kind)).alias("phrase_places"),
            F.when(cued, without_overlaps(rule_places(words, rules))).otherwise(F.array().cast(f"array<{PLACE}>")).alias("licenses"))

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), let(spaced_words(text_or_empty(docs, text)), statements).alias("found"))
    places, licenses = F.col("found.phrase_places"), F.col("found.licenses")
    labels = F.array_sort(F.array_distinct(F.concat(places["label"], licenses["label"])))
    results = {
        "n_words": F.col("found.n_words"), "phrase_places": places, "licenses": licenses, "license_labels": labels,
        "license_score": F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max(licenses["confidence"]), F.lit(0.0))),
    }
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in results]
    return rows.select(*kept, *[value.alias(name) for name, value in results.items()])
