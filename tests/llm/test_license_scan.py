"""License scan against a plain version over word lists. All texts are made up for the test."""

import random
import re

from cumulus.llm.license_rules import CUES, PHRASES, id_words, license_rules
from cumulus.llm.license_scan import scan_licenses

TEXTS = [
    None,
    "",
    " .,\n",
    "Nothing to see here.",
    "This work is licensed under the GNU General Public License, version 3.",
    "ALL RIGHTS RESERVED. all-rights reserved; all rights  reserved",
    "Licensed under CC BY-NC 4.0.",
    "cc by cc by CC-BY 4.0 succ by",
    "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
    "// SPDX-License-Identifier: BSD-3-Clause\n// see https://opensource.org/licenses/MIT",
    "the GNU Lesser General Public License v2.1 or the GNU Affero General Public License",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "Écrit sous licence CeCILL 2.1 – die Lizenz: GPLv3. Kelvin license",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance",
    "licensed under a strange license " * 1200,
]


def plain_scan(text):
    """The same rules, tried one by one on the whole text."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    joined = "".join(f" {w}" for w in words) + " "
    before = [0]
    for c in joined:
        before.append(before[-1] + (c == " "))

    def places(pattern):
        return [(before[m.start()] - 1, before[m.end()] - 1) for m in re.finditer(f"(?<= )(?:{pattern}) ", joined)]

    phrases = sorted((a, b, label) for label, phrase in PHRASES.items() for a, b in places(phrase))
    found = []
    if any(cue in joined for cue in CUES):
        found = [(a, -b, -r.priority, r.label, r) for r in license_rules() if f" {r.keyword} " in joined for a, b in places(r.pattern)]
    kept = []
    for a, b, _, label, rule in sorted(found, key=lambda f: f[:4]):
        entry = (a, -b, rule.priority, label, rule.confidence)
        if not kept or a >= kept[-1][1]:
            kept.append(entry)
        elif rule.priority > kept[-1][2]:
            kept[-1] = entry
    return len(words), phrases, kept


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "given") for i, t in enumerate(texts)], "doc_id long, text string, Licenses string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        n_words, phrases, kept = plain_scan(text)
        row = found[i]
        assert row.n_words == n_words
        assert sorted(tuple(p) for p in row.phrase_places) == phrases, text
        assert [tuple(p) for p in row.licenses] == kept, text
        assert row.license_labels == sorted({p[2] for p in phrases} | {k[3] for k in kept})
    return found


def test_equals_a_plain_scan(spark):
    found = check(spark, TEXTS)
    assert found[4].license_labels == ["gpl", "gpl-3.0"]
    assert found[6].license_labels == ["cc-by", "cc-by-nc-4.0"]
    assert found[8].license_labels == ["apache-2.0", "mit"]
    assert found[9].license_labels == ["bsd-3-clause", "mit"]
    assert found[10].license_labels == ["agpl-3.0", "gpl", "lgpl-2.1"]
    assert found[0].license_score == 0 and found[4].license_score == 1


def test_equals_a_plain_scan_on_random_mixtures(spark):
    chance = random.Random(5)
    words = [*"cc by nc sa 4 0 the gnu lesser general public license version 2 1 apache mit bsd 3 clause spdx identifier".split(), "all rights reserved", "ö"]
    check(spark, [" ".join(chance.choice(words) for _ in range(chance.randrange(60))) for _ in range(150)])


def test_every_rule_is_found_by_its_tag_and_an_empty_table_stays_empty(spark):
    ids = sorted({r.label for r in license_rules() if r.keyword == "spdx"})
    docs = spark.createDataFrame([(i, f"SPDX-License-Identifier: {i}") for i in ids], "doc_id string, text string")
    named = {r.doc_id: r.license_labels for r in scan_licenses(docs).collect()}
    twins = {id_words(i): [j for j in ids if id_words(j) == id_words(i)] for i in ids}
    assert all(set(named[i]) & set(twins[id_words(i)]) for i in ids)
    assert scan_licenses(docs.limit(0)).collect() == []
