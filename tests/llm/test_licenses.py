"""Tests for license scanning on synthetic notices, checked against brute-force Dice scores."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from seismark.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from seismark.llm.licenses import find_license_matches, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_sorted_rows,
)


def words(text):
    return re.findall(r"[a-z]+|\d+", re.sub(r"(?<=\d)\.0\b", "", text.lower()))


def dice(left, right):
    left = Counter(pairwise(words(left)))
    right = Counter(pairwise(words(right)))
    return 2 * (left & right).total() / (left.total() + right.total())


def contains_other_template(text, threshold):
    """Return whether the text contains a template verbatim.

    Templates that are proper substrings of the best full-text match are ignored.
    """
    normalized_templates = {t: f" {' '.join(words(t.text))} " for t in TEMPLATES}
    verbatim_matches = [
        phrase for phrase in normalized_templates.values() if phrase in f" {text} "
    ]
    best_template = max(
        TEMPLATES, key=lambda t: (dice(text, t.text), CATEGORIES.index(t.category), t)
    )
    full_match = (
        normalized_templates[best_template]
        if dice(text, best_template.text) >= threshold
        else ""
    )
    return any(
        phrase == full_match or phrase not in full_match for phrase in verbatim_matches
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_candidate_pruning_preserves_all_matches(spark, threshold):
    rng, texts = random.Random(9), []
    for template in rng.choices(TEMPLATES, [len(t.text) for t in TEMPLATES], k=150):
        sampled_words = [word for word in words(template.text) if rng.random() > 0.07]
        texts.append(
            " ".join(
                sampled_words * rng.choice([1, 1, 1, 2]) + ["other"] * rng.randrange(4)
            )
        )
    best_scores = [
        max(dice(text, template.text) for template in TEMPLATES) for text in texts
    ]
    expected = [
        (i, pytest.approx(d) if d >= threshold else None)
        for i, d in enumerate(best_scores)
    ]
    assert 30 < sum(d >= threshold for d in best_scores) < 150
    docs = documents(spark, enumerate(texts))
    matches = find_license_matches(docs, threshold=threshold).collect()
    full_text_scores = {
        row.doc_id: row.dice for row in matches if row.passage == texts[row.doc_id]
    }
    assert [(i, full_text_scores.get(i)) for i in range(len(texts))] == expected

    verbatim_ids = {
        i for i, text in enumerate(texts) if contains_other_template(text, threshold)
    }
    scanned_df = scan_licenses(docs, threshold=threshold)
    assert collect_sorted_rows(scanned_df, "doc_id", "dice") == [
        (i, 1 if i in verbatim_ids else d) for i, d in expected
    ]


def test_detects_notice_inside_longer_sentence(spark):
    filler = random_text(random.Random(15), 200)
    cases = {
        "Copyright 2020 Acme Corp, all rights reserved.": ["All-Rights-Reserved"],
        "Copyright 2020 Acme Corp all rights reserved worldwide": [
            "All-Rights-Reserved"
        ],
        f"# {filler} released under the\n# MIT Licence {filler}": ["MIT"],
        "Text licensed under CC BY 4.0, code released under the ISC License": [
            "CC-BY-4.0",
            "ISC",
        ],
        "The heirs gave up all rights. Reserved seats were sold.": [],
        "There are some small rights reserved for the tenants.": [],
    }
    cases |= {f"{filler} {t.text.rstrip('.')} {filler}": [t.license] for t in TEMPLATES}
    scanned_df = scan_licenses(documents(spark, enumerate(cases)))
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses") == list(
        enumerate(cases.values())
    )


def test_detects_licenses_at_any_position(spark):
    filler = random_text(random.Random(10), 30_000)
    mit_text = max((t.text for t in TEMPLATES if t.license == "MIT"), key=len)
    header = textwrap.indent(textwrap.fill(" ".join(mit_text.split()), 60), "# ")
    cases = {
        f"{filler}\nLicensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
        f"{filler}. RELEASED under the MIT Licence! {filler}": (["MIT"], "permissive"),
        f"# {filler}\n#\n{header}\n#\n# {filler}": (["MIT"], "permissive"),
        "// SPDX-License-Identifier: GPL-2.0": (["GPL-2.0"], "copyleft"),
        "Licensed under the GNU General\r\n\r\nPublic License, version 3": (
            ["GPL-3.0"],
            "copyleft",
        ),
        "All rights reserved. Licensed under the Apache License, Version 2.0.": (
            ["All-Rights-Reserved", "Apache-2.0"],
            "reserved",
        ),
        "She studied at MIT and lost her driving license.": ([], None),
        "This work is licensed under the Frobnitz License.": ([], None),
    }
    scanned_df = scan_licenses(documents(spark, enumerate(cases)))
    expected = [(i, *result) for i, result in enumerate(cases.values())]
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses", "category") == expected


def test_full_license_text_does_not_match_overlapping_templates(spark):
    code = random_text(random.Random(12), 400)
    rows, expected = [], []
    for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"):
        full_text = max(
            (" ".join(t.text.split()) for t in TEMPLATES if t.license == name), key=len
        )
        body = full_text.replace("the copyright holder", "Frobnitz Ltd")
        text = "Copyright (c) 2031 Frobnitz Ltd.\n" + re.sub(
            r"(?<=\D[.:]) ", "\n\n", body
        )
        header = textwrap.indent(text, "// ", lambda line: True)
        cases = {
            text: ([name], "permissive"),
            " ".join(text.split()): ([name], "permissive"),
            f"{header}\n\n{code}": ([name], "permissive"),
            f"{text}\n\nSPDX-License-Identifier: MPL-2.0": (
                [name, "MPL-2.0"],
                "copyleft",
            ),
        }
        for case, result in cases.items():
            expected.append((len(rows), *result))
            rows.append((len(rows), case))
    scanned_df = scan_licenses(documents(spark, rows))
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses", "category") == expected


def test_tie_break_prefers_more_restrictive_template(spark):
    templates = [
        LicenseTemplate("B", "permissive", "use it as b"),
        LicenseTemplate("A", "copyleft", "use it as a"),
    ]
    scanned_df = scan_licenses(documents(spark, [(1, "Use it as")] * 2), templates)
    assert collect_sorted_rows(scanned_df) == [(1, "A", 0.8, ["A"], "copyleft")]


def test_edge_case_rows_have_no_license_and_plan_has_no_python_udfs(spark):
    scanned_df = scan_licenses(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "All rights reserved")])
    )
    assert collect_sorted_rows(scanned_df) == [
        (i, None, None, [], None) for i in range(len(EDGE_CASE_TEXTS))
    ]
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert scan_licenses(documents(spark, [])).collect() == []
    long_docs = documents(spark, [(1, "a.b\n" * 200_000), (2, "a.b" * 200_000)])
    assert scan_licenses(long_docs, []).dropna().collect() == []
