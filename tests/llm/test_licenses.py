"""Tests for license detection using notices embedded in synthetic text."""

import json
import textwrap

import pytest

from closecall.llm import queries
from closecall.llm.license_templates import GRANTS, TEMPLATES, Template
from closecall.llm.licenses import align, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    generate_words,
    with_conflicting_columns,
)


def scan_texts(spark, texts):
    return scan_licenses(make_documents(spark, texts)).orderBy("doc_id").collect()


def make_text_with_notice(notice, seed=0):
    return f"{' '.join(generate_words(seed, 200))}.\n{notice}\n{' '.join(generate_words(~seed, 200))}"


def test_align_reports_exact_word_differences():
    block = "x x a b new c e other g x".split()
    assert align(list("abcdefg"), "x a b c d e f g x".split()) == (1, 8, [])
    assert align(list("abcefg"), block) == (2, 9, [(None, "new"), ("f", "other")])
    assert align(list("abc"), []) == (0, 0, [("a", None), ("b", None), ("c", None)])


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        make_text_with_notice(template.text, seed)
        for seed, template in enumerate(TEMPLATES)
    ]
    for template, row in zip(TEMPLATES, scan_texts(spark, texts)):
        [finding] = row["license_findings"]
        assert (row["licenses"], row["license_category"]) == (
            [template.license],
            template.category,
        )
        assert row["text"][finding["start"] : finding["end"]] == template.text.rstrip(
            "."
        )
        assert finding["bytes_saved"] > 0 and finding["differences"] == []


def test_confirms_license_despite_formatting_and_minor_edits(spark):
    comment = textwrap.indent(
        textwrap.fill(GRANTS["MIT"].replace("person obtaining", "party obtaining"), 60),
        " * ",
    )
    numbered = GRANTS["BSD-2-Clause"].replace(
        " Redistributions of", "\n1. Redistributions of"
    )
    mit_row, bsd_row, uppercase_row = scan_texts(
        spark,
        [make_text_with_notice(comment), numbered, "RELEASED UNDER THE MIT LICENCE"],
    )
    assert [tuple(pair) for pair in mit_row["license_findings"][0]["differences"]] == [
        ("person", "party")
    ]
    assert (mit_row["licenses"], bsd_row["licenses"], uppercase_row["licenses"]) == (
        ["MIT"],
        ["BSD-2-Clause"],
        ["MIT"],
    )


def test_does_not_confirm_semantic_changes_or_incidental_mentions(spark):
    altered_notices = [
        "This file is not licensed under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        GRANTS["MIT"].replace("is hereby granted", "is not hereby granted"),
    ]
    mentions = [
        "She lost her driving license.",
        "Ask for permission to use the garden.",
        "No rights reserved.",
    ]
    rows = scan_texts(
        spark, [make_text_with_notice(text) for text in altered_notices + mentions]
    )
    assert all(
        row["licenses"] == [] and row["license_category"] is None for row in rows
    )
    assert [len(row["license_findings"]) for row in rows] == [1, 1, 1, 0, 0, 0]


def test_detects_adjacent_notices_and_notice_at_end_of_long_text(spark):
    adjacent_notices = "Released under the MIT License. All rights reserved. Released under the MIT License."
    adjacent_row, long_text_row = scan_texts(
        spark,
        [adjacent_notices, "filler words " * 100_000 + "Licensed under CC BY-NC 4.0."],
    )
    assert [finding["license"] for finding in adjacent_row["license_findings"]] == [
        "MIT",
        "All-Rights-Reserved",
        "MIT",
    ]
    assert adjacent_row["license_category"] == "proprietary" and long_text_row[
        "licenses"
    ] == ["CC-BY-NC-4.0"]


def test_edge_case_rows_have_no_findings(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, "license " * 300]),
        "licenses",
        "license_findings",
    )
    assert [row["license_findings"] for row in scan_licenses(docs).collect()] == [
        []
    ] * (len(EDGE_CASE_TEXTS) + 1)
    assert scan_texts(spark, []) == []


def test_rejects_template_without_trigger_keyword(spark):
    with pytest.raises(ValueError, match="Own"):
        scan_licenses(
            make_documents(spark, []),
            [Template("Own", "permissive", "Do as you please.")],
        )


def test_license_notices_query_finds_verbatim_notices(spark, data_dir):
    license_by_phrase = {
        "All rights reserved": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Released under the MIT License": "MIT",
    }
    results_by_id = {
        row["doc_id"]: row for row in queries.license_notices(spark, data_dir).collect()
    }
    for row in read_input_rows(data_dir, "documents"):
        expected = {
            name
            for phrase, name in license_by_phrase.items()
            if phrase in (row["text"] or "")
        }
        findings = json.loads(results_by_id[row["doc_id"]]["findings"])
        assert {
            finding["license"]
            for finding in findings
            if finding["confirmed"] and not finding["differences"]
        } == expected
