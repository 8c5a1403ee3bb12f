"""Licence detection tests. All notices and copyright holders are synthetic test data."""

import textwrap
from itertools import product

from pyspark.sql.functions import lit

from mailtide.llm import jobs
from mailtide.llm.licence_catalogue import (
    DEFAULT_CATALOGUE,
    TEXT_SENTENCES,
    LicenceCatalogue,
    LicenceRule,
)
from mailtide.llm.licences import scan_licences
from tests.llm.support import make_documents, generate_prose, uses_python_udf
from tests.support import collect_records

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def get_detected_licences(spark, texts, **options):
    rows = collect_records(scan_licences(make_documents(spark, texts), **options))
    return [row["licences"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_detects_all_rule_variants_in_plain_text_and_comments(spark):
    texts, expected = [], []
    for rule in DEFAULT_CATALOGUE.rules:
        for sentences in product(
            *(DEFAULT_CATALOGUE.sentences[name] for name in rule.sentences)
        ):
            plain = " ".join(sentences)
            wrapped = textwrap.indent(textwrap.fill(plain.upper(), 70), " * ")
            texts.append(f"{generate_prose(0, 20)} {plain}")
            texts.append(f"/* Copyright 2020 Example\n{wrapped}\n */\nint x;")
            expected += [[rule.licence]] * 2
    assert get_detected_licences(spark, texts) == expected


def test_matching_requires_sentence_order_and_proximity(spark):
    grant = TEXT_SENTENCES["mit-grant"]
    condition = TEXT_SENTENCES["mit-condition"]
    clauses = [
        TEXT_SENTENCES[f"bsd-{name}"] for name in ("source", "binary", "no-endorsement")
    ]
    numbered_clauses = "\n".join(
        f"{number}. {clause}" for number, clause in enumerate(clauses, 1)
    )
    bsd_text = "\n\n".join(
        [
            TEXT_SENTENCES["bsd-grant"],
            numbered_clauses,
            TEXT_SENTENCES["bsd-disclaimer"],
        ]
    )
    cases = {
        f"{grant}\n\nOne aside. {condition}": ["MIT"],
        f"{grant} One aside. Another aside. {condition}": [],
        f"{condition} {grant}": [],
        grant: [],
        bsd_text.replace("the copyright holder nor", "Example Works nor"): [
            "BSD-3-Clause"
        ],
        "We compared the MIT License with others under discussion.": [],
        "This work is not licensed under the MIT License.": [],
        "no full stop before\nDistributed under the GPLv3 licence\nnor after": [
            "GPL-3.0"
        ],
        "// SPDX-License-Identifier: LGPL-2.1-or-later\nint x;": ["LGPL-2.1"],
    }
    assert get_detected_licences(spark, list(cases)) == list(cases.values())


def test_assigns_categories_with_edge_cases_and_column_name_collisions(spark):
    mit, _, gpl, _, reserved = NOTICES
    rows = [
        (1, None),
        (2, ""),
        (3, reserved),
        (3, reserved),
        (4, f"{reserved} {mit}"),
        (None, f"{mit} {generate_prose(0, 100_000)} {gpl} {mit}"),
    ]
    docs = make_documents(spark, rows).withColumns(
        {"licences": lit(1), "_fields": lit("mine")}
    )
    result = scan_licences(docs).select("licences", "licence_category", "_fields")
    assert list(map(tuple, result.collect())) == [
        *[([], None, "mine")] * 2,
        *[(["All-Rights-Reserved"], "proprietary", "mine")] * 2,
        (["All-Rights-Reserved", "MIT"], "permissive", "mine"),
        (["GPL-3.0", "MIT"], "copyleft", "mine"),
    ]
    assert get_detected_licences(spark, []) == []


def test_supports_custom_catalogue(spark):
    sentences = {"take": ["Take it."], "thank": ["Say thanks.", "Send a card."]}
    catalogue = LicenceCatalogue(
        sentences, [LicenceRule("Card", "permissive", ["take", "thank"])]
    )
    assert get_detected_licences(
        spark, ["TAKE it! Send a card", "Take it."], catalogue=catalogue
    ) == [["Card"], []]


def test_job_matches_substring_search_and_avoids_python_udfs(spark, sample_tables):
    result = jobs.document_licences(spark, sample_tables)
    assert not uses_python_udf(result)
    expected = {
        row["doc_id"]: sorted(
            name for notice, name in NOTICES.items() if notice in row["text"]
        )
        for row in collect_records(jobs.read_table(spark, sample_tables, "documents"))
    }
    assert {
        row["doc_id"]: row["licences"] for row in collect_records(result)
    } == expected


def test_detects_spdx_expressions_and_licence_file_titles(spark):
    cases = {
        "// SPDX-License-Identifier: MIT OR Apache-2.0\ncode": ["Apache-2.0", "MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Some-exception) AND ISC */": [
            "GPL-2.0",
            "ISC",
        ],
        "# SPDX-License-Identifier: ISC\nThey studied at Oxford or MIT": ["ISC"],
        "  GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n": ["GPL-2.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\r\nVersion 3, 29 June 2007": ["LGPL-3.0"],
        "Version 3, 29 June 2007\nGNU General Public License": [],
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\n"
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION": ["Apache-2.0"],
        "Mozilla Public License Version 2.0\n=====\n\n1. Definitions\n-----": [
            "MPL-2.0"
        ],
        "Apache License\nMozilla Public License Version 2.0": [],
    }
    records = collect_records(scan_licences(make_documents(spark, list(cases))))
    assert {row["text"]: row["licences"] for row in records} == cases
