import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import get_physical_plan, collect_rows
from tillhouse.llm import jobs
from tillhouse.llm.license_catalog import LicenseRule
from tillhouse.llm.licenses import scan_licenses

# The notices are based on published licenses; the copyright holders are fictional.
BSD_LICENSE_TEXT = """/* Copyright (c) 2020 Example Makers
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice in the documentation.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the copyright holder nor the names of its
 *    contributors may be used
 *    to endorse or promote products derived from this software without prior written permission.
"""
MIT_PERMISSION_CLAUSE = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies. "
LGPL_HEADER = """# This program is free software: you can redistribute it and/or modify it under the terms
# of the GNU Lesser General Public License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""

CASES = {
    "granted": (
        "Licensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    "variant spelling": ("RELEASED  UNDER\nTHE MIT LICENCE", ["MIT"], "permissive"),
    "versioned": (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    "short name": ("Distributed under GPLv2!", ["GPL-2.0"], "copyleft"),
    "wrapped in comments": (LGPL_HEADER, ["LGPL-2.1"], "copyleft"),
    "abbreviation": (
        "This form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    "tag": (
        "// SPDX-License-Identifier: BSD-2-Clause\nint main()",
        ["BSD-2-Clause"],
        "permissive",
    ),
    "long name": (
        "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence.",
        ["CC-BY-NC-SA-4.0"],
        "non_commercial",
    ),
    "two clauses": (BSD_LICENSE_TEXT, ["BSD-2-Clause"], "permissive"),
    "longer rule first": (
        BSD_LICENSE_TEXT + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    "in order": (MIT_PERMISSION_CLAUSE + MIT_NOTICE_CLAUSE, ["MIT"], "permissive"),
    "out of order": (MIT_NOTICE_CLAUSE + MIT_PERMISSION_CLAUSE, [], "unknown"),
    "interrupted": (
        MIT_PERMISSION_CLAUSE + "You must also send a postcard. " + MIT_NOTICE_CLAUSE,
        [],
        "unknown",
    ),
    "denied": ("This file is not licensed under the MIT License.", [], "unknown"),
    "unlisted": ("Licensed under the Example Terms.", [], "unknown"),
    "only mentioned": (
        "The MIT License is short. Turn right for a driving licence.",
        [],
        "none",
    ),
    "strictest wins": (
        "Released under the MIT License. Licensed under CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC-4.0"],
        "non_commercial",
    ),
    "reserved": (
        "© 2021 Example. All rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    "at the end of a long text": (
        generate_text(1, 200_000) + "\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
}


@pytest.fixture(scope="module")
def findings(spark):
    scanned_df = scan_licenses(
        create_documents_df(spark, [text for text, *_ in CASES.values()])
    )
    return dict(zip(CASES, scanned_df.drop("text").orderBy("doc_id").collect()))


@pytest.mark.parametrize("case", CASES)
def test_detects_licenses_and_terms(findings, case):
    assert (findings[case].licenses, findings[case].license_terms) == CASES[case][1:]


def test_license_sentences_are_in_document_order(findings):
    expected = [
        "copyright",
        "rights_reserved",
        "bsd_permission",
        "bsd_source",
        "bsd_binary",
    ]
    assert findings["two clauses"].license_sentences == expected


def test_scans_edge_case_and_duplicate_rows_with_column_collisions(spark):
    docs = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, None)]
    )
    scanned_df = scan_licenses(
        with_extra_columns(docs, "licenses", "license_terms", "rest")
    )
    actual = collect_rows(
        scanned_df, "licenses", "license_terms", "license_sentences", "rest"
    )
    assert actual == [((), "none", (), "rest")] * (len(EDGE_CASE_TEXTS) + 2)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_supports_custom_license_catalog(spark):
    sentences = {"share": "share this freely", "credit": "give credit"}
    rules = [LicenseRule("House", "permissive", "share credit?")]
    docs = create_documents_df(spark, ["Share this, freely! Give credit."])
    scanned_df = scan_licenses(docs, sentences, rules, cues="(?i)share|credit")
    assert collect_rows(scanned_df, "licenses", "license_sentences") == [
        (("House",), ("share", "credit"))
    ]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_physical_plan(jobs.scan_licenses(spark, small_dir))
    assert "Python" not in plan and "Exchange" not in plan
