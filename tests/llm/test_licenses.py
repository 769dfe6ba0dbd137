import textwrap
from hashlib import sha256

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.plan_text import executed_plan
from tokentrail.llm import licenses, queries
from tokentrail.llm.license_catalog import LICENSE_TEXTS, builtin_catalog, read_catalog
from tokentrail.llm.licenses import scan_licenses


def disguised(text):
    """Reformat a license as a fictional project's header comment, with British spelling."""
    text = text.lower().replace("license", "licence").replace("holder", "owner")
    text = text.replace(" and ", " & ").replace('"', "”").replace("https", "http")
    clauses = (
        text.replace("\n1. ", "\0(a) ")
        .replace("\n2. ", "\0- ")
        .replace("\n3. ", "\0* ")
    )
    lines = [
        line for clause in clauses.split("\0") for line in textwrap.wrap(clause, 41)
    ]
    copyright_lines = [
        "Copyright (c) 2019-2024 Example Works",
        "© 2020 Ada",
        "All Rights Reserved.",
        "",
    ]
    return (
        "/*\r\n"
        + "".join(f" * {line.upper()}\r\n" for line in copyright_lines + lines)
        + " */"
    )


@pytest.fixture(scope="module")
def scan(spark, corpus):
    return lambda *corpus_args: scan_licenses(
        corpus(*corpus_args), builtin_catalog(spark)
    )


def test_detects_all_known_licenses_after_reformatting(scan):
    findings_df = scan(
        [
            *map(disguised, LICENSE_TEXTS.values()),
            f"The MIT License (MIT)\n{LICENSE_TEXTS['MIT']}",
        ]
    )
    assert_same_rows(
        findings_df["doc_id", "license_id"], enumerate([*LICENSE_TEXTS, "MIT"])
    )


def test_modified_truncated_or_extended_license_does_not_match(scan):
    mit = LICENSE_TEXTS["MIT"]
    altered = [
        mit.replace("free of charge", "for a fee"),
        mit[:-30],
        f"{mit}Not for resale.",
    ]
    assert collect_rows(scan(altered), "license_id") == [(None,)] * 3


def test_notices_match_only_full_lines_at_any_position(scan):
    texts = [
        "filler line\n" * 50_000
        + "# SPDX-License-Identifier: MIT\nLicensed under CC BY-SA 4.0",
        "It is not released under the MIT License.",
        "Released under the MIT licence!\nreleased under the mit license",
    ]
    expected = [(0, ["CC-BY-SA-4.0", "MIT"]), (1, []), (2, ["MIT"])]
    assert_same_rows(scan(texts)["doc_id", "notices"], expected)


def test_edge_case_rows_do_not_match_and_duplicates_are_counted(scan):
    findings = collect_rows(scan(EDGE_CASE_TEXTS), "license_id", "notices", "n_rows")
    assert findings == [(None, [], 1)] * len(EDGE_CASE_TEXTS)
    duplicates_df = scan(["A, b!", "ab", None, "ab"], [1, 1, 1, None])
    ab_digest = sha256(b"ab").hexdigest()
    empty_digest = sha256(b"").hexdigest()
    expected = [(1, ab_digest, 2), (1, empty_digest, 1), (None, ab_digest, 1)]
    assert_same_rows(duplicates_df["doc_id", "digest", "n_rows"], expected)
    assert scan([]).collect() == []


def test_file_catalog_works_without_broadcast(spark, corpus, tmp_path, monkeypatch):
    (tmp_path / "Made-Up 1.0+.txt").write_text(
        "Copyright <year> <owner>\nDo as you like.\n"
    )
    (tmp_path / "Blank.txt").write_text("...")
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 0)
    findings_df = scan_licenses(
        corpus(["do as\nyou like", ""]), read_catalog(spark, str(tmp_path))
    )
    assert_same_rows(
        findings_df["doc_id", "license_id"], [(0, "Made-Up 1.0+"), (1, None)]
    )


def test_query_detects_notices_without_python_udfs(spark, small_dir, sample_texts):
    notice_texts = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    findings_df = queries.license_findings(spark, small_dir)
    notices = dict(collect_rows(findings_df, "doc_id", "notices"))
    for doc_id, text in sample_texts.items():
        lines = [" ".join(line.lower().split()) for line in text.split("\n")]
        declared = {
            name for name, line in notice_texts.items() if line.lower() in lines
        }
        assert declared <= set(notices[doc_id])
        assert (
            not notices[doc_id]
            or "licens" in text.lower()
            or "reserved" in text.lower()
        )
    assert any(notices.values())
    assert not any(
        node in executed_plan(findings_df) for node in ("Python", "Pandas", "InArrow")
    )
