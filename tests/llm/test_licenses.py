"""Tests for license scanning. The modified notices are synthetic."""

import random
import re
import textwrap

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import documents, get_physical_plan, generate_text, with_clashes
from tests.support import assert_rows
from tidewatch.llm.license_texts import LICENSE_TEXTS, LicenseText
from tidewatch.llm.licenses import LicenseScanner

MIT, BSD = (
    next(text for name, text in LICENSE_TEXTS if name == spdx_id)
    for spdx_id in ("MIT", "BSD-3-Clause")
)


def scan_texts(spark, *texts, scan=LicenseScanner()):
    return scan.scan(documents(spark, enumerate(texts))).collect()


def test_detects_every_license_text_in_an_embedded_comment(spark):
    rng = random.Random(0)
    comments = (
        "\n * ".join(textwrap.wrap(text.upper(), 30)) for _, text in LICENSE_TEXTS
    )
    texts = (
        f"{generate_text(rng, 300)} İ🧊 {comment}\n{generate_text(rng, 300)}"
        for comment in comments
    )
    rows = scan_texts(spark, *texts)
    for row, reference in zip(rows, LICENSE_TEXTS):
        [finding] = row.findings
        assert row.licenses == [reference.license] and finding.differences == []
        matched_text = row.text[finding.start : finding.end]
        assert [*filter(str.isalnum, matched_text)] == [
            *filter(str.isalnum, reference.text.upper())
        ]


def test_text_differences_determine_whether_best_match_is_confirmed(spark):
    numbered_bsd = re.sub("(?=Redistributions|Neither)", "\n1. ", BSD)
    renamed, negated, other_version, disclaimed = scan_texts(
        spark,
        numbered_bsd.replace("the copyright holder", "Example Corp"),
        MIT.replace("is hereby granted", "is hereby not granted"),
        "Licensed under the GNU General Public License, version 7.",
        "This file is not released under the MIT License.",
    )
    assert renamed.licenses == ["BSD-3-Clause"]
    assert renamed.findings[0].differences == [("the copyright holder", "example corp")]
    assert negated.licenses == other_version.licenses == disclaimed.licenses == []
    assert (negated.findings[0].license, negated.findings[0].differences) == (
        "MIT",
        [("", "not")],
    )
    assert other_version.findings[0].differences[0].found == "7"


def test_detects_short_notices_at_varying_offsets(spark):
    rng = random.Random(1)
    notices = ["Released under the MIT License.", "All rights reserved."]
    rows = scan_texts(
        spark, *(f"{generate_text(rng, 60)[:n]}\n{notices[n % 2]}" for n in range(400))
    )
    assert all(len(row.licenses) == 1 for row in rows)


def test_reports_each_notice_in_long_text_exactly_once(spark):
    notices = "All rights reserved. Released under the MIT License. " * 200
    [row] = scan_texts(
        spark, f"{notices}{'x ' * 500_000}Licensed under CC BY-NC-SA 4.0"
    )
    assert row.licenses == ["CC-BY-NC-SA-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]
    assert len(row.findings) == 401


def test_edge_case_rows_produce_no_findings_and_no_shuffle(spark):
    texts = [
        None,
        "",
        "license",
        "A driving license is reserved for adults.",
        "licen" * 10_000,
    ]
    docs_df = documents(spark, [(None, text) for text in texts * 2]).withColumn(
        "findings", lit(1)
    )
    result_df = LicenseScanner().scan(with_clashes(docs_df))
    assert_rows(result_df.select("findings", "licenses"), [([], [])] * 10)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("find(") == 1
    )
    assert LicenseScanner().scan(docs_df.limit(0)).count() == 0


def test_supports_custom_license_texts_and_keywords(spark):
    custom_licenses = [
        LicenseText("House-1.0", "Shared on the house terms, first edition")
    ]
    scanner = LicenseScanner(custom_licenses, ["house"])
    [row] = scan_texts(spark, "shared on the HOUSE terms (first edition)", scan=scanner)
    assert row.licenses == ["House-1.0"]
    with pytest.raises(ValueError, match="no cue"):
        LicenseScanner(custom_licenses)
