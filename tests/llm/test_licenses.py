"""Tests for license detection. The files and their copyright holders are fictional."""

import re

import pyarrow.parquet as pq
import pytest

from chainloom.llm.definitions import LICENSE_NAMES_SQL
from chainloom.llm.license_templates import TEMPLATES, Template
from chainloom.llm.licenses import scan_licenses
from chainloom.llm.queries import license_report
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_to_arrow,
    documents,
    generate_text,
    run_sql,
)
from tests.rows import values

MENTIONS = [
    "CC-BY cc_by; (cc) by MIT\nLicense",
    "cc cc by by gnu general public, GNU General Public License",
    "MİT license, mit licenseé, apache\N{NO-BREAK SPACE}license, submit license",
    f"{generate_text(0, 15_000)} Apache License",
]


def test_license_names_match_reference_sql_without_python_udfs(spark, tmp_path):
    table = documents_to_arrow(list(enumerate(EDGE_CASE_TEXTS + MENTIONS)))
    pq.write_table(table, tmp_path / "documents.parquet")
    report = license_report(spark, str(tmp_path))
    assert_same_rows(
        report.drop("labels", "score"), run_sql(LICENSE_NAMES_SQL, str(tmp_path))
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count("split(") == 1 and "parseJson" not in plan


def test_every_template_matches_its_own_text(spark):
    rows = [
        (i, f"{generate_text(i, 9)} {template.text}")
        for i, template in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert (row.doc_id, 1.0) in [
            (match.template, match.coverage) for match in row.matches
        ]


def test_matching_tolerates_edits_but_requires_key_phrases(spark):
    rows = [
        (
            1,
            "Licensed by Example Ltd under the Apache License (the License), Version 2.0",
        ),
        (2, "Licensed under the Apache License, Version 1.1"),
        (
            3,
            "Permission is hereby granted, free of charge, to park here without restriction",
        ),
        *[(None, None)] * 2,
    ]
    assert values(
        scan_licenses(documents(spark, rows)), "doc_id", "labels", "score"
    ) == [
        *[(None, [], 0.0)] * 2,
        (1, ["apache", "apache-2.0"], 1.0),
        (2, ["apache"], 0.5),
        (3, [], 0.0),
    ]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents(spark, []), [Template("vague", "some words")])
