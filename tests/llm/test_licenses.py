"""Test license detection on held-out notices and the sample corpus."""

import re

import pytest

from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    get_physical_plan,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from tillbook.llm import queries
from tillbook.llm.licenses import UNKNOWN, scan_licenses, train_license_classifier

HELD_OUT_NOTICES = {
    "This project is made available under the MIT license.": "MIT",
    "Copyright 2019 Example Ltd. Licensed under the Apache\nLicense, Version 2.0.": "Apache",
    "You may copy it under the terms of the GNU General Public License v2.": "GPL",
    "The library is covered by the GNU Lesser General Public License.": "LGPL",
    "Code released under the GNU Affero General Public License v3.": "AGPL",
    "Photos on this site are licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Content is available under CC BY-NC-SA 2.5 unless noted.": "CC-BY-NC",
    "The article is licensed under a Creative Commons Attribution licence.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2021 Example Press. ALL RIGHTS RESERVED": "proprietary",
    "Reuse it under https://creativecommons.org/licenses/by-sa/3.0/": "CC-BY-SA",
    "See http://creativecommons.org/licenses/by-nc-nd/2.0/ for the terms.": "CC-BY-NC",
    "Photo: https://creativecommons.org/licenses/by/4.0/": "CC-BY",
    "The plug-in is made available under the Eclipse Public License 2.0.": "EPL",
    "Map data is available under the Open Database License.": "ODbL",
    "Distributed under the Boost Software License, Version 1.0.": "BSL",
    "The eclipse gave the open database a boost.": UNKNOWN,
    "He lost his fishing license under a bridge.": UNKNOWN,
    "She studied at MIT and works for the public.": UNKNOWN,
    "Licensed under the Frobnicator Research License.": UNKNOWN,
    "Das Wetter wird mit der Zeit besser.": UNKNOWN,
    "All of the tables were reserved.": UNKNOWN,
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_license_classifier(documents(spark, []))


def test_classifies_held_out_notices_without_false_positives(spark, classifier):
    result_df = scan_licenses(documents(spark, enumerate(HELD_OUT_NOTICES)), classifier)
    assert_rows_equal(result_df.select("text", "license"), HELD_OUT_NOTICES.items())
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_prediction_requires_template_confirmation(spark, classifier):
    docs = documents(
        spark, [(1, "Licensed under the Apache helicopter pilot rules, Version 2.0.")]
    )
    (row,) = scan_licenses(docs, classifier).collect()
    (finding,) = row.license_findings
    assert (finding.family, finding.confirmed) == ("Apache", False)
    assert (row.license, row.license_probability, row.licenses) == (UNKNOWN, None, [])


def test_scans_every_paragraph_of_edge_case_documents(spark, classifier):
    long_text = "\n".join(
        [
            *(generate_prose(n, 3) for n in range(3000)),
            "Released under the MIT License.",
        ]
    )
    cases = [
        (None, []),
        ("", []),
        (f"All rights reserved.\n\n{long_text}", ["MIT", "proprietary"]),
    ] * 2
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text, _ in cases])
    )
    result_df = scan_licenses(docs.withColumnRenamed("row", "licenses"), classifier)
    assert_rows_equal(result_df.select("text", "licenses"), cases)
    assert scan_licenses(docs.limit(0), classifier).isEmpty()


def test_query_detects_licenses_in_sample_corpus(spark, medium_dir):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        (
            doc_id,
            ",".join(family for family, phrase in phrases.items() if phrase in text),
        )
        for doc_id, text in collect_rows(
            run_corpus_sql(medium_dir, "SELECT doc_id, text FROM documents")
        )
    ]
    result_df = queries.document_licenses(spark, medium_dir)
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)
