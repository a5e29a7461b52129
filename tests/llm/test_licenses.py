"""Tests for license detection on wordings the model was not trained on. The notices are synthetic."""

from collections import Counter

from airtally.llm.licenses import license_scan, scan_licenses
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    make_edge_case_corpus,
    generate_text,
    with_clashing_columns,
)

EXPECTED_LICENSES = {
    "Our code is offered under the MIT licence.": ("mit",),
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and\n"
    "# associated documentation files (the Software)": ("mit",),
    "See the Apache License 2.0 for details.": ("apache",),
    "You may share it under the GNU Lesser General Public License v2.1.": ("lgpl",),
    "COVERED BY THE GNU GENERAL PUBLIC LICENSE.": ("gpl",),
    "Photo: someone, CC BY-SA 3.0.": ("cc-by-sa",),
    "Shared under Creative Commons Attribution-NonCommercial 4.0.": ("cc-by-nc",),
    "Figures are licensed CC BY 4.0.": ("cc-by",),
    "© 2020 Beispiel GmbH. Alle Rechte vorbehalten.": ("proprietary",),
    "Parts are under the Mozilla Public License.\n\nThe rest is under a BSD 3-Clause license.": (
        "bsd",
        "mpl",
    ),
    "Licensed under the Frobnitz Community License.": (),
    "He lost his driving license on the way to MIT.": (),
    "We reserved a table, and all was right.": (),
}


def test_detects_unseen_wordings_among_edge_cases(spark):
    families_by_text = {
        f"{generate_text(n, 40)}.\n{notice}\n\n{generate_text(-n, 40)}": EXPECTED_LICENSES[
            notice
        ]
        for n, notice in enumerate(EXPECTED_LICENSES)
    }
    families_by_text[f"{generate_text(1, 90_000)} Released under the ISC License"] = (
        "isc",
    )
    rows = [
        *make_edge_case_corpus(),
        *enumerate(families_by_text, 5000),
        *((None, text) for text in families_by_text),
        *enumerate(families_by_text, 5000),
    ]
    scanned_df = scan_licenses(with_clashing_columns(make_documents_df(spark, rows)))
    assert collect_multiset(scanned_df, "doc_id", "families") == Counter(
        (doc_id, families_by_text.get(text, ())) for doc_id, text in rows
    )
    for row in scanned_df.collect():
        assert row.license in (row.families or ["unknown"]) and row.n_notices == len(
            row.families
        )
        assert (
            0 < row.probability <= 1 and row.template_match >= 0.8
            if row.families
            else row.probability is None
        )


def test_selects_primary_license_among_multiple_notices(spark):
    license_by_text = {
        "GNU GENERAL PUBLIC LICENSE\nVersion 3\n\nA library may be put under the terms of the GNU Lesser General "
        "Public License instead.": "gpl",
        "GNU LESSER GENERAL PUBLIC LICENSE\n\nThis adds to the terms of the GNU General Public License.": "lgpl",
        "Copyright someone.\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or "
        "without modification, are permitted provided that the following conditions are met.\n\n"
        "A bundled tool is licensed under the GNU General Public License.": "bsd",
        "Copyright someone.\nAll rights reserved.": "proprietary",
        "Legal Code\n\nCC0 1.0 Universal": "public-domain",
    }
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(license_by_text)))
    assert collect_multiset(scanned_df, "doc_id", "license") == Counter(
        enumerate(license_by_text.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_license_scan_matches_keyword_search_on_sample_data(spark, data_root):
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU",
        "mit": "MIT License",
        "proprietary": "rights",
    }
    data_dir = data_root / "sf0.01"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    expected = {
        (
            row.doc_id,
            ",".join(
                family for family, keyword in keywords.items() if keyword in row.text
            ),
        )
        for row in documents
    }
    assert (
        set(collect_multiset(license_scan(spark, str(data_dir)), "doc_id", "families"))
        == expected
    )
