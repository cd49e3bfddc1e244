import textwrap
from collections import defaultdict
from importlib.resources import files

from pyspark.sql.functions import col

from tests.llm.corpora import make_documents_df, edge_case_rows, random_text
from tests.support import collect_sorted_rows
from vitrine.llm import queries
from vitrine.llm.corpus import read_corpus_table
from vitrine.llm.licences import (
    LicenceText,
    canonicalize_text,
    find_licences,
    licence_report,
    load_standard_texts,
)


def get_licence_text(licence: str) -> str:
    return max(
        (entry.text for entry in load_standard_texts() if entry.licence == licence),
        key=len,
    )


def test_each_canonical_text_maps_to_one_licence():
    licences_by_text = defaultdict(set)
    for licence, text in load_standard_texts():
        licences_by_text[canonicalize_text(text)].add(licence)
    assert "" not in licences_by_text and all(
        len(licence_ids) == 1 for licence_ids in licences_by_text.values()
    )


def test_matching_ignores_layout_case_spelling_and_copyright_lines(spark):
    mit = get_licence_text("MIT")
    bsd = get_licence_text("BSD-3-Clause")
    # The copyright holders are fictional.
    variants = [
        mit.upper(),
        "Copyright (c) 2021 Ada Example\n© Example Ltd\n\n" + textwrap.fill(mit, 31),
        textwrap.indent(
            mit.replace('"', "“").replace("sublicense", "sub-licence"), " * "
        ).replace("\n", "\r\n"),
        bsd.replace("HOLDER OR", "OWNER OR")
        .replace(" and ", " & ")
        .replace("1.", "*")
        .replace("2.", "(b)"),
    ]
    matches_df = find_licences(make_documents_df(spark, enumerate(variants)))
    expected = [
        (0, "MIT", True),
        (1, "MIT", True),
        (2, "MIT", True),
        (3, "BSD-3-Clause", True),
    ]
    assert (
        collect_sorted_rows(matches_df, "doc_id", "licence", "is_whole_text")
        == expected
    )


def test_modified_partial_and_negated_texts_do_not_match(spark):
    mit = get_licence_text("MIT")
    texts = [
        mit.replace("sell", "lend"),
        mit[: len(mit) // 2],
        "This is not released under the MIT License.",
    ]
    assert find_licences(make_documents_df(spark, enumerate(texts))).count() == 0


def test_match_offsets_locate_licences_in_long_document(spark):
    notice = "// Released under the MIT licence!"
    header = (
        (files("vitrine.llm") / "licence_texts" / "Apache-2.0.txt")
        .read_text(encoding="utf-8")
        .strip()
    )
    text = f"🙂 é\n{notice}\n{random_text(1, 80_000)}\n{header}\nint main() {{}}"
    matches = collect_sorted_rows(
        find_licences(make_documents_df(spark, [(1, text)])),
        "start",
        "end",
        "licence",
        "is_whole_text",
    )
    assert [(text[start:end], *rest) for start, end, *rest in matches] == [
        (notice, "MIT", False),
        (header, "Apache-2.0", False),
    ]


def test_detects_full_licence_files(spark):
    clauses = {
        "Apache-2.0": "Grant of Patent License",
        "CC-BY-SA-4.0": "Sui Generis Database Rights",
        "CC0-1.0": "Public License Fallback",
        "GPL-2.0": "How to Apply These Terms to Your New Programs",
        "GPL-3.0": "Conveying Non-Source Forms",
        "LGPL-2.1": "How to Apply These Terms to Your New Libraries",
        "LGPL-3.0": "Combined Libraries",
        "MPL-2.0": "Inability to Comply Due to Statute or Regulation",
        "Unlicense": "free and unencumbered software",
    }
    assert [
        licence
        for licence, clause in clauses.items()
        if clause not in get_licence_text(licence)
    ] == []
    docs = make_documents_df(
        spark,
        enumerate(
            textwrap.indent(get_licence_text(licence), "# ") for licence in clauses
        ),
    )
    matches_df = find_licences(docs)
    assert collect_sorted_rows(
        matches_df.filter("is_whole_text"), "doc_id", "licence"
    ) == list(enumerate(clauses))
    assert collect_sorted_rows(
        matches_df.select("doc_id", "licence").distinct()
    ) == list(enumerate(clauses))


def test_supports_custom_licence_catalogue(spark):
    docs = make_documents_df(
        spark, [(1, "For internal\nuse ONLY"), (2, "License: MIT")]
    )
    catalogue = [
        LicenceText("LicenseRef-Internal", "For internal use only."),
        LicenceText("Nothing", "..."),
    ]
    assert collect_sorted_rows(find_licences(docs, catalogue), "doc_id", "licence") == [
        (1, "LicenseRef-Internal")
    ]
    assert find_licences(docs, []).count() == 0


def test_report_includes_every_edge_case_row(spark):
    duplicate_row = (1, "SPDX-License-Identifier: GPL-2.0\nLicense: ISC\nLicense: ISC")
    report = licence_report(
        make_documents_df(spark, [*edge_case_rows(), duplicate_row, duplicate_row])
    ).collect()
    assert len(report) == len(edge_case_rows()) + 2
    assert [(row.licences, len(row.matches)) for row in report if row.licences] == [
        (["GPL-2.0", "ISC"], 3)
    ] * 2
    assert licence_report(make_documents_df(spark, [])).count() == 0


def test_scan_finds_documents_with_licence_keywords(spark, regular_dir):
    docs = read_corpus_table(spark, regular_dir, "documents")
    expected_ids = collect_sorted_rows(
        docs.filter(col("text").rlike("(?i)licen[cs]e|rights reserved")), "doc_id"
    )
    matched_df = queries.licence_scan(spark, regular_dir).filter("size(licences) > 0")
    assert expected_ids and collect_sorted_rows(matched_df, "doc_id") == expected_ids
