"""Licence detection by hashing canonicalized text.

Canonicalization follows the SPDX matching guidelines and ignores case, whitespace, punctuation, comment markers,
list numbers, copyright lines and equivalent spellings. Document digests are joined to the digests of known texts,
so a match requires the complete licence or notice with no word changed. A match can span the whole document or any
contiguous range of its lines.
"""

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from importlib.resources import files
from itertools import accumulate, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    inline_outer,
    sort_array,
    struct,
)

from vitrine.llm.corpus import map_text_bytes
from vitrine.operators.joins import broadcast_if_small, lookup_join

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps spelling variants that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "unlicence": "unlicense",
    "v": "version",
    "whilst": "while",
    "wilful": "willful",
}

# A one-line notice is one of these prefixes followed by a licence's SPDX identifier or one of its names.
NOTICE_PREFIXES = (
    "SPDX-License-Identifier:",
    "License:",
    *(
        f"{subject} {verb} under"
        for subject in (
            "",
            "This work is",
            "This file is",
            "This project is",
            "This software is",
        )
        for verb in ("licensed", "released", "distributed", "available")
    ),
)
LICENCE_NAMES = {
    "0BSD": ("Zero-Clause BSD",),
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "GNU AGPLv3",
        "AGPLv3",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPLv2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPLv3", "GPLv3"),
    "GPL-3.0-or-later": ("GNU General Public License, version 3 or later",),
    "ISC": (),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": (),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
    "Zlib": (),
}

_WORD = re.compile(r"[^\W_]+|&")
_COPYRIGHT_LINE = re.compile(
    r"[^\w©(]*+(?:copyright[\s:]*+(?:\(c\)|©|\d{4}|[\[<])|©|\(c\)\s*+\d{4})"
)
_LIST_NUMBER = re.compile(r"\W*+(?:\d{1,2}|[a-h])[.)](?=\s+\w)")
_PASSAGES_SCHEMA = (
    "array<struct<digest: string, start: long, end: long, is_whole_text: boolean>>"
)


class LicenceText(NamedTuple):
    """A full licence text or notice, with the licence's SPDX identifier."""

    licence: str
    text: str


class _Line(NamedTuple):
    canonical: str
    start: int
    end: int


def load_standard_texts() -> list[LicenceText]:
    """Return the full texts and file headers in ``licence_texts``, plus common one-line notices.

    Files are named by SPDX identifier. Additional files for the same licence add an underscore and a suffix.
    """
    known_texts = [
        LicenceText(
            path.name.removesuffix(".txt").partition("_")[0],
            path.read_text(encoding="utf-8"),
        )
        for path in (files(__package__) / "licence_texts").iterdir()
    ]
    for licence, names in LICENCE_NAMES.items():
        articles = ("", "the", "a") if licence.startswith("CC") else ("", "the")
        variants = product(
            NOTICE_PREFIXES, articles, (licence, *names), ("", "License")
        )
        known_texts += [LicenceText(licence, " ".join(parts)) for parts in variants]
    return [*known_texts, LicenceText(RIGHTS_RESERVED, "All rights reserved.")]


def canonicalize_text(text: str) -> str:
    """Normalize text to the letters and digits used for licence matching."""
    return "".join(line.canonical for line in _iter_canonical_lines(text))


def find_licences(
    docs: DataFrame, known_texts: Sequence[LicenceText] | None = None
) -> DataFrame:
    """Return one row per occurrence of any of the ``known_texts``, which default to ``load_standard_texts()``.

    The columns are ``doc_id``, ``licence``, the SHA-256 ``digest``, ``start`` and ``end`` in code points (end
    exclusive) and ``is_whole_text``. Null and empty texts have no matches, and duplicate rows are each reported.
    Other columns are ignored, and empty input returns no rows. Texts are hashed during the scan and never shuffled.

    A sample notice embedded in a full licence text, as in the GPL's appendix, is not reported separately.
    """
    known_texts = load_standard_texts() if known_texts is None else known_texts
    canonical_texts = {
        (canonicalize_text(text), licence) for licence, text in known_texts
    }
    multiline_digests = {
        _sha256_hex(canonicalize_text(text)) for _, text in known_texts if "\n" in text
    }
    lookup_rows = sorted(
        (_sha256_hex(text), licence) for text, licence in canonical_texts if text
    )
    licence_lookup = docs.sparkSession.createDataFrame(
        lookup_rows, "digest string, licence string"
    )

    prefix_length = min((len(text) for text, _ in canonical_texts if text), default=1)
    lengths_by_prefix = defaultdict(set)
    for text, _ in canonical_texts:
        lengths_by_prefix[text[:prefix_length]].add(len(text))
    passages = map_text_bytes(
        partial(
            _hash_candidate_passages,
            prefix_length,
            dict(lengths_by_prefix),
            multiline_digests,
        ),
        _PASSAGES_SCHEMA,
    )
    digests = docs.select("doc_id", passages.alias("passages")).select(
        "doc_id", inline_outer("passages")
    )
    matches = digests.join(broadcast_if_small(licence_lookup), "digest")
    return matches.select(
        "doc_id", "licence", "digest", "start", "end", "is_whole_text"
    )


def licence_report(
    docs: DataFrame, known_texts: Sequence[LicenceText] | None = None
) -> DataFrame:
    """Return ``doc_id``, the sorted distinct ``licences`` and the ``matches`` from ``find_licences`` for each row.

    Both arrays are empty if nothing matches. Rows with the same id, including null, get the same combined results.
    """
    match = struct("start", "end", "licence", "is_whole_text")
    matches_by_id = (
        find_licences(docs, known_texts)
        .groupBy("doc_id")
        .agg(sort_array(collect_set(match)).alias("matches"))
    )
    matches = coalesce("matches", array())
    return lookup_join(
        docs.select("doc_id"), matches_by_id, ["doc_id"], match_nulls=True
    ).select(
        "doc_id",
        sort_array(array_distinct(matches["licence"])).alias("licences"),
        matches.alias("matches"),
    )


def _iter_canonical_lines(text: str) -> Iterator[_Line]:
    """Yield the lines that are non-empty after normalization, with their offsets in the original text."""
    start = 0
    for line in text.splitlines(keepends=True):
        if canonical := _normalize_line(line):
            yield _Line(canonical, start, start + len(line.rstrip()))
        start += len(line)


def _normalize_line(line: str) -> str:
    line = unicodedata.normalize("NFKC", line).casefold()
    if _COPYRIGHT_LINE.match(line):
        return ""
    list_marker = _LIST_NUMBER.match(line)
    words = _WORD.findall(line, list_marker.end() if list_marker else 0)
    return "".join(map(EQUIVALENT_SPELLINGS.get, words, words))


def _sha256_hex(canonical: str) -> str:
    return hashlib.sha256(canonical.encode()).hexdigest()


def _hash_candidate_passages(
    opening: int, lengths: Mapping[str, set[int]], enclosing: set[str], raw: bytes
) -> list[tuple[str, int, int, bool]]:
    """Hash each range of lines whose length and ``opening``-character prefix match those of a known text.

    Ranges nested inside a passage whose digest is in ``enclosing`` are skipped.
    """
    lines = list(_iter_canonical_lines(raw.decode(errors="replace")))
    canonical_text = "".join(line.canonical for line in lines)
    offsets = [0, *accumulate(len(line.canonical) for line in lines)]
    passages, enclosing_end = [], 0
    for start_line, start_offset in enumerate(offsets[:-1]):
        candidate_lengths = lengths.get(
            canonical_text[start_offset : start_offset + opening]
        )
        if not candidate_lengths:
            continue
        for end_line in reversed(
            range(
                start_line + 1,
                bisect_right(offsets, start_offset + max(candidate_lengths)),
            )
        ):
            if (
                end_line > enclosing_end
                and offsets[end_line] - start_offset in candidate_lengths
            ):
                passage = canonical_text[start_offset : offsets[end_line]]
                digest = _sha256_hex(passage)
                passages.append(
                    (
                        digest,
                        lines[start_line].start,
                        lines[end_line - 1].end,
                        passage == canonical_text,
                    )
                )
                if digest in enclosing:
                    enclosing_end = end_line
    return passages
