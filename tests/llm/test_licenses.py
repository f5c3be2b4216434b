"""Tests for TF-IDF license detection and directory inheritance. Sample files and copyright holders are fictional."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from spendloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, TEXT
from spendloom.llm.licenses import scan_licenses
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_and_check_collisions,
    generate_text,
    with_colliding_columns,
)

FILE_SCHEMA = "path string, text string"
MIT = "Released under the MIT License."
GPL = "This work is licensed under the GNU General Public License, version 3."


def unmarked(template: str) -> str:
    return re.sub(r"[][]", "", template)


def collect_declared_licenses(spark, texts, path: str = "file", **options) -> dict:
    result = scan_licenses(
        make_df(spark, [(path, text) for text in texts], FILE_SCHEMA), **options
    )
    return {row.text: row.declared_license for row in result.collect()}


def test_detects_all_templates_in_comments_and_notices_at_any_position(spark):
    def format_header_comment(text: str) -> str:
        lines = [
            "Copyright 2024 Acme Ltd. All rights reserved.",
            "",
            *unmarked(text).splitlines(),
        ]
        return "".join(f"# {line}\n" for line in lines)

    expected = {
        format_header_comment(text) + generate_text(1, 100): name
        for name, text, _ in TEMPLATES
    }
    expected |= {
        f"{generate_text(2, 30_000)}\n{GPL}": "GPL-3.0",
        f"{generate_text(3, 11)}. {MIT} {generate_text(4, 11)}": "MIT",
        "junk | junk |\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "LICENCED UNDER THE APACHE LICENCE, VERSION 2.0": "Apache-2.0",
        "The pilot lost her license after the inquiry.": None,
        "You need permission to fish under the bridge.": None,
    }
    expected |= dict.fromkeys(EDGE_CASE_TEXTS)
    assert collect_declared_licenses(spark, expected) == expected


def test_detects_notices_with_name_or_version_on_separate_line(spark):
    expected = {
        "# This work is licensed under the GNU General Public License,\n# version 2.": "GPL-2.0",
        "# This work is licensed under the GNU Lesser General Public License,\n# version 2.1.": "LGPL-2.1",
        "This work is licensed under\nCC BY-NC 4.0.": "CC-BY-NC-4.0",
        "## License\n\nMIT": "MIT",
    }
    expected |= {
        f"{generate_text(1, 40)}\n{text}\n{generate_text(2, 40)}": name
        for text, name in expected.items()
    }
    assert collect_declared_licenses(spark, expected) == expected


def test_headers_and_license_files_are_matched_in_full(spark):
    words = "license to do as you see fit at no fee".split()
    files = [
        ("LICENSE", ("\n" * 6).join(words)),
        ("main.py", "# " + ("\n# " * 6).join(words) + "\nimport os"),
    ]
    result = scan_licenses(
        make_df(spark, files, FILE_SCHEMA), templates=[("own", " ".join(words))]
    )
    assert [(row.declared_license, row.similarity) for row in result.collect()] == [
        ("own", 1.0)
    ] * 2


def test_detects_notices_without_license_keywords_and_ignores_false_name_matches(spark):
    expected = {
        "Available under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "cc by-nc": "CC-BY-NC-4.0",
        "\u00a9 Acme CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "gpl-\n2.0": "GPL-2.0",
        "License: MIT": "MIT",
        "The MIT License (MIT)": "MIT",
        "Komm mit.": None,
        "2.1": None,
    }
    expected |= {
        f"{generate_text(1, 40)}\n{text}\n{generate_text(2, 40)}": name
        for text, name in expected.items()
    }
    expected["KOMM!! MIT!! UNS!!"] = None
    assert collect_declared_licenses(spark, expected) == expected


def test_custom_templates_match_their_own_text(spark):
    templates = [
        ("short", "Do as you like"),
        ("long", "Internal readers only"),
        ("name", "XYZ"),
    ]
    files = [
        (name, f"{generate_text(1, 40)}\n{template.lower()}\n{generate_text(2, 40)}")
        for name, template in templates
    ]
    rows = scan_licenses(
        make_df(spark, files, FILE_SCHEMA), templates=templates
    ).collect()
    assert {row.path: (row.declared_license, row.similarity) for row in rows} == {
        n: (n, 1.0) for n, _ in templates
    }


def test_inherits_from_nearest_license_file(spark, any_size):
    files = [
        ("LICENSE", MIT, "MIT", "LICENSE"),
        ("readme", None, "MIT", "LICENSE"),
        ("lib/COPYING.txt", GPL, "GPL-3.0", "lib/COPYING.txt"),
        ("lib/LICENSE", "", "NOASSERTION", "lib/LICENSE"),
        *[("lib/a/b/deep.c", "code", "GPL-3.0", "lib/COPYING.txt")] * 2,
        ("lib/a/own.c", MIT, "MIT", "lib/a/own.c"),
        ("lib/a/license.py", "code", "GPL-3.0", "lib/COPYING.txt"),
        ("library/other.c", "", "MIT", "LICENSE"),
        ("vendor/LICENSE.md", "Ask us first.", "NOASSERTION", "vendor/LICENSE.md"),
        ("vendor/x/y.c", "code", "NOASSERTION", "vendor/LICENSE.md"),
        (None, "code", None, None),
        (None, GPL, "GPL-3.0", None),
    ]
    rows = collect_and_check_collisions(
        scan_licenses(
            with_colliding_columns(
                make_df(spark, files, FILE_SCHEMA), "license", "similarity"
            )
        )
    )
    assert Counter(
        (row.path, row.text, row.license, row.license_path) for row in rows
    ) == Counter(files)


def test_ignores_non_declarations_and_reports_unknown_licenses_as_noassertion(spark):
    non_declarations = [
        "Changelog\nVersion 3\nFaster.",
        "Release notes\nVersion 2.0\nWe fixed bugs.",
        "Kim Doe\nMIT\n77 Example Avenue",
        "This code is not released under the MIT License.",
        "It is no longer available under\nthe MIT License.",
        "The GNU General Public License, version 3 is popular.",
        "We compared others with the MIT License.",
        "The film was released under pressure.",
        "She lost her\nlicense.\nThen she left.",
    ]
    unknown_notices = [
        "Licensed under the Business Source License 1.1. All rights reserved.",
        "Licensed under the Apache License, Version 1.1.",
        "Available under CC BY-NC 3.0.",
        "License: Acme Evaluation",
        f"{MIT} {GPL}",
    ]
    expected = dict.fromkeys(non_declarations) | dict.fromkeys(
        unknown_notices, "NOASSERTION"
    )
    expected |= {
        f"Do not edit\n{MIT}": "MIT",
        f"It isn't licensed under GPLv3. {MIT}": "MIT",
    }
    expected |= {
        "Distributed under the terms of the GNU GPLv2.": "GPL-2.0",
        "(c) Acme. All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    assert collect_declared_licenses(spark, expected) == expected


def test_spdx_tags_are_parsed_as_expressions_and_block_inheritance(spark):
    tags = {
        "// {}: BUSL-1.1": "BUSL-1.1",
        "/* {}: ( mit  or Apache-2.0 ) and ISC */": "(MIT OR Apache-2.0) AND ISC",
        "<!-- {}: GPL-2.0+ WITH Classpath-exception-2.0 -->": "GPL-2.0+ WITH Classpath-exception-2.0",
        "# {0}: MIT OR ISC\n# {0}: CC0-1.0\n# {0}: CC0-1.0": "CC0-1.0 AND (MIT OR ISC)",
        "# {}: LicenseRef-Acme\n" + GPL: "LicenseRef-Acme",
        **dict.fromkeys(
            ["{}:", "{}: MIT OR", "{}: (MIT", "{}: MIT) OR (ISC", "{}: see the readme"],
            "NOASSERTION",
        ),
        'print("{}: ISC")': "MIT",
    }
    expected = {
        text.format("SPDX-License-Identifier"): name for text, name in tags.items()
    }
    result = scan_licenses(
        make_df(
            spark,
            [("LICENSE", "MIT"), *(("file", text) for text in expected)],
            FILE_SCHEMA,
        )
    )
    assert {
        row.text: row.license for row in result.filter("path = 'file'").collect()
    } == expected


def test_license_file_that_cites_or_extends_a_known_license_is_noassertion(spark):
    mit_text = max(
        (unmarked(template) for name, template, _ in TEMPLATES if name == "MIT"),
        key=len,
    )
    expected = {
        f"MIT License\n\nCopyright (c) 2024 Acme Ltd and its contributors\n\n{mit_text}": "MIT",
        f"{mit_text}\n\nFurther conditions: {generate_text(1, 150)}": "NOASSERTION",
        f"Acme Community Terms\n{generate_text(2, 200)}\n{GPL}\n{generate_text(3, 200)}": "NOASSERTION",
    }
    assert collect_declared_licenses(spark, expected, "LICENSE") == expected


def test_classifies_system_license_files(spark):
    expected = {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
    }
    expected |= {
        name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")
    }
    expected |= dict.fromkeys(
        ["Artistic", "GFDL-1.2", "GFDL-1.3", "GPL-1", "LGPL-2", "MPL-1.1"],
        "NOASSERTION",
    )
    files = [
        file
        for file in Path("/usr/share/common-licenses").glob("*")
        if file.name in expected
    ]
    if not files:
        pytest.skip("This system keeps no licence texts there.")
    detected = collect_declared_licenses(
        spark, [file.read_text() for file in files], "COPYING"
    )
    assert {file.name: detected[file.read_text()] for file in files} == {
        file.name: expected[file.name] for file in files
    }


def test_exhaustive_scan_matches_sliding_window_reference(spark):
    templates = {
        "first": "do re [mi fa] so so la",
        "twin": "do re [mi fa] so so la",
        "other": "ti do [la] re re ti ut",
    }
    rng = random.Random(1)
    template_words = {
        name: unmarked(template).split() for name, template in templates.items()
    }

    def count_terms(words: list[str]) -> Counter:
        return Counter([*words, *pairwise(words)])

    def compute_tfidf(words: list[str]) -> dict:
        doc_freqs = Counter(
            term
            for template in template_words.values()
            for term in count_terms(template)
        )
        idf = {
            term: 1 + math.log(len(templates) / count)
            for term, count in doc_freqs.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(words).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def compute_similarity(name: str, passage: list[str]) -> float:
        passage_vector = compute_tfidf(passage)
        template_vector = compute_tfidf(template_words[name])
        cosine = sum(
            weight * template_vector.get(term, 0)
            for term, weight in passage_vector.items()
        )
        coverage = sum(template_vector.get(term, 0) ** 2 for term in passage_vector)
        required_terms = count_terms(re.search(r"\[(.*)]", templates[name])[1].split())
        return (
            cosine
            if cosine >= 0.7
            and coverage >= 0.6
            and required_terms.keys() <= passage_vector.keys()
            else 0
        )

    def find_best_match(words: list[str]) -> tuple:
        passages = [words[start : start + 7] for start in range(len(words) - 6)]
        *_, (second_best, _), (best, name) = sorted(
            (max(compute_similarity(n, passage) for passage in passages), n)
            for n in templates
        )
        return (
            (name, best)
            if best - second_best > 0.01
            else ("NOASSERTION" if best else None, None)
        )

    vocabulary = "do re mi fa so la ti ut sol".split()
    noisy_templates = (
        [word if rng.random() < 0.8 else rng.choice(vocabulary) for word in template]
        for template in rng.choices(list(template_words.values()), k=150)
    )
    texts = [
        rng.choices(vocabulary, k=rng.randrange(30))
        + words
        + rng.choices(vocabulary, k=3)
        for words in noisy_templates
    ]
    expected = [(" ".join(words), *find_best_match(words)) for words in texts]
    files = make_df(spark, [("file", text) for text, *_ in expected], FILE_SCHEMA)
    result = scan_licenses(files, templates=templates.items(), exhaustive=True)
    assert_rows(result.select("text", "declared_license", "similarity"), expected)
    assert {name for _, name, _ in expected} == {"other", "NOASSERTION", None}


def test_cue_aligned_scan_reaches_90_percent_recall_against_exhaustive_scan(spark):
    rng, texts = random.Random(2), []
    for i, (_, template, kind) in enumerate(TEMPLATES):
        # Deliberately corrupt the notices: about 10% of words are dropped or followed by an inserted word.
        words = (
            rng.choices([word, "", f"{word} acme"], (18, 1, 1))[0]
            for word in unmarked(template).split()
        )
        texts += [
            f"{generate_text(i, 80)} {' '.join(words)} {generate_text(-i, 80)}"
        ] * (kind == TEXT)
    aligned, exhaustive = (
        collect_declared_licenses(spark, texts, exhaustive=flag)
        for flag in (False, True)
    )
    positives = [
        text for text, name in exhaustive.items() if name not in (None, "NOASSERTION")
    ]
    recall = sum(aligned[text] == exhaustive[text] for text in positives) / len(
        positives
    )
    print(f"recall {recall:.3f} of {len(positives)}")
    assert len(positives) > len(texts) / 2 and recall >= 0.9


def test_empty_input_returns_no_rows(spark):
    assert_rows(scan_licenses(make_df(spark, [], FILE_SCHEMA)), [])
