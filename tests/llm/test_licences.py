import random
import re

import pytest
from pyspark.sql import functions as F

from pulsefold.llm import queries
from pulsefold.llm.licences import scan_licences
from pulsefold.llm.licences.templates import TEMPLATES, load_standard_templates
from pulsefold.operators import tuning
from tests.builders import make_df, collect_tuples, rows
from tests.llm.corpus import (
    get_executed_plan,
    generate_text,
    read_table_columns,
    texts,
    with_conflicting_columns,
)

TEMPLATE_TEXTS = dict(reversed(TEMPLATES))


def bigrams(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def build_passage_bigrams(text: str, vocabulary: set[tuple[str, str]]) -> list[set]:
    parts = [text, *text.split("\n\n"), *text.split("\n"), *text.split(". ")]
    pairs = [
        pair if pair in vocabulary else position
        for position, pair in enumerate(bigrams(text))
    ]
    mask = "".join("x" if pair in vocabulary else "-" for pair in pairs)
    spans = [
        set(pairs[slice(*match.span())]) for match in re.finditer("x(-{0,6}x)*", mask)
    ]
    return [set(bigrams(part)) for part in parts] + [
        span for span in spans if len(span) >= 20
    ]


def brute_force_matches(
    text: str, templates: list[tuple[str, str]], threshold: float
) -> list[dict]:
    """Compare every passage with every template, without any pruning."""
    best_scores = {}
    template_bigrams = [(name, set(bigrams(template))) for name, template in templates]
    for passage in build_passage_bigrams(
        text, {pair for _, pairs in template_bigrams for pair in pairs}
    ):
        neg_dice, name = min(
            (-2 * len(passage & pairs) / (len(passage) + len(pairs)), n)
            for n, pairs in template_bigrams
        )
        if -neg_dice >= threshold:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    ranked = sorted(best_scores.items(), key=lambda entry: (-entry[1], entry[0]))
    return [{"licence": name, "dice": dice} for name, dice in ranked]


@pytest.mark.parametrize(("threshold", "few_rows"), [(0.5, 10**6), (0.8, 0)])
def test_size_bound_pruning_keeps_all_matches(spark, monkeypatch, threshold, few_rows):
    monkeypatch.setattr(tuning, "_FEW_ROWS", few_rows)
    rng = random.Random(1)
    templates = [(f"L{n % 5}", generate_text(n // 2, 4 + 3 * n)) for n in range(12)]

    def make_variant() -> str:
        words = rng.choice(templates)[1].split()
        return (
            " ".join(words[: rng.randint(1, 40)])
            + " "
            + generate_text(99, rng.choice([0, 0, 2, 9]))
        )

    separators = [
        "\n",
        "\n\n",
        ". ",
        *(f" {generate_text(98, num_words)} " for num_words in (5, 6)),
    ]
    records = [
        (n, rng.choice(separators).join([make_variant(), make_variant()]))
        for n in range(400)
    ]
    templates_df = make_df(spark, "licence string, text string", templates)
    actual = dict(
        collect_tuples(scan_licences(texts(spark, records), templates_df, threshold))
    )
    assert actual == {
        n: brute_force_matches(text, templates, threshold) for n, text in records
    }
    assert sum(map(bool, actual.values())) > 50


def test_size_bound_is_inclusive(spark):
    templates = make_df(
        spark, "licence string, text string", [("two", "a b c"), ("more", "p q r s")]
    )
    records = [(1, "a b c d"), (2, "p q r"), (3, "a b c d e")]
    assert rows(
        scan_licences(texts(spark, records), templates), "doc_id", "licences.dice"
    ) == [
        (1, [0.8]),
        (2, [0.8]),
        (3, []),
    ]


def test_identifies_real_licences_regardless_of_formatting(spark):
    commented = "".join(
        f" * {line}\n" for line in TEMPLATE_TEXTS["BSD-3-Clause"].upper().splitlines()
    )
    records = [
        (1, "MIT License\n\nCopyright (c) 2031 Ada Vale\n" + TEMPLATE_TEXTS["MIT"]),
        (2, f"/*\n{commented} */\n\n{generate_text(1, 900)}"),
        (3, TEMPLATE_TEXTS["BSD-2-Clause"]),
        (
            4,
            f"{generate_text(2, 200_000)}\nreleased under the mit licence\nLicensed under CC BY-SA 4.0",
        ),
        (5, "Copyright 2031 Vale Ltd. All rights reserved."),
        (6, "We discussed whether the MIT License would suit us."),
    ]
    result = scan_licences(texts(spark, records), load_standard_templates(spark))
    assert rows(result, "doc_id", "licences.licence") == [
        (1, ["MIT"]),
        (2, ["BSD-3-Clause"]),
        (3, ["BSD-2-Clause"]),
        (4, ["CC-BY-SA-4.0", "MIT"]),
        (5, ["LicenseRef-All-Rights-Reserved"]),
        (6, []),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result)
    )


def test_detects_licence_embedded_in_other_text(spark):
    def embed_in_text(licence: str) -> str:
        return f"{generate_text(1, 900)} {licence} {generate_text(2, 900)}"

    renamed = TEMPLATE_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Vale and Sons Ltd"
    )
    records = [
        *[(1, embed_in_text(TEMPLATE_TEXTS["MIT"].replace(".\n", ".\n\n")))] * 2,
        (2, embed_in_text(renamed.replace("\n", " "))),
        (
            3,
            embed_in_text(TEMPLATE_TEXTS["ISC"])
            + embed_in_text(TEMPLATE_TEXTS["Apache-2.0"]),
        ),
        (
            4,
            "/*! Tiny v1.2 | By Ada Vale. Released under the MIT License. See the docs. */",
        ),
        (5, embed_in_text("licensed under the Apache License, Version 1.1")),
    ]
    result = scan_licences(texts(spark, records), load_standard_templates(spark))
    assert rows(result, "doc_id", F.sort_array("licences.licence")) == [
        *[(1, ["MIT"])] * 2,
        (2, ["BSD-3-Clause"]),
        (3, ["Apache-2.0", "ISC"]),
        (4, ["MIT"]),
        (5, []),
    ]


def test_each_template_matches_only_its_own_licence(spark):
    documents = texts(spark, enumerate(text for _, text in TEMPLATES))
    result = scan_licences(documents, load_standard_templates(spark))
    expected = [(n, [licence]) for n, (licence, _) in enumerate(TEMPLATES)]
    assert rows(result, "doc_id", "licences.licence") == expected


def test_handles_versions_qualifiers_copyright_holders_and_spdx_expressions(spark):
    cc_notice = (
        "This work is licensed under a Creative Commons {} International License."
    )
    expected = {
        cc_notice.format("Attribution-NoDerivatives 4.0"): ["CC-BY-ND-4.0"],
        cc_notice.format("Attribution-NonCommercial-NoDerivatives 4.0"): [
            "CC-BY-NC-ND-4.0"
        ],
        cc_notice.format("Attribution-NoDerivs 4.0"): [],
        cc_notice.format("Attribution 3.0"): [],
        "Licensed under the GNU General Public License, version 1.": ["GPL-1.0"],
        "Licensed under the GNU General Public License v3.0": ["GPL-3.0"],
        "This work is licensed under the GNU General Public License, version 4.": [],
        "This work is licensed under the GNU Lesser General Public License, version 2.": [],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache-2.0", "MIT"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "Copyright 2020 Ada Vale. Released under the MIT License.": ["MIT"],
        "Copyright (c) 2020 A. B. Vale, released under the MIT License": ["MIT"],
        f"Copyright 2020 {'Ada Vale and ' * 50}others. Released under the ISC License.": [
            "ISC"
        ],
    }
    result = scan_licences(
        texts(spark, enumerate(expected)), load_standard_templates(spark)
    )
    licences_by_doc = dict(rows(result, "doc_id", F.sort_array("licences.licence")))
    assert dict(zip(expected, licences_by_doc.values())) == expected

    inline_notice = texts(
        spark, [(1, "The parser, released under the MIT License, is small and fast.")]
    )
    relaxed_result = scan_licences(
        inline_notice, load_standard_templates(spark), min_stretch=4
    )
    assert rows(relaxed_result, "licences.licence") == [(["MIT"],)]


def test_handles_edge_case_rows(spark):
    templates = [
        ("b", "x y z"),
        ("a", "x y z"),
        ("a", "X, y z"),
        (None, "p q"),
        ("c", None),
    ]
    templates_df = with_conflicting_columns(
        make_df(spark, "licence string, text string", templates)
    )
    records = [
        (1, None),
        (2, ""),
        (3, "x y z"),
        (3, "x y z"),
        (3, "p q"),
        (None, "x y z"),
    ]
    documents = with_conflicting_columns(texts(spark, records))
    columns = F.col("licences.licence"), F.col("licences.dice")
    assert rows(scan_licences(documents, templates_df), "doc_id", *columns) == [
        (None, ["a"], [1]),
        (1, [], []),
        (2, [], []),
        (3, [], []),
        (3, ["a"], [1]),
        (3, ["a"], [1]),
    ]
    assert (
        rows(scan_licences(documents, templates_df.limit(0)), *columns)
        == [([], [])] * 6
    )
    assert rows(scan_licences(documents.limit(0), templates_df)) == []


def test_detects_all_licence_notices_in_documents_table(spark, data_dir):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    actual = dict(
        rows(queries.document_licences(spark, data_dir), "doc_id", "licences.licence")
    )
    for doc_id, text in read_table_columns(data_dir, "documents", "doc_id", "text"):
        assert {notices[line] for line in text.split("\n") if line in notices} <= set(
            actual[doc_id]
        )
        assert re.search("(?i)licen[cs]e|rights", text) or not actual[doc_id]
