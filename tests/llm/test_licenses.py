import random
import textwrap

import pytest

from tests.llm.corpus import make_documents_df, prose, run_sql
from tests.results import assert_same_rows, collect_unordered
from vacancylake.llm import queries, queries_sql
from vacancylake.llm.license_notices import TEMPLATES
from vacancylake.llm.licenses import LicenseScan


def test_quoted_phrases_match_sql_and_similarity_join_adds_labels(spark, sample_dir):
    actual = queries.license_labels(spark, sample_dir).toArrow()
    assert_same_rows(
        actual.drop_columns(["labels", "score"]),
        run_sql(sample_dir, queries_sql.QUOTED_LICENSES),
    )
    rows = actual.to_pylist()
    assert all(
        {*row["base_labels"].split(",")} - {""} <= {*row["labels"].split(",")}
        for row in rows
    )
    assert all(
        0.85 <= row["score"] <= 1 if row["labels"] else row["score"] == 0
        for row in rows
    )
    assert any(row["labels"] != row["base_labels"] for row in rows)


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_similarity_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{index}" for index in range(25)]

    def sample_words(max_words):
        return rng.choices(vocabulary, range(25, 0, -1), k=rng.randint(1, max_words))

    templates = [sample_words(14) for _ in range(15)]
    blocks = {
        doc_id: [sample_words(30) + ["filler"] for _ in range(4)]
        for doc_id in range(60)
    }
    docs = make_documents_df(
        spark,
        {doc_id: "\n".join(map(" ".join, lines)) for doc_id, lines in blocks.items()},
    )
    scan = LicenseScan(
        docs, [("label", " ".join(words)) for words in templates], percent=percent
    )
    expected = {
        (doc_id, block_id, template_id, len({*line} & {*words}) / len({*words})): 1
        for doc_id, lines in blocks.items()
        for block_id, line in enumerate(lines)
        for template_id, words in enumerate(templates)
        if 100 * len({*line} & {*words}) >= percent * len({*words})
    }
    assert (
        expected
        and collect_unordered(
            scan.matches(), "doc_id", "block", "template", "containment"
        )
        == expected
    )


def test_labels_similar_notices_and_edge_case_rows(spark_without_broadcasts):
    rows = [
        (1, "Licensed under CC BY-NC 4.0."),
        (
            2,
            "Version 3 of the GNU Lesser General Public License applies. ALL RIGHTS RESERVED",
        ),
        (3, "under the\nMIT license, under the MIT license"),
        (4, [*prose(1, 100_000), "all", "rights", "reserved"]),
        (5, "all\nrights\nreserved"),
        (6, None),
        (7, ""),
        (None, "All rights reserved"),
        (None, "All rights reserved"),
        (None, "Nothing here"),
    ]
    licenses_df = LicenseScan(
        make_documents_df(spark_without_broadcasts, rows)
    ).by_document()
    assert collect_unordered(
        licenses_df, "doc_id", "n_words", "quotes.word", "labels"
    ) == {
        (1, 7, (2,), ("cc-by-nc",)): 1,
        (2, 13, (), ("all-rights-reserved", "lgpl-3")): 1,
        (3, 8, (0, 4), ("mit",)): 1,
        (4, 100_003, (), ("all-rights-reserved",)): 1,
        (5, 3, (), ()): 1,
        (6, 0, (), ()): 1,
        (7, 0, (), ()): 1,
        (None, 3, (), ("all-rights-reserved",)): 2,
        (None, 2, (), ()): 1,
    }


def test_hard_wrapped_notices_match_only_their_own_license(spark):
    cases = [
        (
            textwrap.fill(
                " ".join([*prose(1, prefix_length), text, *prose(2, 9)]),
                width,
                subsequent_indent=indent,
            ),
            (label,),
        )
        for label, text in TEMPLATES
        for width, indent in [(40, ""), (72, " * "), (80, "")]
        for prefix_length in (0, 5, 10)
    ]
    mit_words = TEMPLATES[1][1].split()
    cases += [
        (
            textwrap.fill(" ".join([*mit_words[:10], *prose(3, 60), *mit_words[10:]])),
            (),
        ),
        (
            "Licensed under the Apache License, Version 2.0\nGNU General Public License version 3",
            ("apache-2", "gpl-3"),
        ),
    ]
    licenses_df = LicenseScan(
        make_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    ).by_document()
    assert collect_unordered(licenses_df, "doc_id", "labels") == {
        (doc_id, labels): 1 for doc_id, (_, labels) in enumerate(cases)
    }


def test_empty_input_or_template_list_produces_no_labels(spark):
    assert LicenseScan(make_documents_df(spark, [])).by_document().count() == 0
    assert collect_unordered(
        LicenseScan(make_documents_df(spark, {1: "a"}), [], []).by_document(),
        "labels",
        "score",
    ) == {((), 0): 1}
