import pytest

from meterworks.llm.license_templates import NOTICES, Template
from meterworks.llm.licenses import (
    BASE_PHRASES_SQL,
    label_document_licenses,
    scan_licenses,
)
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql, run_sql_on
from tests.llm.corpora import (
    documents,
    replace_words,
    edge_case_documents,
    get_executed_plan,
    prose,
)

MIT = next(notice for notice in NOTICES if notice.label == "mit")


def test_base_phrases_match_reference_sql_without_python_udfs(spark, medium_data):
    labelled_df = label_document_licenses(spark, medium_data)
    assert_same_rows(
        labelled_df.drop("labels", "score").toArrow(),
        run_sql(medium_data, BASE_PHRASES_SQL),
    )
    assert "Python" not in get_executed_plan(
        labelled_df
    ) and "Arrow" not in get_executed_plan(labelled_df)


def test_handles_edge_cases_and_adjacent_phrases(spark, tmp_path):
    rows = edge_case_documents() + [
        (20, "CC-BY cc_by cc cc\nby by"),
        (20, "CC-BY cc_by cc cc\nby by"),
        (20, "x All rights, RESERVED"),
        (None, "cc by"),
        (21, "GNU Lesser General Public License; all rights reserved. MIT license"),
        (22, "écc by cc byé general public licenses all rights"),
        (23, "cc by " * 5_000),
    ]
    docs_df = documents(spark, rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labelled_df = label_document_licenses(spark, str(tmp_path))
    assert_same_rows(
        labelled_df.drop("labels", "score").toArrow(),
        run_sql_on(BASE_PHRASES_SQL, documents=docs_df),
    )
    assert collect_sorted_rows(
        labelled_df.where("doc_id IN (21, 22)"),
        "doc_id",
        "base_labels",
        "labels",
        "score",
    ) == [
        (21, "gpl,reserved", "gpl,lgpl,mit,reserved", 1.0),
        (22, "", "", 0.0),
    ]


def test_matches_edited_notices_across_alignment_shifts_and_ignores_fragments(spark):
    words = MIT.text.split()
    # Synthetic variants of the notice, including edited, truncated and garbled ones.
    texts = [
        f"{prose(0, 40)} {MIT.text} {prose(1, 40)}",
        " ".join(
            [
                prose(2, 10),
                *words[:10],
                "and",
                "also",
                *words[10:22],
                *words[25:38],
                "freely",
                *words[38:],
            ]
        ),
        replace_words(MIT.text, [0, 15, 30]),
        f"{MIT.text} {MIT.text}",
        " ".join([*words[:22], prose(3, 60)]),
        " ".join(words[::-1]),
    ]
    matches_by_doc = dict(
        collect_sorted_rows(
            scan_licenses(documents(spark, list(enumerate(texts))), NOTICES),
            "doc_id",
            "matches",
        )
    )
    assert [tuple(match)[2:] for match in matches_by_doc[0]] == [("mit", 49, 1.0)]
    assert [
        [match.first_word for match in matches_by_doc[doc_id]] for doc_id in range(6)
    ] == [[40], [10], [0], [0, 49], [], []]
    assert all(0.8 < matches_by_doc[doc_id][0].score < 1 for doc_id in (1, 2))


def test_each_notice_matches_only_its_own_template(spark):
    docs_df = documents(
        spark, [(doc_id, notice.text) for doc_id, notice in enumerate(NOTICES)]
    )
    assert collect_sorted_rows(
        scan_licenses(docs_df, NOTICES), "doc_id", "matches.label"
    ) == [(doc_id, [notice.label]) for doc_id, notice in enumerate(NOTICES)]


def test_accepts_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Template("none", "...")])
