import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterworks.llm import latent_space
from meterworks.llm.decontamination import (
    IndexSize,
    LeakRules,
    compare_words,
    drop_contaminated,
    find_leaks,
    flag_benchmark_leaks,
    flag_contaminated,
)
from meterworks.llm.frames import text_bytes
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    frame,
    in_order,
    edge_case_documents,
    prose,
    read_stored_documents,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, item_id=pa.int64(), text=pa.string(), answer=pa.string())
    )


def embed_in_prose(seed, passage):
    return f"{prose(seed, seed % 53)} {passage} {prose(seed + 10_000, 40)}"


@given(
    st.lists(st.integers(1, 5), max_size=32),
    st.lists(st.integers(0, 5), min_size=1, max_size=64),
)
@settings(deadline=None, database=None)
def test_lcs_matches_dynamic_programming_reference(item_words, doc_words):
    lcs_table = np.zeros((len(item_words) + 1, len(doc_words) + 1), int)
    for i, item_word in enumerate(item_words):
        for j, doc_word in enumerate(doc_words):
            best = max(
                lcs_table[i, j + 1],
                lcs_table[i + 1, j],
                lcs_table[i, j] + (item_word == doc_word),
            )
            lcs_table[i + 1, j + 1] = best
    lcs_lengths, is_present, has_ngram_match = compare_words(
        np.array([item_words + [0] * (32 - len(item_words))]), np.array([doc_words]), 3
    )
    assert has_ngram_match[0] == bool(
        set(zip(item_words, item_words[1:], item_words[2:]))
        & set(zip(doc_words, doc_words[1:], doc_words[2:]))
    )
    assert lcs_lengths[0] == lcs_table[-1, -1]
    assert list(is_present[0][: len(item_words)]) == [
        word in doc_words for word in item_words
    ]


def test_flags_exactly_the_stored_documents_containing_a_benchmark_item(
    spark, medium_data
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for text, in spark.read.parquet(f"{medium_data}/benchmark.parquet")
        .select("text")
        .collect()
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in read_stored_documents(spark, medium_data)
    ]
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    )
    assert (
        collect_sorted_rows(
            flag_benchmark_leaks(spark, medium_data), "doc_id", "contaminated"
        )
        == expected
    )


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = prose(1, 30)
    # Synthetic paraphrases that keep 9/10 and 2/3 of the question's words.
    close_paraphrase = replace_words(question, [4, 14, 24])
    loose_paraphrase = replace_words(question, range(0, 30, 3))
    texts = [
        question.upper().replace(" ", ", "),
        close_paraphrase,
        loose_paraphrase,
        f"{loose_paraphrase} {prose(2, 99)} It is Forty-Two.",
        "forty two",
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, embed_in_prose(50 + doc_id, text))
            for doc_id, text in enumerate(texts)
        ],
    )
    leaks_df = find_leaks(docs_df, benchmark(spark, [(7, question, "forty two")]))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "has_answer") == [
        (0, 7, False),
        (1, 7, False),
        (3, 7, True),
    ]


def test_detects_excerpts_from_any_offset_in_a_long_item(spark):
    words = prose(1, 200).split()
    spans = [(start, size) for size in (20, 8) for start in range(0, 180, 9)]
    rows = [
        (doc_id, embed_in_prose(50 + doc_id, " ".join(words[start : start + size])))
        for doc_id, (start, size) in enumerate(spans)
    ]
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark, [(7, " ".join(words))])
    )
    assert collect_sorted_rows(leaks_df, "doc_id") == [
        (doc_id,) for doc_id in range(20)
    ]


def test_multi_block_retrieval_has_high_recall_against_exhaustive_search(spark):
    rng = random.Random(0)
    items = [(item_id, prose(item_id, rng.randint(10, 70))) for item_id in range(300)]

    def paraphrase(text):
        return replace_words(
            text, [position for position in range(70) if rng.random() < 0.2]
        )

    rows = [
        (item_id, embed_in_prose(1_000 + item_id, paraphrase(text)))
        for item_id, text in items
    ]
    rows += [(doc_id, prose(5_000 + doc_id, 200)) for doc_id in range(300, 400)]
    docs_df = documents(spark, rows)
    index_size = IndexSize(block_bytes=40_000)
    retrieved, exhaustive = (
        set(
            collect_sorted_rows(
                find_leaks(docs_df, benchmark(spark, items), rules, index_size),
                "doc_id",
                "item_id",
            )
        )
        for rules in (LeakRules(), LeakRules(min_cosine=-np.inf))
    )
    assert retrieved <= exhaustive and all(
        doc_id == item_id for doc_id, item_id in exhaustive
    )
    assert len(exhaustive) > 250 and len(retrieved) >= 0.99 * len(exhaustive)


def test_latent_space_matches_exact_svd(spark):
    topics = [prose(topic, 32) for topic in range(6)]
    rows = [
        (doc_id, replace_words(topics[doc_id % 6], [doc_id % 32]))
        for doc_id in range(120)
    ]
    texts_df = documents(spark, rows).select(text_bytes())
    weights = latent_space.compute_term_weights(texts_df)
    terms = latent_space.Passages([text.encode() for _, text in rows]).terms()
    matrix = np.zeros((len(terms), latent_space.NUM_TERMS))
    np.put_along_axis(
        matrix, terms, weights.idf[terms] / weights.lengths(terms), axis=1
    )

    embeddings = (
        latent_space.fit_latent_space(
            [latent_space.TextCorpus(texts_df, 120)], weights, rank=6
        )
        .load()
        .embed(terms)
    )
    assert weights.passages == 120
    np.testing.assert_allclose(
        np.linalg.svdvals(embeddings), np.linalg.svdvals(matrix)[:6], rtol=0.01
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(prose(10, 90_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, prose(6, 30)),
        (4, prose(6, 30)),
        (None, prose(9, 12)),
        (5, suffix),
    ]
    docs_df = documents(spark, edge_case_documents())
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    leaked_passages = (prose(6, 30), prose(9, 12), suffix)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == in_order(
        row[:2]
        for row in edge_case_documents()
        if not any(passage in (row[1] or "") for passage in leaked_passages)
    )


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, prose(1, 20))])
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        flag_contaminated(documents(spark, [(1, None)]), benchmark(spark, []))
    ) == [(1, False, 0, None, 0.0)]
