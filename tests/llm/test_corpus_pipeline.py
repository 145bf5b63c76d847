import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from meterworks.llm.token_files import read_token_files
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    frame,
    edge_case_documents,
    prose,
)

BENCHMARK_ITEM = prose(999, 25)


def write_tables(spark, folder, rows):
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    frame(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(str(folder / "benchmark.parquet"))


def test_stages_drop_expected_documents_and_shards_preserve_mix_order(spark, tmp_path):
    clean_rows = [
        (doc_id, prose(doc_id, 400), "en", "web" if doc_id % 4 else "books")
        for doc_id in range(100, 400)
    ]
    bad_rows = [
        (500, prose(500, 100).replace(" ", " ### "), "en", "web"),
        (501, replace_words(prose(100, 400), [50, 90]), "en", "books"),
        (502, prose(101, 400), "en", "web"),
        (503, f"{prose(503, 70)} {BENCHMARK_ITEM}", "en", "web"),
    ]
    write_tables(spark, tmp_path, clean_rows + bad_rows + edge_case_documents()[:-1])

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    schema, dropped_ids = docs_df.schema, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids_before = set(collect_sorted_rows(docs_df, "doc_id"))
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.schema == schema
        dropped_ids.append(
            {
                doc_id
                for doc_id, in ids_before - set(collect_sorted_rows(docs_df, "doc_id"))
            }
        )
    assert dropped_ids == [{1, 2, 3, 4, 5, 9, 10, 11, 500}, {7, 501, 502}, {503}, set()]

    part_files = sorted((tmp_path / "source_mixing").glob("part-*"))
    mixed_ids = [
        doc_id
        for part_file in part_files
        for doc_id in pq.read_table(part_file)["doc_id"].to_pylist()
    ]
    manifest = (
        corpus_pipeline.write_tokens(spark, docs_df, str(tmp_path))
        .orderBy("start")
        .collect()
    )
    assert (
        len(mixed_ids) > len(set(mixed_ids))
        and [row.doc_id for row in manifest] == mixed_ids
    )
    assert read_token_files(spark, manifest[0].folder).count() == len(mixed_ids)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_in_memory_documents_are_written_in_id_order(spark, tmp_path):
    manifest_df = corpus_pipeline.write_tokens(
        spark, documents(spark, [(2, "b"), (1, "a")]), str(tmp_path)
    )
    assert collect_sorted_rows(manifest_df, "doc_id", "start") == [(1, 0), (2, 2)]
