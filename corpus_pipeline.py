"""Pipeline that turns raw documents into token shards for training.

Each stage takes the session, the documents and the data directory. Its output is written to Parquet and read
back as the next stage's input, so losing an executor only reruns some tasks of the current stage.
Every stage except the last preserves its input schema.

Edge cases are handled by each stage's operator. Null, empty and short texts fail the quality rules, and no
other stage drops them; long texts are not truncated. Duplicate rows are deduplicated in the second stage, with
ties broken by lowest id. A null id, language or source does not cause a document to be dropped, extra columns
are passed through regardless of name, and every stage accepts an empty DataFrame.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.decontamination import drop_contaminated
from meterworks.llm.frames import doc_id, text_or_empty
from meterworks.llm.mixing import mix_sources
from meterworks.llm.near_duplicates import drop_near_duplicates
from meterworks.llm.quality import drop_low_quality
from meterworks.llm.token_files import export_tokens
from meterworks.scratch import new_scratch_path, scratch_scope
from meterworks.session import using_settings
from meterworks.sinks.files import store
from meterworks.sources.tables import read_table

OUTPUT_DIR_CONF_KEY = "spark.meterworks.tokenFolder"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase an item in the data directory's benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort documents into training order. None are dropped; small sources are upsampled to match their weight."""
    nested_df = docs.select(
        F.struct("*").alias("document"),
        doc_id(),
        "source",
        F.length(text_or_empty()).alias("size"),
    )
    return (
        mix_sources(nested_df, size=F.col("size"))
        .orderBy("position")
        .select("document.*")
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write documents as token shards in training order, and return a manifest of shard contents and locations.

    Shards are written to the new directory set by ``OUTPUT_DIR_CONF_KEY``, or to a scratch path if it is unset.
    """
    output_dir = _get_token_output_dir(spark)
    return export_tokens(docs, output_dir, _get_storage_order_columns(docs)).withColumn(
        "folder", F.lit(output_dir)
    )


def _get_token_output_dir(spark: SparkSession) -> str:
    return spark.conf.get(OUTPUT_DIR_CONF_KEY, None) or new_scratch_path(
        spark, "tokens"
    )


def _get_storage_order_columns(docs: DataFrame) -> list[Column]:
    """Return sort columns that reproduce the row order of the source Parquet files, or ``[]`` if not file-backed."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return []
    part_number = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "bigint"
    )
    return [part_number, metadata["file_name"], metadata["row_index"]]


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", interleave_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data directory's documents, and return one row per document in the shards."""
    docs = read_table(spark, sf_dir, "documents")
    with using_settings(spark, {OUTPUT_DIR_CONF_KEY: _get_token_output_dir(spark)}):
        for name, stage in STAGES:
            output_path = new_scratch_path(spark, name)
            with scratch_scope(spark):
                docs = store(stage(spark, docs, sf_dir), output_path)
    return docs
