"""Small test corpora. All texts, pages and URLs are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row kept n_words n_tokens text_key size position slot block bucket node group weight payload digest words "
    "ids start part host path rule verdict key date matches document component_id target lane _salt _slice a.b"
).split()

_SYLLABLES = "ba ke lo mi nu ra se ti vo zé ña".split()


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic random text that shares no long passage with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    position_set = set(positions)
    return " ".join(
        f"{prefix}{i}" if i in position_set else word
        for i, word in enumerate(text.split())
    )


def frame(
    spark: SparkSession,
    rows: Sequence[tuple],
    parts: int = 3,
    **column_types: pa.DataType,
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).repartition(parts)


def documents(spark: SparkSession, rows: Sequence[tuple], parts: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, plus a column for each conflicting name."""
    string_type = pa.string()
    return with_conflicting_columns(
        frame(
            spark,
            rows,
            parts,
            doc_id=pa.int64(),
            text=string_type,
            lang=string_type,
            source=string_type,
        )
    )


def pages(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return with_conflicting_columns(
        frame(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty/blank/long texts, duplicate rows and duplicate or extreme IDs."""
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\n\x0b\x0c\r ", "en", None),
        (4, "One", None, None),
        (5, "ONE\n", "en", "web"),
        (6, prose(6, 80), "en", "web"),
        (6, prose(6, 80), "en", "web"),
        (7, prose(7, 70), "en", "books"),
        (7, prose(8, 70), "en", "books"),
        (None, prose(9, 90), "en", "web"),
        (None, prose(7, 70), None, None),
        (8, prose(10, 90_000), "en", "books"),
        (9, "a" * 40_000, "en", "web"),
        (10, "a " * 20_000, "en", "web"),
        (
            11,
            "İstanbul K\u00a0ΟΔΟΣ e\u0301 \u0301x 漢字\u2003😀 \x00 \x01 x\x1c\x85it's <|endoftext|> 3.1",
            "tr",
            "web",
        ),
        (-(2**63), prose(8, 70), "en", "web"),
        (2**63 - 2, "a" * 300 + prose(6, 80), "en", "web"),
    ]


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_stored_documents(spark: SparkSession, data_dir: str) -> list[tuple]:
    return [
        tuple(row)
        for row in spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
