"""Write each export as a single CSV file, regardless of size.

Tasks write bounded part files in parallel. A single-part export is then renamed into place, while the parts of a
larger export are first streamed into one file. No task has to sort a large export or hold it in memory.

A partitioned write would create two directories per export and have the driver commit them sequentially,
which for many small exports takes far longer than writing the data.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from shutil import copyfileobj

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks import folders
from meterworks.executors import Batches, Columns, map_batches
from meterworks.sinks.files import MARK_SUCCESS, replace_table, require_replaceable

# A line's part number is its line number shifted right by this many bits.
_PIECE_BITS = 19


def export_name() -> Column:
    """Build the export file name from the ``file_id`` column."""
    return F.concat(F.lit("file_id="), "file_id", F.lit(".csv"))


def replace_exports(
    lines: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> int:
    """Overwrite ``file_id=N.csv`` files from ``(file_id, line_no, line_text)`` rows and return the file count."""
    spark = lines.sparkSession
    keys = [*partition_by, "file_id", "piece"]
    require_replaceable(lines, path, also=[f"{keys[0]}="])
    empty_df = lines.select(keys[0], "line_text").limit(0)
    replace_table(
        empty_df,
        path,
        file_format="text",
        partition_by=keys[:1],
        **{MARK_SUCCESS: "false"},
    )

    partitioned_lines = lines.withColumn(
        "piece", F.shiftright("line_no", _PIECE_BITS)
    ).repartition(*keys)
    line_bytes = F.coalesce("line_text", F.lit("")).cast("binary").alias("line")
    sorted_lines = partitioned_lines.sortWithinPartitions(*keys, "line_no").select(
        *keys, line_bytes
    )
    with folders.temporary(spark, path, "_temporary") as staging_dir:
        write_parts = partial(
            _write_parts,
            keys=keys,
            drafts=folders.get_qualified_uri(spark, staging_dir),
        )
        exports = (
            map_batches(
                sorted_lines, write_parts, "name string, piece bigint, draft string"
            )
            .repartition(spark.sparkContext.defaultParallelism, "name")
            .groupBy("name")
            .agg(
                F.sort_array(F.collect_list(F.struct("piece", "draft"))).draft.alias(
                    "pieces"
                )
            )
        )
        file_count = map_batches(
            exports,
            partial(_merge_parts, root=folders.get_qualified_uri(spark, path)),
            "name string",
        ).count()
    folders.write_success_marker(spark, path)
    return file_count


def _iter_line_runs(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, bytes]]:
    """Yield the key values and text for each run of consecutive lines in a batch that belong to the same part."""
    for batch in filter(len, batches):
        *key_arrays, lines = (
            batch[name].to_numpy(zero_copy_only=False) for name in (*keys, "line")
        )
        run_starts = (
            np.flatnonzero(
                np.any([values[1:] != values[:-1] for values in key_arrays], axis=0)
            )
            + 1
        )
        for start, end in pairwise([0, *run_starts, len(lines)]):
            yield tuple(batch[name][start].as_py() for name in keys), b"\n".join(
                lines[start:end]
            ) + b"\n"


def _write_parts(
    batches: Batches, keys: Sequence[str], drafts: str
) -> Iterator[Columns]:
    """Stage each part in a file unique to this task attempt, and yield the export names, part numbers and paths."""
    fs, base_path = FileSystem.from_uri(drafts)
    attempt_dir = f"{base_path}/{uuid.uuid4().hex}"
    manifest = {"name": [], "piece": [], "draft": []}
    fs.create_dir(attempt_dir)
    for index, ((*export_key, part_no), runs) in enumerate(
        groupby(_iter_line_runs(batches, keys), itemgetter(0))
    ):
        with fs.open_output_stream(f"{attempt_dir}/{index}") as part_file:
            for _, text in runs:
                part_file.write(text)
        manifest["name"].append(
            "/".join(f"{key}={value}" for key, value in zip(keys, export_key)) + ".csv"
        )
        manifest["piece"].append(part_no)
        manifest["draft"].append(f"{attempt_dir}/{index}")
    yield manifest


def _merge_parts(batches: Batches, root: str) -> Iterator[Columns]:
    """Merge each export's parts into its output file, skipping files committed by an earlier task attempt."""
    fs, base_path = FileSystem.from_uri(root)
    for batch in batches:
        output_paths = [f"{base_path}/{name}" for name in batch["name"].to_pylist()]
        for parent_dir in {
            output_path.rpartition("/")[0] for output_path in output_paths
        }:
            fs.create_dir(parent_dir)
        for output_path, part_paths in zip(output_paths, batch["pieces"].to_pylist()):
            if not fs.get_file_info(output_path).is_file:
                fs.move(_concat_files(fs, part_paths), output_path)
        yield {"name": batch["name"]}


def _concat_files(fs: FileSystem, part_paths: Sequence[str]) -> str:
    if len(part_paths) == 1:
        return part_paths[0]
    merged_path = f"{part_paths[0]}-{uuid.uuid4().hex}"
    with fs.open_output_stream(merged_path) as merged_file:
        for part_path in part_paths:
            with fs.open_input_stream(part_path) as part_file:
                copyfileobj(part_file, merged_file, 8 << 20)
    return merged_path
