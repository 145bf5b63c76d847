"""Interleave sources at target weights using Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Block ``j`` of a
source with weight ``w`` is released at slot ``floor(j / w)`` and must be scheduled before ``ceil((j + 1) / w)``.
Each slot takes the released block with the earliest deadline. After any number of slots, every source
deviates from its share by less than one block.

The schedule is periodic, and each source gets an integer number of slots per period. Only one period is
precomputed; every block's slot is derived from it arithmetically. If a target is not an integer number of
slots, the share is rounded up and the source's blocks shrink proportionally. Rounding error therefore never
accumulates, and a source whose weight is far below one slot per period still does not exceed its target.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.errors import MeterworksError
from meterworks.llm.frames import (
    doc_id,
    materialize_and_release_shuffles,
    text_or_empty,
)
from meterworks.operators.lookup import get_shuffle_partitions
from meterworks.operators.running import with_window_columns, running_sum
from meterworks.schema import column
from meterworks.scratch import SizedFrame
from meterworks.sources.tables import read_table

MAX_SOURCES = 50_000
SCHEDULE_COLUMNS = (
    "target",
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
)

_ROUNDED_PERIOD = 10_000
_SLOTS_PER_SOURCE = 16
_MAX_MIX_SIZE = 1 << 60

# Above _MAX_INLINE_EPOCHS, a document's epochs are spread across tasks in lanes of at most _EPOCHS_PER_LANE.
_MAX_INLINE_EPOCHS = 16
_EPOCHS_PER_LANE = 65_536


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and scheduling options for a source mix.

    Without ``weights``, each source is weighted by its size raised to ``exponent``, which upsamples small sources.
    With ``repeat``, the mix runs until every document has appeared at least once, and exhausted sources restart.
    Otherwise, the mix ends as soon as any source is exhausted.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.7
    block_size: int = 32_768
    repeat: bool = True
    seed: int = 0

    def __post_init__(self) -> None:
        if self.block_size < 1 or not all(
            0 <= weight < math.inf for weight in (self.weights or {}).values()
        ):
            raise ValueError(
                "the block size must be positive, and weights finite and not negative"
            )

    def weight(self, source: str | None, size: int) -> float:
        return (
            size**self.exponent
            if self.weights is None
            else self.weights.get(source, 0)
        )


class SourceAllocation(NamedTuple):
    """A source's allocation in the mix.

    ``total`` is the source's size and ``quota`` the amount it contributes, a fraction ``target`` of the mix. It gets
    ``share`` slots per period, with ``slack`` units of padding per unit of data.
    """

    name: str | None
    total: int
    quota: int
    target: float
    share: int
    slack: float

    def lanes(self, num_partitions: int) -> int:
        """Return the number of lanes to split a document's epochs into, to avoid skew from heavily upsampled sources."""
        epochs = -(-self.quota // self.total)
        if epochs <= _MAX_INLINE_EPOCHS:
            return 1
        return min(
            epochs,
            math.ceil(max(self.target * num_partitions, epochs / _EPOCHS_PER_LANE)),
        )


def mix_sources(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), size: Column | None = None
) -> DataFrame:
    """Return one row per document occurrence, with ``SCHEDULE_COLUMNS`` appended. Sort by ``position`` to get the mix.

    ``size`` is the quantity the weights apply to, such as a token count; it defaults to the character count. A
    document belongs to the block it starts in, and a long one spans subsequent blocks of its source. ``target`` is
    the source's fraction of the mix by size, and ``weight`` is its fraction of the slots.

    Null or empty texts, and any size below 1, count as size 1. Null sources and null ids are treated as regular values.
    Sources with no weight are excluded, and the weight of a source with no documents is redistributed to the others.
    Deadline ties are broken by source name. Duplicate rows are scheduled separately, input columns that collide with
    the schedule columns are replaced, and empty input returns no rows.
    """
    packed = docs.select(
        F.struct(
            *(
                column(name)
                for name in docs.columns
                if name.lower() not in SCHEDULE_COLUMNS
            )
        ),
        F.col("source").cast("string"),
        F.xxhash64(F.lit(config.seed), doc_id()),
        F.greatest(
            (F.length(text_or_empty()) if size is None else size).cast("bigint"),
            F.lit(1),
        ),
    ).toDF("row", "source", "lot", "size")
    source_stats = (
        packed.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .orderBy("source")
        .take(MAX_SOURCES + 1)
    )
    if len(source_stats) > MAX_SOURCES:
        raise MeterworksError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    allocations = allocate_sources(
        {source: total for source, total, _ in source_stats}, config
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    lane_counts = [allocation.lanes(num_partitions) for allocation in allocations]
    sources, period_slots, period = _tables(docs.sparkSession, allocations, lane_counts)

    table = SizedFrame(packed, sum(row_count for _, _, row_count in source_stats))
    docs_with_offsets = (
        with_window_columns(
            table, ["source"], ["lot", "size"], {"end": running_sum(F.col("size"))}
        )
        .withColumn("offset", F.col("end") - F.col("size"))
        .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .where(F.col("offset") < F.col("quota"))
    )
    occurrences = (
        _explode_epochs(docs_with_offsets, in_lanes=max(lane_counts, default=1) > 1)
        .withColumn("offset", F.col("epoch") * F.col("total") + F.col("offset"))
        .withColumn(
            "offset", F.col("offset") + F.floor(F.col("offset") * F.col("slack"))
        )
        .withColumn("block", F.expr(f"offset div {config.block_size}"))
        .withColumn("turn", F.col("block") % F.col("share"))
    )
    slot = F.expr(f"block div share * {period} + slot_in_period")
    schedule = {
        "weight": F.col("share") / period,
        "release": F.expr(f"block * {period} div share"),
        "deadline": F.expr(f"((block + 1) * {period} + share - 1) div share"),
        "slot": slot,
        "position": slot * config.block_size + F.col("offset") % config.block_size,
    }
    return (
        occurrences.join(F.broadcast(period_slots), ["source_no", "turn"])
        .withColumns(schedule)
        .select("row.*", *SCHEDULE_COLUMNS)
    )


def schedule_pfair_period(shares: Sequence[int]) -> list[tuple[int, int]]:
    """Return ``(source, block)`` for each of the ``sum(shares)`` slots, scheduled earliest deadline first."""
    period = sum(shares)
    unreleased = [(0, source, 0) for source in range(len(shares))]
    released = []
    slots = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, source, block = heapq.heappop(unreleased)
            heapq.heappush(
                released, (-(-(block + 1) * period // shares[source]), source, block)
            )
        _, source, block = heapq.heappop(released)
        slots.append((source, block))
        heapq.heappush(
            unreleased, ((block + 1) * period // shares[source], source, block + 1)
        )
    return slots


def allocate_sources(
    sizes: Mapping[str | None, int], config: MixtureConfig
) -> list[SourceAllocation]:
    """Allocate each source with nonzero weight, using exact arithmetic. Ratios such as 1:2:4 need no slack."""
    weights = {
        name: Fraction(str(weight))
        for name, size in sizes.items()
        if (weight := config.weight(name, size))
    }
    total_weight = sum(weights.values())
    targets = {name: weight / total_weight for name, weight in weights.items()}
    mix_size = (max if config.repeat else min)(
        (sizes[name] / target for name, target in targets.items()), default=0
    )
    if mix_size > _MAX_MIX_SIZE:
        raise MeterworksError(
            "a source is too light for its size: the mix would not end before it has come once"
        )

    exact_period = math.lcm(*(target.denominator for target in targets.values()))
    num_slots = min(
        exact_period, max(_ROUNDED_PERIOD, _SLOTS_PER_SOURCE * len(targets))
    )
    allocations = []
    for name, target in targets.items():
        share = math.ceil(target * num_slots)
        slack = float(share / (target * num_slots) - 1)
        allocations.append(
            SourceAllocation(
                name,
                sizes[name],
                math.ceil(target * mix_size),
                float(target),
                share,
                slack,
            )
        )
    return allocations


def _tables(
    spark: SparkSession, allocations: list[SourceAllocation], lane_counts: list[int]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the source table, one period's slot table and the period length, all bounded by ``MAX_SOURCES``."""
    types = {"name": pa.string(), "target": pa.float64(), "slack": pa.float64()}

    def create_dataframe(**columns: Sequence) -> DataFrame:
        schema = pa.schema({name: types.get(name, pa.int64()) for name in columns})
        return spark.createDataFrame(pa.table(columns, schema=schema))

    fields = {
        name: [getattr(allocation, name) for allocation in allocations]
        for name in SourceAllocation._fields
    }
    slots = schedule_pfair_period(fields["share"])
    return (
        create_dataframe(
            source_no=range(len(allocations)), lanes=lane_counts, **fields
        ),
        create_dataframe(
            source_no=[source for source, _ in slots],
            turn=[block for _, block in slots],
            slot_in_period=range(len(slots)),
        ),
        max(len(slots), 1),
    )


def _explode_epochs(docs_with_offsets: DataFrame, in_lanes: bool) -> DataFrame:
    """Emit one row for each ``epoch`` in which a document starts within its source's quota."""
    last_epoch = F.expr("(quota - offset - 1) div total")
    doc_lanes = docs_with_offsets.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.least(F.col("lanes") - 1, last_epoch)))
    )
    if in_lanes:
        # Set the partition count explicitly: the data is small before the explode, so AQE would coalesce it.
        doc_lanes = doc_lanes.repartition(
            get_shuffle_partitions(docs_with_offsets.sparkSession),
            "source_no",
            "offset",
            "lane",
        )
    return doc_lanes.withColumn(
        "epoch", F.explode(F.sequence("lane", last_epoch, "lanes"))
    )


def schedule_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document its positions in a training order that maintains the source weights throughout."""
    sizes = read_table(spark, data_dir, "documents").select(
        doc_id(), "source", F.length(text_or_empty()).alias("size")
    )
    return mix_sources(
        materialize_and_release_shuffles(sizes).frame, size=F.col("size")
    )
