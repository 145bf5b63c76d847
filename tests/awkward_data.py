"""Generate a small dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the corrupted text. Values are drawn from small pools so that ties,
duplicates and boundary values are common. A stuck terminal repeats one record for a third of all rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterworks.schema import (
    CORE,
    DESTINATION,
    DISTANCE,
    DROPOFF,
    FARE,
    ORIGIN,
    PASSENGERS,
    PAYMENT,
    PICKUP,
)

NAN, INF = float("nan"), float("inf")
WHOLE = pa.int64()
REAL = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")

RECORD_TYPES = {
    "row_id": WHOLE,
    "vendorid": WHOLE,
    PICKUP: TEXT,
    DROPOFF: TEXT,
    PASSENGERS: WHOLE,
    DISTANCE: REAL,
    "ratecodeid": WHOLE,
    "store_and_fwd_flag": TEXT,
    ORIGIN: WHOLE,
    DESTINATION: WHOLE,
    PAYMENT: WHOLE,
    FARE: REAL,
    "extra": REAL,
    "tip_amount": REAL,
    "tolls_amount": REAL,
    "total_amount": REAL,
    "remark": TEXT,
}
CHANGE_TYPES = {
    "change_id": WHOLE,
    "row_id": WHOLE,
    "changed_at": TIME,
    "change_kind": TEXT,
}
TABLE_TYPES = {
    "trips_raw": RECORD_TYPES,
    "trips_next": RECORD_TYPES,
    "trip_corrections": {**CHANGE_TYPES, **{name: RECORD_TYPES[name] for name in CORE}},
    "feed_files": {
        "file_id": WHOLE,
        "url": TEXT,
        "publisher": TEXT,
        "published_at": TIME,
    },
    "feed_faults": {
        "file_id": WHOLE,
        "attempt": WHOLE,
        "fault": TEXT,
        "http_status": pa.int32(),
        "lines_sent": WHOLE,
    },
    "feed_lines": {"file_id": WHOLE, "line_no": WHOLE, "line_text": TEXT},
    "zones": {
        "location_id": WHOLE,
        "district": TEXT,
        "zone_name": TEXT,
        "service_area": TEXT,
    },
}

# Covers a year boundary, a midnight, both DST transitions, and the same hour in several weeks.
BUSY_TIMES = [
    datetime(2017, 12, 31, 23, 30),
    datetime(2018, 2, 28, 23, 15),
    datetime(2018, 3, 11, 1, 45),
    datetime(2018, 11, 4, 0, 50),
    *(
        datetime(2018, 3, 20, 18) - timedelta(weeks=weeks_ago)
        for weeks_ago in (0, 0, 0, 1, 4, 5)
    ),
]
OUT_OF_RANGE_TIMES = [
    datetime(1582, 10, 9, 12),
    datetime(1969, 12, 31, 23, 50),
    datetime(2041, 6, 19, 8),
]
MALFORMED_TIMES = [
    None,
    "",
    "NA",
    "None",
    "2018",
    "02/30/2018 01:00:00 PM",
    " 2018-01-05 08:00:00",
    "2018-01-05 24:00:00",
]
REMARKS = [
    "",
    "null",
    " padded ",
    'a "b", c',
    '"',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "#1",
    "\t",
    "荷物 🚧",
    "\0",
]
EDGE_CASE_FIELDS = [
    "",
    "NA",
    "inf",
    "-inf",
    "$12",
    "17.5",
    "2.0",
    "001",
    "+6",
    " 3 ",
    ".8",
    "1e2",
    "9" * 19,
    "1,2",
]
FILE_IDS = [-4, 0, *range(1, 13), 2**40]


def write_edge_case_tables(folder: Path, seed: int = 1, keep_rows: bool = True) -> None:
    rng = random.Random(seed)
    first_delivery = _generate_delivery(rng, 600, [])
    tables = {
        "trips_raw": first_delivery,
        "trips_next": _generate_delivery(rng, 120, rng.sample(first_delivery, 40)),
        "trip_corrections": _generate_corrections(
            rng, [record["row_id"] for record in first_delivery]
        ),
        "feed_files": _generate_files(rng),
        "feed_faults": _generate_faults(rng),
        "feed_lines": _lines(rng),
        "zones": [
            {
                "location_id": 1,
                "district": "Brëk",
                "zone_name": "Quay, North",
                "service_area": "core",
            },
            {
                "location_id": 2,
                "district": "unknown",
                "zone_name": "Quay, North",
                "service_area": "Core",
            },
            {"location_id": 3},
            {
                "location_id": 265,
                "district": "brëk",
                "zone_name": "Miller's End",
                "service_area": "airport",
            },
            {"location_id": 999, "district": "Nowhere"},
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            rows if keep_rows else [], pa.schema(TABLE_TYPES[name])
        )
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=200)


def _format_time_randomly(rng: random.Random, time: datetime) -> str:
    variants = [time.isoformat(" "), time.isoformat("t", "microseconds")]
    if not time.microsecond:
        time_12h = (
            f"{time.hour % 12 or 12}:{time:%M:%S} {'pm' if time.hour >= 12 else 'am'}"
        )
        variants += [
            f"{time.month}/{time.day}/{time.year} {time_12h}",
            f"{time:%m/%d/%Y} {time_12h.upper():0>11}",
        ]
    return rng.choice(variants)


def _record(rng: random.Random, fault_rate: float = 0.04) -> dict:
    def sample_value(typical_values: list, edge_cases: list) -> object:
        return rng.choice(edge_cases if rng.random() < fault_rate else typical_values)

    start = sample_value(BUSY_TIMES, OUT_OF_RANGE_TIMES) + timedelta(
        minutes=5 * rng.randrange(16), microseconds=sample_value([0], [1])
    )
    end = start + timedelta(
        seconds=sample_value(
            [60, 243, 300, 300, 600, 900], [-60, 0, 59.999999, 45, 10_801, 3 * 86_400]
        )
    )
    fare = sample_value(
        [3.0, 7.5, 7.5, 12.0, 52.0],
        [None, NAN, INF, -INF, 0.0, -0.0, 500.0, 500.01, 250.0],
    )
    tip = sample_value([0.0, 2.0], [None, NAN, INF, -1.0, -0.0])
    return {
        "vendorid": sample_value([1, 2], [None]),
        PICKUP: sample_value([_format_time_randomly(rng, start)], MALFORMED_TIMES),
        DROPOFF: sample_value([_format_time_randomly(rng, end)], MALFORMED_TIMES),
        PASSENGERS: sample_value([1, 1, 2, None], [0, -1, 2**53 + 1]),
        DISTANCE: sample_value(
            [0.5, 1.0, 1.0, 2.2, 5.4],
            [None, NAN, INF, 0.0, -0.0, -1.0, 100.0, 100.01, 1e-9],
        ),
        "ratecodeid": sample_value([1, 1, None], [99]),
        "store_and_fwd_flag": sample_value(["N"], [None, "Y ", "n", "N/A"]),
        ORIGIN: sample_value([1, 1, 2, 3, 7], [None, 0, 266]),
        DESTINATION: sample_value([1, 1, 2, 3, 7, 265], [None, -1, 999]),
        PAYMENT: sample_value([1, 1, 2, None], [0, -3, 2**40]),
        FARE: fare,
        "extra": sample_value([0.5], [None, NAN, -INF]),
        "tip_amount": tip,
        "tolls_amount": sample_value([0.0], [None, 5.76]),
        "total_amount": sample_value(
            [
                (fare or 0) + (tip or 0) + 0.5 + delta
                for delta in (0, 0, 0.01, 0.02, -0.02)
            ],
            [None, INF],
        ),
        "remark": rng.choice([None, *REMARKS]),
    }


def _generate_delivery(
    rng: random.Random, size: int, resent_records: list[dict]
) -> list[dict]:
    records = [_record(rng) for _ in range(size)]
    repeated_record = {**_record(rng, 0), DISTANCE: 1.0}
    records += rng.sample(records, size // 20) + resent_records
    records += [repeated_record] * (len(records) // 2)
    records += [
        {**record, FARE: -(record[FARE] or 1.0)}
        for record in rng.choices(records, k=size // 8)
    ]
    row_ids = rng.sample(
        [*range(-50, len(records)), *(2**60 + offset for offset in range(200))],
        len(records),
    )
    return [{**record, "row_id": row_id} for record, row_id in zip(records, row_ids)]


def _generate_corrections(rng: random.Random, row_ids: list[int]) -> list[dict]:
    target_ids = [*rng.sample(row_ids, 50), *range(-70, -60), *[row_ids[0]] * 40]
    changes = [
        {
            **_record(rng),
            "change_id": change_id,
            "row_id": rng.choice(target_ids),
            "changed_at": rng.choice([None, *BUSY_TIMES[:3]]),
            "change_kind": rng.choice(["upsert", "upsert", "void", "VOID"]),
        }
        for change_id in rng.sample(range(-100, 1_000), 250)
    ]
    return changes + rng.sample(changes, 30)


def _generate_files(rng: random.Random) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "url": "https://fleet.example/rows.csv",
            "publisher": rng.choice(["amber", "amber", "amber", "Amber", None]),
            "published_at": rng.choice([None, *BUSY_TIMES[:2]]),
        }
        for file_id in [*FILE_IDS[:5], *FILE_IDS[6:], 77]
    ]


def _generate_faults(rng: random.Random) -> list[dict]:
    faults = [
        "timeout",
        "timeout",
        "connection_error",
        "connection_error",
        "http_error",
        "Timeout",
    ]
    return [
        {
            "file_id": file_id,
            "attempt": attempt,
            "fault": rng.choice(faults),
            "lines_sent": rng.choice([None, 50]),
        }
        for file_id in FILE_IDS
        for attempt in range(5)
        if rng.random() < 0.6
    ]


def _generate_export(
    rng: random.Random, columns: list[str], num_rows: int, quote_all: bool = False
) -> list[str]:
    def to_csv_line(values: list) -> str:
        fields = (
            "" if value is None else " ".join(str(value).splitlines())
            for value in values
        )
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if quote_all or {",", '"'} & set(field)
                else field
            )
            for field in fields
        )

    header = to_csv_line(columns)
    lines = [header]
    for _ in range(num_rows):
        record = _record(rng)
        line = to_csv_line(
            [
                (
                    rng.choice(EDGE_CASE_FIELDS)
                    if rng.random() < 0.02
                    else record.get(name.lower())
                )
                for name in columns
            ]
        )
        malformed_lines = [
            line[:30],
            line + ",",
            line + ',"open, ended',
            line + line,
            header,
            " ",
            "<p>busy</p>",
            'a"b,"c"d',
        ]
        lines.append(
            (rng.choice(malformed_lines) if rng.random() < 0.08 else line) or ","
        )
    return lines


def _lines(rng: random.Random) -> list[dict]:
    core_columns = list(CORE)
    base_export = _generate_export(rng, core_columns, 100)
    bom_export = _generate_export(
        rng, [name.upper() for name in reversed(core_columns)], 1_001
    )
    exports = [
        base_export,
        ["\ufeff" + bom_export[0], *bom_export[1:]],
        base_export,
        [base_export[0], *reversed(base_export[1:])],
        _generate_export(
            rng,
            ["remark", *core_columns, "", "Fare_Amount", "a,b"],
            120,
            quote_all=True,
        ),
        _generate_export(rng, [*core_columns[:3], "remark", *core_columns[3:]], 130),
        _generate_export(rng, core_columns, 99),
        _generate_export(
            rng,
            [name for name in core_columns if name != PAYMENT] + [" payment_type"],
            100,
        ),
        _generate_export(rng, [FARE, "vendorid", "unheard_of"], 20),
        _generate_export(rng, ["vendorid"], 5),
        base_export[:1],
        base_export[:1],
        [""],
        [
            "count,mixed,when",
            " 1 ,1,2018-01-05 08:00:00",
            "+2,inf,1/5/2018 8:00:00 am",
            "NA,1e3,",
        ],
        _generate_export(rng, core_columns[1:], 30),
    ]
    rows = []
    for file_id, lines in zip(FILE_IDS, exports, strict=True):
        line_no = rng.choice([-3, 0, 2**35])
        for line in lines:
            for line_text in ["", line] if rng.random() < 0.1 else [line]:
                line_no += rng.choice([1, 1, 1_000])
                rows.append(
                    {"file_id": file_id, "line_no": line_no, "line_text": line_text}
                )
    return rows
