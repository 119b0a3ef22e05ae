"""Small synthetic tables covering the edge cases their schemas allow.

Values are sampled from small pools, so ties, duplicates, nulls, boundary values and skewed keys are common.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from caselake.defaults import LAKE_URL, PERIOD_START, REPORT_TIME
from caselake.feeds import FEEDS, WEBFORMS
from caselake.sources.tables import MANIFEST_ENTRIES_TYPE, TABLE_COLUMNS

MANIFEST_ENTRY_TYPE = pa.struct(
    {
        "url": pa.string(),
        "mandatory": pa.bool_(),
        "meta": pa.struct({"content_length": pa.int64()}),
    }
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    MANIFEST_ENTRIES_TYPE: pa.list_(MANIFEST_ENTRY_TYPE),
}
SHARD_COLUMNS = {
    "table_schema": "string",
    "table_name": "string",
    "column1": "bigint",
    **dict.fromkeys(WEBFORMS.landed_columns, "string"),
}

MICROSECOND = timedelta(microseconds=1)
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 1, 123999)
TIMESTAMPS = [
    *(
        PERIOD_START + timedelta(hours=hours)
        for hours in (-216, -168, -48, -24, -0.5, 0, 0, 0, 1, 24, 48, 49.5, 168)
    ),
    PERIOD_START - MICROSECOND,
    PERIOD_START + timedelta(hours=168) + MICROSECOND,
    REPORT_TIME,
    DST_GAP_TIMESTAMP,
    None,
]
LOAD_TIMESTAMPS = [
    *(PERIOD_START + timedelta(days) for days in (-12, -5, -1, 0, 6)),
    REPORT_TIME - timedelta(1),
] * 2 + [None]
FILE_STEMS = ["day 1", "day+2", "it's", "día%20[3]", "a.parquet", "_b", ".c"]
VALID_TIMESTAMP_STRINGS = [
    "2026-01-20",
    "01/21/2026",
    "2026-03-08 02:30:01.123999",
    "12/31/2025T23:59:59",
    "",
]
INVALID_TIMESTAMP_STRINGS = [
    "2026-02-30",
    "13/01/2026",
    "2026-01-20 24:00:00",
    "2026-1-2",
    " 2026-01-20",
    "soon",
]

COMPLAINT_IDS = [
    None,
    "",
    "007",
    "7",
    " 7",
    *["hot"] * 150,
    *(f"K{i}" for i in range(300)),
]
COLUMN_VALUE_POOLS = {
    **dict.fromkeys(["call_id", "request_id", "complaint_id"], COMPLAINT_IDS),
    "customer_id": [None, "", "c1", *["shared"] * 50, *(f"C{i}" for i in range(110))],
    "agent_id": [None, "", "007", "7", "1001", "1001.0"],
    "complaint_category": [
        None,
        "",
        "Outage",
        "Outage",
        "Outage",
        "outage",
        "Billing",
        "Élan",
    ],
    "resolution_status": [
        None,
        "",
        "Resolved",
        "Resolved",
        "Resolved",
        "resolved",
        "Backlog",
        "Blocked",
        "In-Progress",
    ],
    "media_channel": [None, "", " ", "Net", " net", "ÑET"],
    "name": [
        None,
        "",
        " ",
        "A",
        "Ana Lee",
        " ana lee",
        "Anna Lee",
        "Ána Le",
        "Bo Chen",
        "Bo Chenier",
        "𝒜na Lee",
    ],
    "gender": [None, "F", "M", "f"],
    "date_of_birth": [
        None,
        date(1900, 1, 1),
        date(1986, 1, 15),
        date(1986, 1, 16),
        date(2000, 2, 29),
        date(2026, 1, 16),
    ],
    "signup_date": [None, date(2024, 12, 31), date(2025, 12, 1), date(2026, 2, 28)],
    "email": [
        None,
        "",
        "none",
        " É@x.test ",
        "é@x.test",
        "\té@x.test",
        *(f"u{i}@x.test" for i in range(200)),
    ],
    "address": [None, "", '1 "Old" Road,\nTown', "2 New Road"],
    "experience": [None, -1, 0, 3, 30],
    "state": [None, "North", "north"],
    "load_timestamp": LOAD_TIMESTAMPS,
    "source_stem": FILE_STEMS,
}


def _generate_source_lines(rng: random.Random) -> list[tuple]:
    def random_timestamp(allow_invalid: bool = True) -> str:
        return rng.choice(
            VALID_TIMESTAMP_STRINGS
            + (INVALID_TIMESTAMP_STRINGS if allow_invalid else [])
        )

    calls = [
        f'00{i},"a, ""b""\nc",{random_timestamp()},NA,{random_timestamp()},later'
        for i in range(30)
    ]
    customers = [
        f'C{i},"Lee, Ana",{random_timestamp(allow_invalid=False)},gold'
        for i in range(10)
    ]
    posts = [
        f'{{"Complaint_ID": "K{i}", "Agent ID": {i}, "request_date": "{random_timestamp(allow_invalid=False)}"}}'
        for i in range(9)
    ]
    call_header = "Call: ID,,Call_Start_Time,Agent ID,call_end_time,CALL ID"
    files = {
        "call logs/new [1].csv": [call_header, *calls, "short"],
        "call logs/resent/new [1].csv": [call_header, *calls[:3]],
        "call logs/windows.csv": [
            '"Call, Notes",callid,Call Logs Generation Date\r',
            "x,hot,soon\r",
            "y,K1,01/21/2026\r",
        ],
        "call logs/upper.CSV": ["callid", "1"],
        "call logs/_b.csv": ["callid", "underscore"],
        "call logs/_late/.c.csv": ["callid", "dot"],
        "customers/.hidden.csv": ["customer_id", "C9"],
        "social_medias/_s.json": ['[{"complaint_id": "underscore"}]'],
        "call logs/day 1.csv": [call_header],
        "customers/new.CSV": ["Customer ID,Name,Date Of Birth,Tier", *customers],
        "customers/bad.csv": [
            "customer_id,signup_date",
            "C1,2026-01-20",
            "C2,2026-02-30",
        ],
        "customers_old/other.csv": ["customer_id", "C1"],
        "social_medias/records.json": [
            "[",
            *(f"{post}," for post in posts),
            '{"complaint_id": "hot"}]',
        ],
        "social_medias/fields.JSON": [
            '{"complaint_id": {"0": "NA", "1": null},',
            '"Likes": {"2": 5}}',
        ],
        "social_medias/cut.json": ["[", f"{posts[0]},"],
        "social_medias/late.json": [
            '[{"complaint_id": "K1", "resolution_date": "soon"}]'
        ],
        "social_medias/none.json": ["[]"],
    }
    return [
        (key, 5 + 2 * i, line)
        for key, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _generate_control_tables(rng: random.Random) -> dict[str, list[tuple]]:
    modified_times = [
        REPORT_TIME - timedelta(7) + MICROSECOND * offset for offset in (-1, 0, 1)
    ] + [DST_GAP_TIMESTAMP]
    file_names = [f"{stem}.parquet" for stem in FILE_STEMS] + [
        "deep/day 1.PARQUET",
        "x.parquet.tmp",
    ]
    feed_files = [
        (feed.name, feed.prefix + name) for feed in FEEDS for name in file_names
    ]
    keys = [key for _, key in feed_files] + [
        f"temp_manifests{suffix}/{n}.json"
        for suffix in ("", "_folder")
        for n in range(12)
    ]
    urls = [LAKE_URL + key for key in keys[25:40]] + [
        None,
        "",
        LAKE_URL[:-1],
        LAKE_URL + "gone",
        "S3://x/y",
        "s3://other/y",
    ]

    def make_manifest_entry() -> dict | None:
        return rng.choice(
            [
                None,
                *[
                    {
                        "url": rng.choice(urls),
                        "mandatory": rng.choice([None, False, False, True]),
                    }
                ]
                * 9,
            ]
        )

    def make_ledger_entry(table: str, key: str) -> tuple:
        file_metadata = (
            rng.choice([None, "a", "a", "b"]),
            rng.choice([None, 0, 2**33]),
            rng.choice(modified_times),
        )
        return (
            rng.choice([table] * 9 + ["other"]),
            LAKE_URL + key,
            *file_metadata,
            rng.choice(TIMESTAMPS),
            rng.choice([None, 5]),
        )

    return {
        "lake_objects": [
            (key, rng.choice([0, 2**33]), rng.choice(modified_times), '"a"')
            for key in keys
            if rng.random() < 0.9
        ],
        "file_ledger": [
            make_ledger_entry(table, key)
            for table, key in feed_files
            if rng.random() < 0.8
        ],
        "load_manifests": [
            ("null", None),
            *(
                (f"m{n}", [make_manifest_entry() for _ in range(n % 6)])
                for n in range(30)
            ),
        ],
    }


def write_edge_case_tables(output_dir: Path, rows: int, seed: int = 7) -> str:
    """Write all exported tables as Parquet, with about ``rows`` rows per raw table. ``rows=0`` leaves every table empty."""
    rng = random.Random(seed)
    tables = {}
    for feed in FEEDS:
        name = f"raw_{feed.name}"
        sampled_rows = [
            tuple(
                rng.choice(COLUMN_VALUE_POOLS.get(column, TIMESTAMPS))
                for column in TABLE_COLUMNS[name]
            )
            for _ in range(rows)
        ]
        tables[name] = sampled_rows + sampled_rows[::10]
    tables["raw_agents"] = [row for row in tables["raw_agents"] if row[0] != "1001.0"]
    tables["source_lines"] = _generate_source_lines(rng)
    tables["source_times"] = [
        ("export", "at", *cell)
        for cell in enumerate(
            [None, *VALID_TIMESTAMP_STRINGS, *INVALID_TIMESTAMP_STRINGS]
        )
    ]
    tables["agent_sheet"] = [
        (9, ["007", " Al ", "senior"]),
        (4, ["No.", "Name", "", "name"]),
        (5, [None] * 5),
        (7, []),
    ]
    tables["webform_shards"] = [
        (
            schema,
            table,
            rng.choice([None, 1, 900]),
            *rng.choices([None, "", "007", "NA", "hot"], k=5),
            *rng.choices(timestamps, k=3),
        )
        for schema, table, timestamps in (
            ("intake", "forms 1", [*VALID_TIMESTAMP_STRINGS, None]),
            (
                "intake",
                "Forms2",
                VALID_TIMESTAMP_STRINGS + INVALID_TIMESTAMP_STRINGS[:1],
            ),
            ("intake", "_t2", VALID_TIMESTAMP_STRINGS),
            ("Intake", "forms 1", INVALID_TIMESTAMP_STRINGS),
        )
        for _ in range(20)
    ]
    tables.update(_generate_control_tables(rng))
    for name, records in tables.items():
        columns = TABLE_COLUMNS.get(name, SHARD_COLUMNS)
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        row_dicts = [dict(zip(columns, record)) for record in records] if rows else []
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
