"""Generate a data directory of synthetic edge-case tables.

Values are drawn from low-cardinality domains, so ties, duplicate keys, nulls and boundary values
are common. All malformed text here is synthetic.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from tarmac.schema import (
    CARRIER,
    CAUSES,
    CURATED_COLUMNS,
    FLAGS,
    FLIGHT_KEY,
    RAW_COLUMNS,
    TABLE_SCHEMAS,
)
from tests.builders import HEADER, at, write_parquet

_CARRIERS = (
    ["AA"] * 12
    + ["DL"] * 12
    + ["aa", "DL ", " X", "07", "9F", "", 'Q"1', "Q,2", "É", "𝔸"]
)
_AIRPORTS = ["HUB"] * 6 + ["AAA", "BBB", "CCC", "DDD", "hub", "HUB ", "Ž", ""]
_DAYS = [
    date(2024, 12, 30) + timedelta(n)
    for n in (0, 1, 2, 3, 4, 12, 33, 34, 61, 93, 94, 368)
]
_TIMES = [
    1,
    29,
    30,
    31,
    59,
    100,
    130,
    600,
    630,
    631,
    1200,
    2329,
    2330,
    2359,
    2400,
    None,
]
_DELAYS = [
    -76,
    -61,
    -60,
    -15,
    -1,
    0,
    0,
    3,
    14,
    15,
    15,
    16,
    30,
    179,
    180,
    300,
    315,
    2000,
    None,
]
_FLAGS = [0] * 24 + [1, 1, 2, -1, None]
_VALID_NUMBERS = [
    "",
    "",
    "0.00",
    "-4.00",
    "15.00",
    "120.00",
    " 12.00 ",
    "+7",
    "1.2E2",
    ".5",
    "5.",
]
_INVALID_NUMBERS = "abc|NaN|inf|-Infinity|NULL|12..5|1e999|1d|0x10|\t3|-".split("|")
_MONTHS = ["1", "2"] * 20 + [
    "03",
    " 2 ",
    "+4",
    "13",
    "0",
    "Feb",
    "1.0",
    "99999999999",
    "",
    "  ",
]
_WORDS = [
    "",
    "x",
    "0555",
    " padded ",
    "a, b",
    'say "hi"',
    '"',
    '""',
    ",",
    "Žluť",
    "𝔸𝔹",
    "\\",
    "#1",
]
_EVENT_TYPES = (
    ["departed"] * 4 + ["arrived"] * 3 + ["cancelled", "diverted", "ARRIVED", None]
)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write every table in ``TABLE_SCHEMAS`` to ``data_dir``."""
    rng = random.Random(seed)
    flights = _with_duplicates(rng, [_random_flight(rng) for _ in range(2500)])
    records = [_random_text_record(rng) for _ in range(2500)]
    sparse_records = [
        {k: v for k, v in record.items() if rng.random() > 0.02} for record in records
    ]
    tables = {
        "flights": flights,
        "flight_corrections": _with_duplicates(
            rng, [_random_correction(rng, i) for i in range(300)]
        ),
        "flight_messages": _with_duplicates(
            rng, [_random_message(rng, i) for i in range(900)]
        ),
        "ontime_lines": _random_ontime_lines(rng),
        "extract_lines": _random_extract_lines(rng),
        "curated_strings": [*sparse_records, {}],
        "curated_lines": [
            {"line": _maybe_corrupt_line(rng, [r[name] for name in CURATED_COLUMNS])}
            for r in records
        ],
        "carriers": [{CARRIER: "AA", "carrier_name": 'A "1", Ltd.'}, {CARRIER: "ZZ"}],
        "airports": [
            {"airport_code": "HUB", "airport_name": "Hub, Intl.", "state_abr": "QA"},
            {"airport_code": "AAA"},
        ],
    }
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_flight(rng: random.Random) -> dict:
    fl_date = rng.choice(_DAYS)
    carrier = rng.choice(_CARRIERS)
    has_causes = rng.random() < 0.6 and carrier not in ("DL", "07")
    return {
        "month": rng.choice([fl_date.month] * 20 + [7]),
        CARRIER: carrier,
        "fl_date": fl_date,
        "op_carrier_fl_num": rng.choice([1, 1, 1, 2, 2**40]),
        "origin": rng.choice(_AIRPORTS),
        "dest": rng.choice(_AIRPORTS),
        "tail_num": rng.choice(
            ["N1", "N1", "N2", "n1", "", None, f"N{rng.randrange(40)}"]
        ),
        "crs_dep_time": rng.choice(_TIMES),
        "crs_elapsed_time": rng.choice([45, 200, None]),
        "distance": rng.choice([100, 900, None]),
        "cancellation_code": rng.choice(["A", "B", "C", "D", "a", "B ", None]),
        "dep_delay": rng.choice(
            _DELAYS if fl_date in _DAYS[1:4] else [*_DELAYS[:9], None]
        ),
        "arr_delay": rng.choice(_DELAYS),
        **{flag: None if carrier == "9F" else rng.choice(_FLAGS) for flag in FLAGS},
        **{
            cause: rng.choice([0, 0, 0, 5, 10, -5, None])
            for cause in CAUSES
            if has_causes
        },
    }


def _random_correction(rng: random.Random, correction_id: int) -> dict:
    return {
        **_random_flight(rng),
        "correction_id": correction_id,
        "filed_at": at(rng.randrange(3)),
        "change_type": rng.choice(
            ["upsert"] * 4 + ["delete", "delete", "UPSERT", "review", None]
        ),
        "remark": rng.choice([None, "two\nlines"]),
    }


def _random_message(rng: random.Random, message_id: int) -> dict:
    epsilon = timedelta(microseconds=1)
    event_time = at(15 * rng.randrange(200)) + rng.choice([0, 0, 0, 1, -1]) * epsilon
    lag = (
        timedelta(hours=rng.choice([0, 0, 0, 2, 50]))
        + rng.choice([0, 0, 1, -1]) * epsilon
    )
    flight = _random_flight(rng)
    return {
        **{name: flight[name] for name in FLIGHT_KEY},
        "message_id": message_id,
        "event_time": event_time,
        "sent_at": rng.choice([event_time + lag] * 3 + [at(3000)]),
        "event_type": rng.choice(_EVENT_TYPES),
        "delay_minutes": rng.choice(_DELAYS),
    }


def _random_text_record(rng: random.Random) -> dict[str, str]:
    def sample_number(valid_values: list[str]) -> str:
        return rng.choice(
            valid_values if rng.random() < 0.97 else [*_INVALID_NUMBERS, " "]
        )

    return {
        **{name: rng.choice(_WORDS) for name in RAW_COLUMNS},
        **{
            name: sample_number(_VALID_NUMBERS)
            for name in ("dep_delay", "arr_delay", *CAUSES)
        },
        **{
            flag: sample_number(["0.00"] * 30 + ["1.00", "1", "2", "0.5", "-0", ""])
            for flag in FLAGS
        },
        "month": rng.choice(_MONTHS),
        CARRIER: rng.choice(_CARRIERS),
    }


def _random_csv_fields(rng: random.Random, columns: list[str]) -> list[str]:
    record = _random_text_record(rng)
    return [_format_csv_field(rng, record[name]) for name in columns]


def _format_csv_field(rng: random.Random, value: str) -> str:
    if '"' in value or "," in value or rng.random() < 0.05:
        return '"' + value.replace('"', '""') + '"'
    return value


def _maybe_corrupt_line(rng: random.Random, fields: list[str]) -> str:
    variants = [
        fields[: rng.randrange(len(fields))],
        fields[:-1],
        [*fields, "x" * 20_000],
        ["  "],
    ]
    return ",".join(fields if rng.random() < 0.94 else rng.choice(variants))


def _to_numbered_lines(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in reversed(list(enumerate(lines, start=1)))
    ]


def _random_ontime_lines(rng: random.Random) -> list[dict]:
    files = {"header only.csv": [HEADER], "notes.txt": ["not, a, download"]}
    for name in (
        "202501.csv",
        "202502 a+b=100%.csv",
        "202503 [1].csv",
        "202503.csv.bak",
    ):
        lines = [
            _maybe_corrupt_line(rng, _random_csv_fields(rng, list(RAW_COLUMNS)))
            for _ in range(800)
        ]
        lines += [
            HEADER,
            HEADER + ",",
            HEADER.replace("YEAR", "2025"),
            "YEAR,MONTH",
            "," * 26,
        ]
        rng.shuffle(lines)
        files[name] = [HEADER, *lines]
    return _to_numbered_lines(files)


def _random_extract_lines(rng: random.Random) -> list[dict]:
    files = {}
    for n_columns in (1, 5, 11, 20, 27):
        columns = rng.sample(RAW_COLUMNS, n_columns)
        header = ",".join(
            rng.choice([name, name.upper(), f'"{name.title()}"']) for name in columns
        )
        lines = [",".join(_random_csv_fields(rng, columns)) for _ in range(60)]
        files[f"extract {n_columns}.csv"] = [
            header,
            *lines[:30],
            header,
            "",
            " ",
            *lines[30:],
        ]
    return _to_numbered_lines(files)
