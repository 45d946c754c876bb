"""Small claim tables covering edge cases. All data, including malformed lines, is synthetic.

The loss depends most on cat1, then on cat2 and cont1. All remaining variation is noise.
"""

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lossloom.schema import CATEGORICAL, CLAIM_COLUMNS, CONTINUOUS, WIDE_CATEGORICAL

# Codes that differ only in case, whitespace or Unicode form, that sort differently in UTF-16, or
# that have special meaning in SQL or CSV.
EDGE_CASE_CODES = [
    "A",
    "a",
    " A",
    "A ",
    "",
    "\uff21",
    "\u00e9",
    "e\u0301",
    "\U0001f697",
    "\uffee",
]
EDGE_CASE_CODES += ["it's", 'say "no"', "a\\b", "a,b", "${name}", "null", "007"]

# The Monday before daylight saving time starts in North America.
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
NARROW_FEATURES = ["cat1", "cat2", "cat3", "cat4", "cat116", "cont1", "cont2", "cont3"]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_CLAIM_FIELDS = {"id": pa.int64()} | dict.fromkeys(CATEGORICAL, pa.string())
_CLAIM_FIELDS |= dict.fromkeys(CONTINUOUS, pa.float64())
_TABLE_SCHEMAS = {
    "claims_train": _CLAIM_FIELDS | {"loss": pa.float64()},
    "claims_test": _CLAIM_FIELDS,
    "claim_feed": {
        "message_id": pa.int64(),
        "id": pa.int64(),
        "sent_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        **_CLAIM_FIELDS,
    },
    "claim_settlements": {
        "settlement_id": pa.int64(),
        "id": pa.int64(),
        "desk": pa.string(),
        "estimate": pa.float64(),
        "loss": pa.float64(),
        "settled_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    },
    "claim_csv_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_no": pa.int32(),
        "line_text": pa.string(),
    },
    "lineitem": {
        "key": pa.int64(),
        "unit price": pa.float64(),
        "flag": pa.string(),
        "t": _TIMESTAMP_TYPE,
    },
}


def table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), pa.schema(_TABLE_SCHEMAS[name]))


def append_table_file(data_dir: Path, name: str, rows: Sequence[Mapping]) -> str:
    """Append rows to the named table as a new Parquet file and return the table's path."""
    path = data_dir / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(name, rows), path / f"{len(list(path.iterdir()))}.parquet")
    return str(path)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every table as two Parquet files. Omitted tables are written empty."""
    for name in _TABLE_SCHEMAS:
        for file_index in range(2):
            append_table_file(
                data_dir, name, rows_by_table.get(name, [])[file_index::2]
            )
    return str(data_dir)


def make_narrow_claims(spark: SparkSession, name: str) -> DataFrame:
    """Create a DataFrame of edge-case claims with only a few features, so models fit quickly."""
    columns = [
        column
        for column in ("id", *NARROW_FEATURES, "loss")
        if column in _TABLE_SCHEMAS[name]
    ]
    return spark.createDataFrame(table(name, EDGE_CASE_ROWS[name]).select(columns))


def csv_line(
    claim: Mapping, columns: Sequence[str] = CLAIM_COLUMNS, **options: int
) -> str:
    """Serialize a claim as one CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", **options).writerow(
        claim.get(name) for name in columns
    )
    return buffer.getvalue()


def _generate_features(rng: Random, new_codes: Sequence[str] = ()) -> dict:
    features = {name: rng.choice("AAAB") for name in CATEGORICAL}
    features |= {name: f"W{rng.randrange(60)}" for name in WIDE_CATEGORICAL}
    features |= {name: rng.randrange(50) / 50 for name in CONTINUOUS}
    rare_code = rng.choice([None, "note " * 700, *(f"K{i}" for i in range(40))])
    return features | {
        "cat1": rng.choice("ABC"),
        "cat2": rng.choice(["A", "B", None]),
        "cat3": rng.choice([*EDGE_CASE_CODES, *new_codes, None]),
        "cat4": None,
        "cat5": "A",
        "cat116": rng.choice(["HOT", rare_code, f"T{rng.randrange(5000)}"]),
        "cont2": rng.choice([None, nan, inf, -inf, 0.0, -0.0, 0.25, rng.random()]),
        "cont3": None,
        "cont4": 0.1,
    }


def _generate_loss(rng: Random, claim: Mapping) -> float | None:
    if rng.random() < 0.06:
        return rng.choice([None, nan, inf, 0.0, -50.0, 800.0, 800.0, 800.0, 800.0])
    category_effect = {"A": 1000, "B": 6000, "C": 3000}[claim["cat1"]] + 1500 * (
        claim["cat2"] is None
    )
    return round(category_effect + 1000 * claim["cont1"] + rng.gauss(0, 50), 2)


def _generate_timestamps(rng: Random) -> tuple[datetime | None, datetime]:
    """Generate an event time and an arrival time, with frequent ties and some very late arrivals."""
    event_time = START_TIME + timedelta(days=5 * rng.randrange(14))
    event_time += timedelta(microseconds=rng.choice([0, 0, 1, -1, 1_500_000]))
    delay = timedelta(hours=rng.choice([0, 1, 24, 25, 5000]))
    return None if rng.random() < 0.08 else event_time, event_time + delay


def _generate_feed(rng: Random, test_claims: Sequence[dict]) -> list[dict]:
    messages = []
    for message_id in rng.sample(range(1000), 160):
        claim = rng.choice(test_claims[:50])
        payload = rng.choice(
            [
                claim,
                claim | {"cat116": "CORRECTED"},
                claim | {"cont2": rng.choice([None, nan, 0.0, -0.0])},
                claim
                | _generate_features(rng, ["FED", "fed"])
                | {"cat4": rng.choice(["", None])},
                _generate_features(rng, ["FED"])
                | {"id": rng.choice([None, 901, 902, 903, 904])},
            ]
        )
        sent_at, received_at = _generate_timestamps(rng)
        messages.append(
            payload
            | {"message_id": message_id, "sent_at": sent_at, "received_at": received_at}
        )
    return messages


def _generate_settlements(rng: Random, claims: Sequence[dict]) -> list[dict]:
    settlements = []
    for settlement_id in rng.sample(range(1000), 240):
        claim, (settled_at, received_at) = rng.choice(claims), _generate_timestamps(rng)
        settlements.append(
            {
                "settlement_id": settlement_id,
                "id": (
                    rng.choice([None, 901, 999]) if rng.random() < 0.1 else claim["id"]
                ),
                "desk": rng.choice(["north", "north", "North", "south", "", None]),
                "estimate": rng.choice([None, nan, 0.0, 800.0, *range(500, 8000, 500)]),
                "loss": _generate_loss(rng, claim),
                "settled_at": settled_at,
                "received_at": received_at,
            }
        )
    flat_rate = {
        "desk": "flat",
        "estimate": 0.3,
        "loss": 0.1,
        "received_at": START_TIME,
    }
    return settlements + [flat_rate | {"settlement_id": 1000 + i} for i in range(3)]


def _generate_csv_lines(claims: Sequence[dict]) -> list[dict]:
    header = ",".join(CLAIM_COLUMNS)
    valid_claim = claims[0] | {"id": 7, "cont2": 0.5, "loss": 9.5}
    ids = ["", "x1", "-4", "+4", " 4", "\u0664", "2147483648", "9" * 18, "9" * 19]
    losses = [
        "n/a",
        "1,000",
        "1e3",
        "1e999",
        ".5",
        "5.",
        ".",
        " 1",
        "1d",
        "0x1",
        "-0",
        "NaN",
        "",
    ]
    edge_case_lines = [csv_line(valid_claim | {"id": cell}) for cell in ids]
    edge_case_lines += [csv_line(valid_claim | {"loss": cell}) for cell in losses]
    edge_case_lines += [
        csv_line(valid_claim)[:90],
        csv_line(valid_claim) + ",extra",
        header,
        "",
        "\r",
        "\r\r",
        " ",
    ]
    for cell in ('"open', 'in"side', '"closed"late', ' "padded"', '""', '""""'):
        edge_case_lines.append(
            csv_line(valid_claim | {"cat6": "CELL"}).replace("CELL", cell)
        )
    quoted_lines = (
        csv_line(claim, quoting=csv.QUOTE_ALL) + "\r" for claim in claims[60:90]
    )
    files = {
        "plain.csv": [header, *map(csv_line, claims[:60] + claims[:5])],
        "Plain.csv": [
            header,
            csv_line(valid_claim | {"cat7": 12, "cont1": None, "loss": 800}),
        ],
        "windows.csv": [f"\ufeff{header}\r", *quoted_lines, "\r"],
        "broken.csv": [header, *edge_case_lines],
        "empty.csv": [header],
    }
    lines = [
        (name, *line) for name, texts in files.items() for line in enumerate(texts, 1)
    ]
    return [
        dict(zip(_TABLE_SCHEMAS["claim_csv_lines"], (line_id, *line)))
        for line_id, line in enumerate(lines)
    ]


def _generate_edge_case_rows() -> dict[str, list[dict]]:
    rng = Random(7)

    def add_duplicates_and_shuffle(rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + rows[::9] + rows[1:2] * 6
        return rng.sample(rows_with_duplicates, len(rows_with_duplicates))

    ids = [-1_000_004, -3, 0, 2**62, *rng.sample(range(1000, 2**40), 700)]
    train = [{"id": claim_id} | _generate_features(rng) for claim_id in ids[:560]]
    train = [claim | {"loss": _generate_loss(rng, claim)} for claim in train]
    test = [
        {"id": claim_id} | _generate_features(rng, ["NEW"]) for claim_id in ids[555:]
    ]
    lineitem_rows = [
        {
            "key": 2**53 + rng.randrange(40),
            "unit price": rng.choice([None, nan, 0.0, -0.0, 0.1 + 0.2, 0.3]),
            "flag": rng.choice([*EDGE_CASE_CODES, None]),
            "t": _generate_timestamps(rng)[0],
        }
        for _ in range(200)
    ]
    return {
        "claims_train": add_duplicates_and_shuffle(train),
        "claims_test": test,
        "claim_feed": add_duplicates_and_shuffle(_generate_feed(rng, test)),
        "claim_settlements": add_duplicates_and_shuffle(
            _generate_settlements(rng, test[:70] + train[:15])
        ),
        "claim_csv_lines": _generate_csv_lines(train),
        "lineitem": lineitem_rows,
    }


EDGE_CASE_ROWS = _generate_edge_case_rows()
