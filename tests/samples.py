"""Builders for small test inputs. All reviews, IDs and malformed messages are synthetic."""

import json
import math
import random
import uuid
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starmill.schemas import REVIEW_FIELDS, TABLES

NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
HEADER = "\t".join(REVIEW_FIELDS)
ABSENT = object()


def fields(**changes) -> dict:
    """Return the 15 string fields of a valid review with ``changes`` applied, omitting any set to ``ABSENT``."""
    defaults = [
        "US",
        "C1",
        "R1",
        "P1",
        "F1",
        "Lamp",
        "Home",
        "5",
        "1",
        "2",
        "N",
        "Y",
        "Good",
        "Very bright",
        "2024-02-29",
    ]
    merged = dict(zip(REVIEW_FIELDS, defaults)) | changes
    return {name: value for name, value in merged.items() if value is not ABSENT}


def review(**changes) -> dict:
    """Build a row of the reviews table."""
    typed_fields = {
        "star_rating": 5,
        "helpful_votes": 1,
        "total_votes": 2,
        "review_date": date(2024, 2, 29),
    }
    row = fields() | typed_fields | changes
    return {"review_length": len(row["review_body"] or "")} | row


def value(**changes) -> bytes:
    return json.dumps(fields(**changes)).encode()


def line(**changes) -> str:
    return "\t".join(fields(**changes).values())


def message(
    msg_value: bytes | None, offset: int, partition: int = 0, minutes: float = 0
) -> dict:
    msg_time = NOON + timedelta(minutes=minutes)
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": msg_time,
        "msg_value": msg_value,
    }


def messages(*values: bytes | None, first_offset: int = 0) -> list[dict]:
    return [
        message(msg_value, offset)
        for offset, msg_value in enumerate(values, first_offset)
    ]


def make_line_records(file_name: str, *lines: str, first: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": i, "line_text": text}
        for i, text in enumerate(lines, first)
    ]


def prediction(
    run_id: int, label: float, predicted: float, probability=None, raw=()
) -> dict:
    return dict(
        zip(
            TABLES["run_predictions"].names,
            (run_id, label, predicted, probability, raw),
        )
    )


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table]))


def create_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLES[table])


def add_parquet_file(directory: Path, table: str, rows: list[dict]) -> str:
    """Atomically add a Parquet file to ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(table, rows), directory / f".{file_name}")
    (directory / f".{file_name}").rename(directory / file_name)
    return str(directory)


def write_export(path: Path, *lines: str) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in lines).encode())
    return str(path)


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all six tables, each as a directory of Parquet files with rows in random order."""
    rng = random.Random(7)
    builders = {
        "reviews": _generate_edge_case_reviews,
        "review_messages": _generate_edge_case_messages,
        "review_lines": _generate_edge_case_lines,
        "training_runs": _generate_edge_case_runs,
        "run_predictions": _awkward_predictions,
        "run_metrics": _generate_edge_case_metrics,
    }
    for table, build in builders.items():
        rows = build(rng)
        rng.shuffle(rows)
        for part in range(3):
            add_parquet_file(output_dir / f"{table}.parquet", table, rows[part::3])


IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "10",
    "9",
    '"q"',
    "x,y",
    "\\",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH DIGIT FIVE}",
]
FLAGS = ["Y", "Y", "N", "y", " Y ", "Yes", "", "#", "null"]
TEXTS = [
    "",
    " ",
    "one",
    "two  words",
    "a\N{NO-BREAK SPACE}b c",
    "e\N{COMBINING ACUTE ACCENT}",
    'a "b',
    "long " * 900,
]
NUMBERS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "5",
    "0",
    "-1",
    "4.7",
    ".5",
    " 5 ",
    "",
    "five",
    "1e2",
    "2147483648",
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "2020-12-31",
    "1970-01-01",
    "2020-1-1",
    "2020-01-01 10:00",
    "soon",
]


def _generate_edge_case_fields(dice: random.Random) -> dict:
    return {
        "review_id": dice.choice([*IDS, *["hot"] * 20, *map(str, range(30))]),
        "product_id": dice.choice([*IDS, *["hot"] * 6]),
        "customer_id": dice.choice(IDS),
        "product_category": dice.choice(["Home", "Home", "home", "Home ", ""]),
        **{name: dice.choice(FLAGS) for name in ("vine", "verified_purchase")},
        **{name: dice.choice(TEXTS) for name in ("review_headline", "review_body")},
        **{
            name: dice.choice(NUMBERS)
            for name in ("star_rating", "helpful_votes", "total_votes")
        },
        "review_date": dice.choice(DATES),
    }


def _generate_edge_case_reviews(dice: random.Random) -> list[dict]:
    nullable_fields = [
        name
        for name in REVIEW_FIELDS
        if name not in ("review_id", "product_id", "review_body")
    ]
    rows = []
    for _ in range(300):
        row = _generate_edge_case_fields(dice) | {
            "star_rating": dice.choice([1, 2, 4, 5, 5, 5, 0, -3, 10]),
            "helpful_votes": dice.choice([0, 0, 1, 7, -2, 2**31 - 1]),
            "total_votes": dice.choice([0, 1, 3, -1, 2**31 - 1]),
            "review_date": dice.choice(
                [
                    date(1970, 1, 1),
                    date(2020, 12, 31),
                    date(2021, 1, 1),
                    date(999, 5, 5),
                ]
            ),
        }
        row["review_body"] += dice.choice(["", "\tx\r\ny\x0b", "\x0c\n"])
        row["vine"] += dice.choice(["", "", "\t", "\r\n", "\r"])
        rows.append(review(**row | dict.fromkeys(dice.sample(nullable_fields, 2))))
    return rows + rows[:20] + [rows[0]] * 150


def _generate_edge_case_messages(dice: random.Random) -> list[dict]:
    payloads = [None, b"", b"{}", b"null", b"7", b"ping", b"\xff\xfe"]
    payloads += [value()[:-9], b"[" + value() + b"]", value() + b"x"]
    for _ in range(250):
        corrupt_fields = {
            dice.choice(REVIEW_FIELDS): dice.choice([None, ABSENT, 3, 4.5, True]),
            "extra": {"review_id": "x"},
        }
        payloads.append(value(**_generate_edge_case_fields(dice) | corrupt_fields))
    payloads += payloads[:40] + [value(review_id="hot")] * 100
    dice.shuffle(payloads)
    return [
        message(
            msg_value,
            i * 3 + (i % 3) * 2**32,
            partition=i % 3,
            minutes=dice.choice([0, 60, i * 4, i * 4]),
        )
        for i, msg_value in enumerate(payloads)
    ]


def _generate_edge_case_lines(dice: random.Random) -> list[dict]:
    headers = {
        "plain.tsv": REVIEW_FIELDS,
        "with space/reversed \N{LATIN SMALL LETTER E WITH ACUTE}.tsv": REVIEW_FIELDS[
            ::-1
        ],
        "repeated name.tsv": (*REVIEW_FIELDS, "note", "review_id"),
        "capital.tsv": ("Marketplace", *REVIEW_FIELDS[1:]),
        "": tuple(name for name in REVIEW_FIELDS if name != "review_body"),
    }
    rows = make_line_records("only header.tsv", HEADER) + make_line_records(
        "blank header.tsv", "", "", "one", "a\tb"
    )
    for file_index, (file_name, columns) in enumerate(headers.items()):
        header = "\t".join(columns)
        lines = [header, header, "", " \t ", "a,b,c"]
        for _ in range(40):
            text = "\t".join(
                fields(**_generate_edge_case_fields(dice)).get(name, "?")
                for name in columns
            )
            lines += dice.choice(
                [
                    [text],
                    [text],
                    [text, text],
                    [f"\x1c {text}\t\r"],
                    [text[:20]],
                    [f"{text}\tx"],
                ]
            )
        rows += make_line_records(file_name, *lines, first=file_index * 7 - 3)
    return rows


def _generate_edge_case_runs(dice: random.Random) -> list[dict]:
    return [
        {
            "run_id": run,
            "session_id": run % 4,
            "model_name": f"model {run}",
            "started_at": NOON + timedelta(run % 3),
        }
        for run in range(1, 15)
    ]


def _awkward_predictions(dice: random.Random) -> list[dict]:
    def generate_scores() -> list:
        choices = [
            0.0,
            -0.0,
            0.25,
            0.25,
            0.5,
            dice.random(),
            1e-300,
            math.inf,
            -math.inf,
            math.nan,
            None,
        ]
        return dice.choices(choices, k=dice.choice([5, 5, 5, 0, 3, 7]))

    labels = [0.0, 1.0, 2.0, 4.0, 4.0, -1.0, 2.5, 7.0]
    rows = [
        prediction(
            run,
            dice.choice(labels),
            dice.choice(labels),
            dice.choice([None, generate_scores()]),
            generate_scores(),
        )
        for run in [1] * 200 + [2, 3, 4, 6, 99] * 30
    ]
    duplicate_run_rows = [row | {"run_id": 5} for row in rows if row["run_id"] == 1]
    return (
        rows
        + duplicate_run_rows
        + [prediction(7, 3.0, 3.0, [0.2] * 5)] * 4
        + [prediction(8, 9.0, 9.0)]
    )


def _generate_edge_case_metrics(dice: random.Random) -> list[dict]:
    return [
        {
            "run_id": dice.randrange(1, 17),
            "metric_name": dice.choice(
                ["f1_score", "accuracy", "auc_roc", "F1_score", "recall"]
            ),
            "metric_value": dice.choice([0.5, 0.5, 0.5 + 1e-12, 0.0, math.nan]),
            "logged_at": NOON + timedelta(dice.randrange(3)),
        }
        for _ in range(200)
    ]
