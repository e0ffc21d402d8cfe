"""Generators for small test tables with many edge-case values, ties and duplicates.

All data is synthetic, including the contact details and the malformed text.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, timestamp_at
from vigilake.schema import FIELDS, SEVERITIES
from vigilake.sources.tables import TABLE_SCHEMAS

VALID_VALUES = {
    "subject_id": ["SUB-00000", "SUB-00000", "SUB-00001", "SUB-00002"],
    "study_id": [
        *["TRL-KV204"] * 8,
        "trl-kv204",
        "TRL-KV204 ",
        "0047",
        "47",
        "NULL",
        "EXT/3 b",
        "ARM=2:50%",
        "it's+1",
    ],
    "adverse_event": [
        *["Nausea"] * 5,
        *["Rash"] * 4,
        "nausea ",
        "Nausia",
        "Nausiaa",
        "Übelkeit",
        'Pain, "sharp"',
        "Cough 😷",
        "Rash, ask a.b@site.example.org or +49 30 1234-567",
        "dob: 1980-02-03 DOB1990-01-01",
        "a@b.c_d@e.f",
    ],
    "severity": list(SEVERITIES),
    "onset_date": [
        "2024-01-05",
        "2024-01-05",
        "2024-02-29",
        "0001-01-01",
        "1582-10-10",
    ],
    "report_date": [
        "2024-02-29",
        "2024-03-01",
        "2024-03-01",
        "2024-06-02",
        "9999-12-31",
    ],
}
_BLANK_VALUES = [None, None, "", " ", "\u00a0\x1f"]
_INVALID_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2024-1-5",
    "2024/02/29",
    "20240229",
    "29-02-2024",
    " 2024-02-29",
    "2024-02-29\n",
    "２０２４-02-29",
    "2024-04-01",
]
INVALID_VALUES = {
    "subject_id": [
        *_BLANK_VALUES,
        "sub-00001",
        " SUB-00001",
        "SUB-00001\n",
        "SUB-０0001",
        "SUB-1",
    ],
    "study_id": _BLANK_VALUES,
    "adverse_event": _BLANK_VALUES,
    "severity": [
        *_BLANK_VALUES,
        "severe",
        "Life-threatening",
        "ſevere",
        "BAD, 'X'",
        "%s",
    ],
    "onset_date": [*_BLANK_VALUES, *_INVALID_DATES],
    "report_date": [*_BLANK_VALUES, *_INVALID_DATES, "1999-12-31"],
}

# Includes timestamps within the same minute and on both sides of UTC day and month boundaries.
TIMESTAMPS = [
    timestamp_at(),
    timestamp_at(seconds=59.999999),
    timestamp_at(minutes=1),
    timestamp_at(minutes=10),
    timestamp_at(minutes=10, microseconds=1),
    timestamp_at(hours=-12),
    timestamp_at(hours=-12, microseconds=-1),
    timestamp_at(days=28),
    timestamp_at(days=29),
    timestamp_at(days=200),
    timestamp_at(days=209),
    timestamp_at(days=270),
    timestamp_at(days=300),
]
OBJECT_KEYS = [
    *(
        f"raw/adverse_events/{name}"
        for name in ("a.csv", "b c.csv", "site/d", "e%20.csv", "f.txt")
    ),
    "RAW/a.csv",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    quarantined = [
        _random_record(rng, 0.25)
        | _random_ingestion_timestamp(rng)
        | {"validation_error": rng.choice("abc")}
        for _ in range(200)
    ]
    quarantined += [
        dict.fromkeys(FIELDS)
        | _random_ingestion_timestamp(rng)
        | {"validation_error": "x, 'y'\n"}
    ]
    accepted = [
        _random_accepted_record(rng) | _random_ingestion_timestamp(rng)
        for _ in range(400)
    ]
    late_spike_overrides = {
        "adverse_event": "Sepsis",
        "ingestion_timestamp": TIMESTAMPS[-1],
    }
    accepted += [_random_accepted_record(rng) | late_spike_overrides for _ in range(30)]
    tables = {
        "raw_adverse_events": _random_delivery_lines(rng),
        "raw_files": [_random_upload(rng, file_id) for file_id in range(60)],
        "processed_history": _with_duplicates(rng, accepted),
        "quarantine_history": _with_duplicates(rng, quarantined),
        "quarantine_corrections": _with_duplicates(
            rng, [_random_correction(rng, n, quarantined[-60:]) for n in range(300)]
        ),
        "trigger_events": _with_duplicates(
            rng, [_random_notification(rng, event_id) for event_id in range(80)]
        ),
        "job_runs": [_random_job_run(rng, run_id) for run_id in range(25)],
    }
    return _write(output_dir, tables)


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, dict.fromkeys(TABLE_SCHEMAS, []))


def _write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_record(rng: random.Random, error_rate: float) -> dict:
    return {
        name: rng.choice(
            (INVALID_VALUES if rng.random() < error_rate else VALID_VALUES)[name]
        )
        for name in FIELDS
    }


def _random_accepted_record(rng: random.Random) -> dict:
    """Generate a record accepted by earlier validation rules, which allowed some malformed values but no missing ones."""
    return {
        name: value if value and value.strip() else "?"
        for name, value in _random_record(rng, 0.02).items()
    }


def _random_ingestion_timestamp(rng: random.Random) -> dict:
    return {"ingestion_timestamp": rng.choice(TIMESTAMPS)}


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _random_delivery_lines(rng: random.Random) -> list[dict]:
    files = [
        [_random_record(rng, rng.choice([0, 0.05, 0.3])) for _ in range(20)]
        for _ in range(20)
    ]
    first, second = files[0][:2]
    files += [files[0][::-1], files[0], [first, first, second], [first, second, second]]
    files += [
        [first | {"study_id": None, "adverse_event": "x"}],
        [first | {"study_id": "x", "adverse_event": None}],
    ]
    return [
        record
        | {"file_id": file_id, "line_no": line_no, "landed_at": rng.choice(TIMESTAMPS)}
        | {
            "outcome": rng.choice([None, "", "ONGOING"]),
            "patient_name": rng.choice([None, "Made Up"]),
        }
        for file_id, records in enumerate(files)
        for line_no, record in enumerate(records)
    ]


def _random_upload(rng: random.Random, file_id: int) -> dict:
    extra_columns = rng.choice(
        [[], [], ["Outcome"], ["name", "NAME", ""], [" severity"], ["severity"]]
    )
    columns = rng.sample(
        [*FIELDS, *extra_columns],
        len(FIELDS) + len(extra_columns) - (rng.random() < 0.1),
    )
    header = ",".join(rng.choice([name, name.upper(), f'"{name}"']) for name in columns)

    def format_csv_field(value: str | None) -> str:
        text = value or ""
        return '"' + text.replace('"', '\\"') + '"' if rng.random() < 0.3 else text

    def generate_csv_line() -> str:
        record = _random_record(rng, 0.05)
        full_line = ",".join(
            format_csv_field(record.get(name, rng.choice([None, " ", "x"])))
            for name in columns
        )
        return rng.choice(
            [
                *[full_line] * 12,
                full_line[:20],
                full_line + ",",
                full_line + ',x,"",y',
                "",
                "  ",
                "\t",
                ",,",
                header,
            ]
        )

    newline = rng.choice(["\n", "\r\n", "\r"])
    lines = [
        header,
        *(generate_csv_line() for _ in range(rng.choice([0, 1, 8, 8, 20]))),
    ]
    text = (
        rng.choice(["", "", "\ufeff", f" {newline}"])
        + newline.join(lines)
        + rng.choice(["", newline, newline * 2])
    )
    return {
        "file_id": file_id,
        "object_key": rng.choice(OBJECT_KEYS),
        "landed_at": rng.choice(TIMESTAMPS[:6]),
        "content": rng.choice([*[text] * 15, "", "\ufeff", text.replace(",", ";")]),
    }


def _random_correction(
    rng: random.Random, correction_id: int, quarantined: list[dict]
) -> dict:
    record = rng.choice([*quarantined, _random_record(rng, 0.3)])
    invalid_fields = [name for name in FIELDS if record[name] not in VALID_VALUES[name]]
    field = rng.choice([*FIELDS, *invalid_fields * 8])
    return record | {
        "correction_id": correction_id,
        "field_name": rng.choice([*[field] * 10, field.upper(), None]),
        "new_value": _random_record(rng, 0.15)[field],
        "corrected_at": rng.choice([*TIMESTAMPS[::3], timestamp_at(days=301)]),
    }


def _random_notification(rng: random.Random, event_id: int) -> dict:
    upload_event = {
        "source": "aws.s3",
        "detail-type": rng.choice([*["Object Created"] * 9, "Object Deleted"]),
        "detail": {
            "bucket": {"name": rng.choice([*["ae-raw-zone"] * 9, "other"])},
            "object": rng.choice(
                [
                    *(
                        {"key": key}
                        for key in [*OBJECT_KEYS, "raw/adverse_events/lost", None, 7]
                    ),
                    "text",
                ]
            ),
        },
    }
    job_state_event = {
        "detail": {
            "jobName": rng.choice(["ae-ingest", "AE-ingest"]),
            "state": rng.choice(["SUCCEEDED", "FAILED"]),
        },
        "detail-type": "Glue Job State Change",
        "source": "aws.glue",
    }
    event_json = json.dumps(
        rng.choice([upload_event, upload_event, upload_event, job_state_event])
    )
    payload = rng.choice(
        [
            *[event_json] * 15,
            None,
            "",
            event_json[:-1],
            f"{event_json} x",
            f"{event_json},{event_json}",
            f"[{event_json}]",
        ]
    )
    return {
        "event_id": event_id,
        "event_time": rng.choice(TIMESTAMPS[:8]),
        "payload": payload,
    }


def _random_job_run(rng: random.Random, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "object_key": rng.choice([*OBJECT_KEYS, None]),
        "started_at": rng.choice(TIMESTAMPS[:8]),
        "ended_at": rng.choice([None, timestamp_at(days=29), timestamp_at(days=30)]),
        "run_state": rng.choice(
            ["SUCCEEDED", "FAILED", "FAILED", "TIMEOUT", "STOPPED", "RUNNING"]
        ),
    }
