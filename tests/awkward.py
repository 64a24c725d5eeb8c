"""Generate a small dataset of edge cases and dirty data. All content, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow.parquet as pq

from airtally.schemas import READING_COLUMNS
from airtally.sources.datasets import TABLE_SCHEMAS
from tests.builders import (
    INF,
    NAN,
    make_arrow_table,
    at,
    make_api_entry,
    page,
    reading,
    site,
)

SENSOR_IDS = (1, 2, 3, 4, 5, 6, 9999, 10000, -7, 2**40)
EXTRACT_IDS = ("ex_1", "007", "a/b=c d", "ex_ü", "unrequested")

# Time series starting here cross a leap day, the backfill range boundaries, a year boundary and the Unix epoch.
RECORD_STARTS = tuple(
    datetime(*day, tzinfo=UTC)
    for day in (
        (2016, 2, 24),
        (2025, 7, 18),
        (2015, 12, 29),
        (2025, 6, 20),
        (1969, 12, 30),
    )
)
EDGE_CASE_VALUES = (None, NAN, INF, -INF, 0.0, -0.0, -999.0, -0.1, 900.0, 35.0)
EDGE_CASE_UNITS = (
    None,
    "",
    " µg/m³ ",
    "μg/m³",
    'µg/m³, "dry"',
    "back\\slash",
    "two\nlines",
    "#ppm",
    '"',
)
EDGE_CASE_TIMES = (
    None,
    "",
    "unknown",
    "2024",
    "2016-02-30T01:00:00Z",
    "2016-03-01T01:00:00",
    "2016-03-01T25:00:00-08:00",
)
EDGE_CASE_FIELDS = (
    "",
    "n/a",
    "NaN",
    " 5",
    "1e3",
    "+7",
    "5.",
    "1d",
    "0x10",
    "99999999999999999999",
    *EDGE_CASE_TIMES[2:],
)
EDGE_CASE_BODIES = (
    None,
    "",
    "null",
    "[]",
    "7",
    "{}",
    "<html>",
    '{"results":null}',
    '{"results":[]} x',
    '[{"results":[]}]',
)


def write_dataset(output_dir: str, seed: int) -> None:
    """Generate all tables and write each one to a Parquet file in ``output_dir``."""
    rng = Random(seed)
    readings = list(_generate_readings(rng))
    tables = {
        "hourly": [
            row | {"ingest_seq": seq}
            for seq, row in enumerate(rng.sample(readings, len(readings)))
        ],
        "staged_hourly": _add_duplicates(rng, _generate_staged_rows(rng, readings)),
        "measurements": _add_duplicates(rng, _generate_measurements(rng)),
        "csv_lines": list(_generate_csv_lines(rng, readings)),
        "api_pages": _add_fetch_metadata(
            rng, [*_generate_reading_pages(rng), *_generate_site_pages(rng)]
        ),
        "catalog_pages": _add_fetch_metadata(rng, list(_generate_catalog_pages(rng))),
        "locations": _add_duplicates(
            rng, (_generate_site(rng, site_id) for site_id in range(90))
        ),
        "sensor_list": _add_duplicates(
            rng,
            ({"sensor_id": sensor_id} for sensor_id in (*SENSOR_IDS[1:], 11, 12, 12)),
        ),
        "job_ledger": _add_duplicates(rng, _generate_job_runs(rng)),
        "extract_requests": [
            ("ex_1", "air", "ca", "2016-03-01T00:00:00Z", "2016-03-05", at(1)),
            (
                "007",
                "air",
                "ca",
                "2016-03-01T20:00:00-08:00",
                "2016-03-05T10:00:00",
                at(1),
            ),
            ("a/b=c d", "air", "c/a", None, "2016-02-30", at(0)),
            ("ex_ü", "air", "ca", "soon", None, at(2)),
            ("nothing_staged", "air", "ca", None, None, at(3)),
        ],
        "region_boxes": [
            ("ca", 32.5, 42.0, -124.5, -114.0),
            ("town", 35.0, 35.01, -120.01, -120.0),
            ("world", -90.0, 90.0, -180.0, 180.0),
            ("zero", -1.0, 1.0, -1.0, 1.0),
            ("inverted", 42.0, 32.5, -114.0, -124.5),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rng.sample(rows, len(rows))),
            f"{output_dir}/{name}.parquet",
        )


def _maybe_replace(
    rng: Random, value: object, replacements: tuple, probability: float = 0.03
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _add_duplicates(rng: Random, rows: Iterator[dict]) -> list[dict]:
    return [row for row in rows for _ in range(_maybe_replace(rng, 1, (2, 3), 0.1))]


def _corrupt_row(rng: Random, row: dict) -> dict:
    edge_cases = {
        "value": EDGE_CASE_VALUES,
        "units": EDGE_CASE_UNITS,
        "pollutant": (None, "PM25", "o3", ""),
    }
    edge_cases |= {
        "datetime_from_local": EDGE_CASE_TIMES,
        "datetime_to_local": EDGE_CASE_TIMES,
        "datetime_to_utc": (None, at(-9e4)),
    }
    edge_cases |= {"coverage_pct": (None, NAN, INF, -INF, 75.0, 74.9, 130.0)}
    return {
        name: _maybe_replace(rng, value, edge_cases.get(name, (None,)), 0.015)
        for name, value in row.items()
    }


def _generate_readings(rng: Random) -> Iterator[dict]:
    for sensor_id in SENSOR_IDS:
        for start in (RECORD_STARTS[0], rng.choice(RECORD_STARTS[1:])):
            start += timedelta(minutes=30 if sensor_id == 5 else 0)
            value, repeats_left = 10.0, 0
            for _ in range(rng.choice((1, 30, 330, 400))):
                start += timedelta(
                    hours=_maybe_replace(
                        rng, 1, (0, 0.25, 0.75, 2, 3, 4, 5, 30), 0.02 * (sensor_id != 2)
                    )
                )
                repeats_left = (
                    repeats_left - 1
                    if repeats_left
                    else _maybe_replace(rng, 0, (4, 5, 6, 9), 0.02)
                )
                if sensor_id == 3:
                    value = 35.0
                elif not repeats_left:
                    value = round(rng.uniform(5, 15) + 35 * (start.day % 7 < 3), 1)
                pollutant = "pm10" if sensor_id == 2 else "pm25"
                for copy_index in range(_maybe_replace(rng, 1, (2, 4), 0.1)):
                    yield _corrupt_row(
                        rng,
                        reading(
                            sensor_id,
                            start,
                            value + copy_index // 2,
                            pollutant=pollutant,
                        ),
                    )


def _generate_staged_rows(rng: Random, existing_rows: list[dict]) -> Iterator[dict]:
    new_rows = [
        reading(rng.choice((1, 4, 11)), at(rng.randrange(200) / 2), rng.uniform(0, 60))
        for _ in range(400)
    ]
    for seq, row in enumerate(
        rng.sample(rng.choices(existing_rows, k=500) + new_rows, 900)
    ):
        yield _corrupt_row(rng, row) | {
            "ingest_seq": seq,
            "extract_id": rng.choice(EXTRACT_IDS),
            "staged_at": at(0),
        }


def _generate_measurements(rng: Random) -> Iterator[dict]:
    for _ in range(600):
        start = datetime(2025, 6, 30, tzinfo=UTC) + timedelta(
            minutes=5 * rng.randrange(600)
        )
        row = _corrupt_row(
            rng,
            reading(
                1,
                start + timedelta(microseconds=_maybe_replace(rng, 0, (1,))),
                rng.randrange(3),
            ),
        )
        delay = timedelta(hours=_maybe_replace(rng, 1.1, (0.5, 3, 40, 900), 0.3))
        yield row | {
            "sensor_id": rng.choice((1, 1, 2, 3)),
            "received_at": start + delay,
        }


def _generate_csv_lines(rng: Random, readings: list[dict]) -> Iterator[tuple]:
    def to_csv_line(fields: list) -> str:
        csv.writer(buffer := io.StringIO()).writerow(
            f.isoformat() if isinstance(f, datetime) else f for f in fields
        )
        return buffer.getvalue().removesuffix("\r\n").replace("\n", " ")

    columns_by_file = {
        "standard.csv": READING_COLUMNS,
        "sub/reversed.csv": READING_COLUMNS[::-1],
        "_narrow.csv": ("value", "Sensor_ID", "datetime_to_utc"),
        "clean.csv": ("sensor_id", "datetime_from_utc", "datetime_to_local", "remark"),
        "headless.csv": (),
    }
    for file_name, columns in columns_by_file.items():
        header = to_csv_line(list(columns))
        yield file_name, 1, header
        for line_no, row in enumerate(rng.sample(readings, 120), 2):
            fields = [row.get(name) for name in columns or READING_COLUMNS]
            if file_name == "clean.csv":
                yield file_name, line_no, to_csv_line(fields)
                continue
            line = to_csv_line(
                [_maybe_replace(rng, field, EDGE_CASE_FIELDS) for field in fields]
            )
            yield file_name, line_no, _maybe_replace(
                rng, line, ("", " ", header, line + ",x", line.rpartition(",")[0]), 0.1
            )
    yield "header_only.csv", 1, ",".join(READING_COLUMNS)
    yield "blank.csv", 1, ""
    yield "no_first_line.csv", 2, "1,2"


def _inject_missing_fields(rng: Random, record: object) -> object:
    """Return the JSON record with random keys dropped or set to null, including in nested objects."""
    if not isinstance(record, dict):
        return record
    return {
        key: _maybe_replace(rng, _inject_missing_fields(rng, value), (None,))
        for key, value in record.items()
        if rng.random() > 0.03
    }


def _generate_reading_pages(rng: Random) -> Iterator[dict]:
    def make_dirty_entry() -> dict | None:
        start = rng.choice(RECORD_STARTS) + timedelta(hours=rng.randrange(300, 500))
        entry = make_api_entry(
            start,
            rng.choice((0, -1, 7, 12.5, 1e-7)),
            _maybe_replace(rng, "µg/m³", EDGE_CASE_UNITS, 0.2),
        )
        entry["period"]["datetimeFrom"]["utc"] = _maybe_replace(
            rng, entry["period"]["datetimeFrom"]["utc"], EDGE_CASE_TIMES, 0.1
        )
        return _maybe_replace(
            rng,
            _inject_missing_fields(rng, entry | {"unknown": [{"results": 1}]}),
            ({}, None),
        )

    for extract_id in EXTRACT_IDS[:4]:
        for sensor_id in (*SENSOR_IDS, 11, None):
            endpoint, last_page = _maybe_replace(
                rng, "hours", ("measurements",), 0.15
            ), rng.randrange(1, 6)
            for page_number in range(
                _maybe_replace(rng, 1, (0, 2), 0.1), last_page + rng.randrange(3)
            ):
                for _ in range(_maybe_replace(rng, 1, (0, 2, 2, 3), 0.25)):
                    results = [
                        make_dirty_entry()
                        for _ in range(
                            0 if page_number == last_page else rng.randrange(1, 9)
                        )
                    ]
                    yield _inject_response_faults(
                        rng,
                        page(
                            sensor_id,
                            page_number,
                            *results,
                            extract_id=extract_id,
                            endpoint=endpoint,
                        ),
                    )
    yield from (
        page(1, page_number, make_dirty_entry(), extract_id="long")
        for page_number in range(1, 103)
    )


def _generate_site_pages(rng: Random) -> Iterator[dict]:
    def make_site_entry() -> dict:
        row = _generate_site(rng, rng.randrange(60, 120))
        row["datetimeLast"] = row.pop("datetime_last")
        return _inject_missing_fields(
            rng, json.loads(json.dumps(row), parse_constant=lambda _: None)
        )

    for page_number in range(1, 9):
        yield _inject_response_faults(
            rng,
            page(
                None,
                page_number,
                *(make_site_entry() for _ in range(12)),
                endpoint="locations",
            ),
        )


def _generate_catalog_pages(rng: Random) -> Iterator[dict]:
    for page_number in range(1, 13):
        text_fields = ("code", "name", "displayName", "units", "description")
        records = (
            {"id": rng.randrange(6)}
            | {key: rng.choice(EDGE_CASE_UNITS) for key in text_fields}
            for _ in range(5)
        )
        endpoint = ("countries", "parameters")[page_number % 2]
        yield _inject_response_faults(
            rng,
            page(
                None,
                page_number,
                *(_inject_missing_fields(rng, record) for record in records),
                endpoint=endpoint,
            ),
        )


def _inject_response_faults(rng: Random, response: dict) -> dict:
    body = _maybe_replace(
        rng,
        response["body"],
        (response["body"][:-1], response["body"][:30], *EDGE_CASE_BODIES),
        0.12,
    )
    return response | {
        "body": body,
        "status": _maybe_replace(rng, 200, (None, 204, 404, 429, 500), 0.08),
    }


def _add_fetch_metadata(rng: Random, pages: list[dict]) -> list[dict]:
    return [
        row
        | {
            "response_id": response_id,
            "fetched_at": at(0) + timedelta(seconds=rng.randrange(600) / 2),
        }
        | {
            "rate_limit": _maybe_replace(rng, 60, (None,), 0.2),
            "rate_remaining": _maybe_replace(rng, response_id % 60, (None,), 0.2),
        }
        for response_id, row in enumerate(rng.sample(pages, len(pages)))
    ]


def _generate_site(rng: Random, site_id: int) -> dict:
    # Cluster sites at a grid cell corner, on the antimeridian and near a pole.
    lat, lon = rng.choice([(35.0, -120.0)] * 4 + [(-17.0, 180.0), (89.98, 10.0)])
    jitter = rng.choice((0, 0.0007, 0.0007, 0.03))
    lat = lat + rng.gauss(0, jitter)
    lon = (lon + rng.gauss(0, jitter) + 180) % 360 - 180
    edge_case_coords = (
        (0.0, 0.5),
        (None, lon),
        (lat, NAN),
        (INF, lon),
        (lon, lat),
        (32.5, -114.0),
        (42.0, -124.5),
    )
    pollutants = ("pm25", "pm25", "pm25", "pm10", "PM25", "pm25 ", None)
    sensors = [
        (rng.choice((*SENSOR_IDS, 11, 100 + site_id, None)), rng.choice(pollutants))
        for _ in range(rng.randrange(4))
    ]
    last_seen = rng.choice(
        (
            "2025-07-25T00:00:00Z",
            "2025-07-24T17:00:00-07:00",
            "2025-07-24T23:59:59Z",
            *EDGE_CASE_TIMES[:4],
        )
    )
    row = site(
        site_id,
        *_maybe_replace(rng, (lat, lon), edge_case_coords, 0.15),
        *sensors,
        datetime_last={"utc": last_seen},
    )
    row["country"] = {"code": _maybe_replace(rng, "US", ("us", "MX", None), 0.2)}
    return {
        name: value if name == "id" else _maybe_replace(rng, value, (None,))
        for name, value in row.items()
    }


def _generate_job_runs(rng: Random) -> Iterator[dict]:
    statuses = ("RUNNING", "RUNNING", "SUCCESS", "SUCCESS", "FAILED", "running")
    for _ in range(120):
        start = at(days=rng.randrange(90))
        run = {
            "job_id": f"job_{start:%Y%m%d_%H%M%S}",
            "job_name": rng.choice("aabé"),
            "start_time": start,
        }
        for status in rng.choices(statuses, k=rng.randint(1, 3)):
            source_start = at(days=5 * rng.randrange(-40, 40))
            details = {
                "end_time": start
                + timedelta(seconds=rng.choice((-5, 0, 0.5, 60, 60, 86400, 4e6))),
                "notes": rng.choice(("", "Z", "a", "é")),
                "error_message": rng.choice((None, "two\nlines")),
                "rows_inserted": rng.randrange(3),
                "source_start_time": source_start,
                "source_end_time": source_start
                + timedelta(days=rng.choice((-1, 0, 1, 5, 5, 10, 70))),
            }
            yield run | {"status": status} | {
                name: _maybe_replace(rng, v, (None,), 0.25)
                for name, v in details.items()
            }
