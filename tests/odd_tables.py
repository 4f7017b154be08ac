"""Small synthetic input tables with edge cases and deliberately corrupted rows.

Readings are generated in bursts that span the time boundaries the code splits on: minutes, blocks,
hours, midnights, month ends, the Unix epoch and the hour skipped by daylight saving time.
"""

import math
import random
from datetime import date, datetime, timedelta

from potsync.schemas import KINDS
from tests import rows
from tests.rows import OTHER_SERVER, SERVER, at

# Includes plant codes that need escaping in a partition path or that look numeric.
_PLANTS = [
    rows.plant("AAA", min_ym=202403),
    rows.plant(
        "É/%",
        tag_layout="lettered",
        anodes=24,
        default_from_ts=at("2024-02-29 23:59:50"),
    ),
    rows.plant("007", default_to_ts=at("2024-08-13 12:00")),
    rows.plant("UPT"),
    rows.plant("NIL"),
]
_POTS = [
    ("AAA", 1101),
    ("AAA", 2102),
    ("É/%", 1101),
    ("É/%", 2102),
    ("007", 1101),
    ("UPT", 1101),
]
_BURST_START_TIMES = [
    "1969-12-31 23:59:52",
    "2023-12-31 23:59:55",
    "2024-02-26 06:09:50",
    "2024-02-29 23:59:45",
    "2024-03-04 23:59:57",
    "2024-03-10 02:29:50",
    "2024-03-12 10:59:48",
    "2024-05-31 23:59:40",
    "2024-07-04 12:00:00",
    "2024-08-10 23:59:54",
    "2024-08-12 23:59:50",
    "2024-08-14 23:59:52",
]
# Indices of the bursts already loaded into the wide table for each pot.
_LOADED_BURSTS_BY_POT = {
    ("AAA", 1101): [5, 7, 8],
    ("AAA", 2102): [2, 3],
    ("AAA", None): [4, 9],
    ("É/%", 1101): [4, 6, 7, 9],
    ("UPT", 1101): [8, 11],
    ("OLD", 1101): [1],
    ("", 7): [6],
}
_STEP_SECONDS = [1] * 24 + [2, 5, 6, 59, 60, 61, 62, 299, 301]
_MICROSECOND_OFFSETS = [0, 0, 0, 1, 250_000, 999_999]
_ARRIVAL_DELAY_SECONDS = [0.5] * 20 + [
    -30,
    3_600,
    3_600.000001,
    86_400,
    86_400.000001,
    20 * 86_400,
]
_EDGE_CASE_NUMBERS = [
    None,
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.5,
    8.0,
]
_EDGE_CASE_STRINGS = [
    None,
    "",
    "I/O Timeout",
    " i/o timeout ",
    "ÉCHEC",
    "\tShutdown",
    "note " * 2_000,
]
_EXPORT_LINES = [
    "tag\tts\tnumval\tstrval",
    "",
    " ",
    "T\t2024-03-10 02:30:00\t1.5\t",
    "T\t2024-03-10 02:30:00\t1.5\t",
    "T\t2024-02-29T23:59:59.123456Z\t-1e-3\tnote",
    "T\t0001-01-01 00:00:00\t\t",
    ' \t2024-03-05 07:08:09Z\t+7\t"',
    "T\t2023-02-29 00:00:00\t1\t",
    "T\t2024-03-05 24:00:00\t1\t",
    "T\t2024-03-05 07:08:60\t1\t",
    "T\t2024-03-05 07:08:09.1234567\t1\t",
    "T\t2024-03-05\tx\t",
    "T\t2024-03-05 07:08:09\t1e999\t",
    "T\t2024-03-05 07:08:09\tNaN\t",
    "T\t2024-03-05 07:08:09\t1,5\t",
    "T\t2024-03-05 07:08:09\t1.\t",
    "T\t2024-03-05 07:08:09\t1d\t",
    "T\t2024-03-05 07:08:09\t١\t",
    "T\t2024-03-05 07:08:09\t1\n\t",
    "\tbad\tbad\t",
    "T\t2024-03-05 07:08:09\t1",
    "T\t2024-03-05 07:08:09\t1\t\t",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    wide_rows = [
        row
        for pot, bursts in _LOADED_BURSTS_BY_POT.items()
        for row in _generate_pot_seconds(rng, *pot, bursts)
    ]
    wide_rows += [
        rows.second("2024-03-04 23:59:59", 2102, v=4.0),
        rows.second("2024-08-10 23:59:56", ym=202405, v=4.0),
    ]
    return {
        "plants": _PLANTS,
        "tag_listing": _listing(),
        "readings": readings,
        "pot_seconds": wide_rows,
        "staged_seconds": _generate_staged_seconds(rng, wide_rows),
        "tag_archive": _generate_archive_rows(rng, readings),
        "batch_tags": _make_batch_tags(),
        "extract_requests": _generate_requests(rng),
        "export_lines": [
            {"file_name": name, "line": line} for name in "ab" for line in _EXPORT_LINES
        ],
    }


def _get_plant_config(code: str) -> dict:
    return next(
        (plant for plant in _PLANTS if plant["plant"] == code), rows.plant(code)
    )


def _get_pot_tags(code: str, pot: int) -> list[tuple[str, str]]:
    """Return a pot's (kind, tag) pairs, with two tags for anode 3 and none for anode 4."""
    config = _get_plant_config(code)
    tags_by_kind = {
        kind: rows.tag(kind, pot, code, config["tag_layout"]) for kind in KINDS
    }
    pot_tags = [
        (kind, tags_by_kind[kind])
        for kind in rows.get_tag_kinds(config["anodes"])
        if kind != "iano04"
    ]
    return [*pot_tags, ("iano03", tags_by_kind["iano03"].replace(".PV", ".OLD"))]


def _listing() -> list[dict]:
    lines = [
        (code, SERVER + name)
        for code, pot in _POTS
        for _, name in _get_pot_tags(code, pot)
    ]
    voltage_tag = rows.tag("v")
    invalid_tags = [
        voltage_tag + " ",
        voltage_tag.lower(),
        voltage_tag.replace("1101", "11a1"),
        voltage_tag.replace("1101", "١١٠١"),
        voltage_tag.replace("1101", "-101"),
        voltage_tag.replace("EL", "E\U0001f525"),
        rows.tag("iano21"),
        rows.tag("iano00"),
        rows.tag("v", plant="UPT"),
    ]
    lines += [("AAA", SERVER + name) for name in [voltage_tag, *invalid_tags]]
    lines += [("AAA", path) for path in ("", "# comment", OTHER_SERVER + voltage_tag)]
    lines += [("OLD", SERVER + rows.tag("v", plant="OLD"))]
    return [{"list_plant": code, "path": path} for code, path in lines]


def _generate_timestamps(
    rng: random.Random, burst_index: int, count: int
) -> list[datetime]:
    timestamps = [at(_BURST_START_TIMES[burst_index])]
    for _ in range(count - 1):
        timestamps.append(timestamps[-1] + timedelta(seconds=rng.choice(_STEP_SECONDS)))
    return timestamps


def _generate_value(
    rng: random.Random, kind: str, edge_case_rate: float
) -> float | None:
    """Generate values in multiples of 1/64 so sums and ties do not depend on summation order."""
    if rng.random() < edge_case_rate:
        return rng.choice(_EDGE_CASE_NUMBERS)
    base_values = {
        "v": rng.choice([4, 4, 9, 30]),
        "i": 320,
        "iano02": rng.choice([2, 16]),
    }
    return base_values.get(kind, 16) + rng.randrange(-32, 32) / 64


def _generate_readings(rng: random.Random) -> list[dict]:
    active_kinds = ("v", "i", "iano01", "iano03", "iano24")
    tags = [
        (kind, name)
        for pot in _POTS
        for kind, name in _get_pot_tags(*pot)
        if kind in active_kinds
    ]
    tags += [("v", name) for name in ("", "FILTER.FLOW", rows.tag("v") + " ")]
    records = []
    for kind, name in tags:
        for burst_index in rng.sample(
            range(len(_BURST_START_TIMES)), len(_BURST_START_TIMES) - 2
        ):
            numval, strval = 4.0, None
            for ts in _generate_timestamps(rng, burst_index, 16):
                for _ in range(rng.choice([1, 1, 1, 2, 3])):
                    if rng.random() < 0.35:
                        numval = _generate_value(rng, kind, 0.3)
                        strval = rng.choice(_EDGE_CASE_STRINGS)
                    event_ts = ts + timedelta(
                        microseconds=rng.choice(_MICROSECOND_OFFSETS)
                    )
                    arrival_ts = event_ts + timedelta(
                        seconds=rng.choice(_ARRIVAL_DELAY_SECONDS)
                    )
                    records.append(
                        rows.make_reading(
                            name, event_ts, numval, strval=strval, landed_at=arrival_ts
                        )
                    )
    for row in records:
        row["seq"] = rng.choice(
            [row["seq"], -row["seq"], rng.randrange(-(2**63), 2**63)]
        )
    records[-1]["seq"], records[-2]["seq"] = -(2**63), 2**63 - 1
    records += rng.choices(records, k=300)
    rng.shuffle(records)
    return records


def _generate_pot_seconds(
    rng: random.Random, code: str, pot: int | None, bursts: list[int]
) -> list[dict]:
    records = []
    plant_kinds = rows.get_tag_kinds(_get_plant_config(code)["anodes"])
    for burst_index in bursts:
        for ts in _generate_timestamps(rng, burst_index, 40):
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                kinds = rng.choices([plant_kinds, KINDS, []], [30, 1, 1])[0]
                values = {kind: _generate_value(rng, kind, 0.02) for kind in kinds}
                frozen_values = {"iano05": 16.1} if kinds else {}
                records.append(rows.second(ts, pot, code, **(values | frozen_values)))
    return records + rng.choices(records, k=5)


def _generate_staged_seconds(rng: random.Random, wide_rows: list[dict]) -> list[dict]:
    new_rows = _generate_pot_seconds(rng, "007", 1101, [3]) + _generate_pot_seconds(
        rng, "AAA", None, [5]
    )
    sampled_rows = rng.choices(wide_rows + new_rows, k=400)
    staged_rows = [
        {**row, "append_id": rng.choice([n, -n]), "v": _generate_value(rng, "v", 0.3)}
        for n, row in enumerate(sampled_rows)
    ]
    return staged_rows + staged_rows[:30]


def _generate_archive_rows(rng: random.Random, readings: list[dict]) -> list[dict]:
    cutoff_ts = at("2024-03-10 02:30")
    eligible_rows = [
        row for row in readings if row["ts"] < cutoff_ts and "IMFC" not in row["tag"]
    ]
    sampled_rows = rng.choices(eligible_rows, k=900)
    return [
        rows.make_archive_row(row["tag"], row["ts"], _generate_value(rng, "v", 0.5))
        for row in sampled_rows
    ]


def _make_batch_tags() -> list[dict]:
    entries = [
        (rows.tag("v"), SERVER, date(2020, 1, 1), "5s"),
        (rows.tag("v"), SERVER, date(2020, 1, 1), "5s"),
        (rows.tag("v"), SERVER, date(2024, 5, 1), "5s"),
        (rows.tag("v"), OTHER_SERVER, date(2024, 2, 26), "13m"),
        (rows.tag("i"), SERVER, date(2024, 2, 25), "011s"),
        (rows.tag("i", 2102), SERVER, date(2023, 1, 1), "999999h"),
        (rows.tag("iano01"), SERVER, None, "1m"),
        ("", "", date(2024, 1, 1), "1h"),
        ("NEVER.READ", SERVER, date(2030, 1, 1), "1s"),
        *(
            ("FILTER.FLOW", SERVER, date(1960, 1, 1), interval)
            for interval in (None, "0s", "5s\n", "5 S")
        ),
    ]
    return [
        dict(zip(("tag", "server", "creationdate", "sample_interval"), row))
        for row in entries
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    windows = [
        ("AAA", 1101, datetime.min, datetime.max),
        ("AAA", 1101, at("1900-01-01"), at("2024-08-15")),
        ("AAA", 2102, at("2024-08-15"), at("2024-08-16")),
        ("AAA", None, at("2024-03-01"), at("2024-04-01")),
        (None, 1101, at("2024-03-01"), at("2024-04-01")),
        ("AAA", 1101, None, at("2024-04-01")),
        ("AAA", 1101, at("2024-03-01"), None),
        ("AAA", 9999, at("2024-03-01"), at("2024-04-01")),
    ]
    for _ in range(60):
        lead_seconds = rng.choice([0, -3.25, 5, 86_400, 3 * 86_400, 64 * 86_400])
        start = at(rng.choice(_BURST_START_TIMES)) - timedelta(seconds=lead_seconds)
        duration = timedelta(seconds=rng.choice([-5, 0, 0.5, 5, 86_400, 70 * 86_400]))
        windows.append((*rng.choice(_POTS), start, start + duration))
    columns = ("request_id", "plant", "pot", "start_time", "end_time")
    return [
        dict(zip(columns, (n, *window)))
        for n, window in enumerate(windows + windows[-3:])
    ]
