"""Small synthetic input tables with the skew and data quality problems found in real data.

One resource holds a third of the charges, one row has hundreds of duplicates, one charge is restated repeatedly,
every nullable column has nulls, and names contain commas, quotes, leading or trailing spaces and non-ASCII text.
"""

import csv
import io
import random

from spendloom.schema import COST_COLUMNS
from tests.builders import charge, day, timestamp_at_hour, update

PLANNED_TEAMS = [
    "atlas",
    'north, "east"',
    "café",
    "開発",
    "\U0001f680 launch",
    "\uff21",
    "idle plan",
]
TEAMS = [*PLANNED_TEAMS[:-1], " atlas", "ATLAS ", "cafe\u0301", "rogue", ""]
CATEGORIES = ["Compute", "Storage", "Queue"]
NAMES = ["vm-1", "shared-gateway", "x" * 1200, 'disk "old", 2']


def generate_tables() -> dict[str, list[tuple]]:
    """Generate all nine input tables from a fixed seed."""
    rng = random.Random(7)
    files = _generate_files(rng)
    return {
        "cost_data": _generate_costs(rng),
        "cost_updates": _generate_updates(rng),
        "cost_files": [
            (file_id, f"export-{file_id % 3}.csv", timestamp_at_hour(file_id // 4))
            for file_id in range(1, 9)
        ],
        "cost_file_lines": [
            (file_id, line_no, line)
            for file_id, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
            if line is not None
        ],
        "base_rates": [
            (team, category, rng.choice([0.0, 40.0, 950.5, 9000.0, 61234.0]))
            for team in PLANNED_TEAMS
            for category in CATEGORIES[:2]
        ],
        "team_growth": [
            (team, round(rng.uniform(-0.5, 0.6), 3)) for team in PLANNED_TEAMS
        ],
        "month_factors": [
            (month, round(rng.uniform(0.8, 1.3), 3)) for month in range(1, 13)
        ],
        "weekday_factors": list(enumerate([1.02, 1.07, 1.05, 1.04, 0.99, 0.65, 0.6])),
        "planned_events": _generate_events(rng),
    }


def _inject_nulls(rng: random.Random, row: tuple, keep: int = 0) -> tuple:
    return (
        *row[:keep],
        *(None if rng.random() < 0.02 else value for value in row[keep:]),
    )


def _generate_costs(rng: random.Random) -> list[tuple]:
    rows = []
    for team in TEAMS:
        for name in rng.sample(NAMES, 2):
            category = rng.choice(CATEGORIES)
            base_cost = rng.choice([8, 290, 700])
            base_utilization = rng.choice([12, 39, 82])
            resized_on = rng.randint(150, 300)
            for date in range(
                rng.choice([-120, 150, 250]), rng.choice([280, 326, 326])
            ):
                spike_factor = rng.choice([4, 9]) if rng.random() < 0.03 else 1
                cost = round(
                    base_cost
                    * rng.uniform(0.8, 1.2)
                    * spike_factor
                    * (2 if date > resized_on else 1),
                    2,
                )
                utilization = (
                    rng.choice([-1, 255])
                    if rng.random() < 0.01
                    else base_utilization + rng.randint(-9, 9)
                )
                rows += [
                    charge(cost, date, team, category, name, utilization)
                ] * rng.choice([0, *[1] * 30, 2])
    rows += [
        charge(round(rng.lognormvariate(4, 1.2), 2), rng.randint(200, 325))
        for _ in range(len(rows) // 2)
    ]
    rows = [_inject_nulls(rng, row) for row in rows]
    rows += [charge(12.5, 300, "rogue", name="copied")] * 400
    rows += [charge(75.0, date, "flat fee") for date in range(250, 326)] + [
        charge(75.01, 326, "flat fee")
    ]
    rows += [charge(None, date, "no costs") for date in (290, 320)] + [
        charge(-0.3, 320, "one credit")
    ]
    rows += [
        charge(50.0, 40, "nets out"),
        charge(-50.0, 41, "nets out"),
        charge(9.0, 70, "nets out"),
    ]
    rows += [
        charge(7.0, 310, quarter="q4", month=13, is_weekend=True),
        charge(5.0, 311, quarter="Q5"),
    ]
    rows += [charge(-5.0, 311, "rogue", quarter="Q5"), (None,) * len(COST_COLUMNS)]
    rng.shuffle(rows)
    return rows


def _generate_updates(rng: random.Random) -> list[tuple]:
    ids = iter(rng.sample(range(1, 2000), 1000))
    rows = [
        update(
            next(ids),
            rng.randint(0, 1800) / 2,
            round(rng.lognormvariate(5, 1.5) - 20, 2),
            rng.choice([rng.randint(280, 372), rng.randint(100, 372)]),
            rng.choice(TEAMS[:7]),
            rng.choice(CATEGORIES),
            rng.choice(NAMES[:2]),
            rng.randint(-1, 101),
        )
        for _ in range(400)
    ]
    rows += [
        update(next(ids), rng.randint(0, 5), rng.choice([10.0, 10.0, 11.0, None]), 300)
        for _ in range(200)
    ]
    rows += [
        update(next(ids), 3, 13.0, 300, "rogue", name="copied"),
        update(next(ids), 3, 5.0, 311),
    ]
    rows = [_inject_nulls(rng, row, keep=2) for row in rows]
    rows += rng.choices(rows, k=40) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows


def _generate_events(rng: random.Random) -> list[tuple]:
    events = []
    for _ in range(60):
        start = rng.randint(-130, 380)
        end = (
            day("2099-12-31")
            if rng.random() < 0.05
            else day(start + rng.randint(-3, 12))
        )
        scope = rng.choice([None, *TEAMS[:5]]), rng.choice([None, *CATEGORIES])
        events.append((day(start), end, *scope, round(rng.uniform(0.5, 6), 2)))
    return [(event_id, *event) for event_id, event in enumerate(events + events[:3])]


def _generate_files(rng: random.Random) -> dict[int, list[str | None]]:
    """Generate exports with corrupt lines. File 7 has no header, 8 is empty and 9 is missing from ``cost_files``."""
    columns = list(COST_COLUMNS)
    return {
        1: _export(rng, columns, 300),
        2: _export(rng, columns[::-1], 60, csv.QUOTE_ALL),
        3: _export(rng, ["zone", *columns, "quantity"], 60),
        4: _export(rng, [name for name in columns if name != "utilization"], 20),
        5: _export(rng, columns, 0),
        6: _export(rng, columns, 60),
        7: [None, *_export(rng, columns, 5)[1:]],
        9: _export(rng, columns, 30),
    }


def _export(
    rng: random.Random,
    header: list[str],
    num_records: int,
    quoting: int = csv.QUOTE_MINIMAL,
) -> list[str]:
    edge_cases = [
        "",
        "NA",
        "N/A",
        "NaN",
        "null",
        "1.005",
        "65.5",
        "-2.5E1",
        "1e999",
        "$4",
        " 7",
        "2025-04-31",
        "TRUE",
    ]

    def to_csv_line(values: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue()

    lines = [to_csv_line(header)]
    for _ in range(num_records):
        row = charge(
            round(rng.lognormvariate(6, 1), 4),
            rng.randint(0, 60),
            rng.choice(TEAMS[:3]),
            utilization=9,
        )
        values = dict(
            zip(COST_COLUMNS, row),
            resource_name=rng.choice(NAMES),
            zone="coast-1",
            quantity=3,
        )
        line = to_csv_line(
            [
                rng.choice(edge_cases) if rng.random() < 0.03 else values[name]
                for name in header
            ]
        )
        lines.append(
            rng.choice(
                [
                    *[line] * 30,
                    "",
                    line[: rng.randrange(len(line))],
                    f"{line},more",
                    lines[0],
                ]
            )
        )
    return lines
