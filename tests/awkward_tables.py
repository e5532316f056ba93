"""Small input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed numbers, dates and CSV text.
"""

import random
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from assayline.sources.inputs import SCHEMAS
from tests.support import make_arrow_table, parse_utc

EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        " ",
        ".",
        "--",
        "NaN",
        "1,204.50",
        "12d",
        "1f",
        "0x10",
        "1_000",
        "１２",
        "1e",
        "\t1",
        "1.5\n",
    ],
    *[
        "inf",
        "-Infinity",
        "+INF",
        "1e999",
        "0",
        "0.",
        "-3.5",
        " +1.50 ",
        ".5",
        "1e3",
        "1.5",
    ],
]
EDGE_CASE_DATES = [
    *[
        None,
        "",
        "2024-02-30",
        "2024-03",
        "20240301",
        "2024-3-1",
        "0000-01-01",
        "2024-03-01T00:00",
    ],
    " 2024-12-29 ",
]
EDGE_CASE_PERIODS = [
    None,
    "",
    "2019",
    "2019-13",
    "2019-00",
    "2019-Q2",
    "2019-01-01",
    "2019/01",
    " 2019-01",
    "0000-01",
]
COUNTRIES = ["VEN", "BRA", "ven", "VEN ", "", "ÅLD", "\U0001f6e2", None]
SERIES = ["MAIN", "PEG", "OLD1", "OLD2", "TWIN", "LOOP1", "main", " MAIN", None]


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables not given in ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name),
            output_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return str(output_dir)


def _make_catalog() -> list[tuple]:
    entries = [
        ("MAIN", "VEN", "primario_oficial", "gap", None),
        ("TWIN", "VEN", "primario_oficial", "repeat", None),
        ("PEG", "VEN", "unheard_of", "repeat", None),
        ("OLD1", "BRA", "mercado", None, "OLD2"),
        ("OLD2", "BRA", "secundario", "Repeat", "MAIN"),
        ("LOOP1", None, "mercado", "gap", "LOOP2"),
    ]
    edges = [
        ("LOOP2", "LOOP1"),
        ("SELF", "SELF"),
        ("INTO_LOOP", "LOOP1"),
        ("LOST", "main"),
        ("BEFORE_LOST", "LOST"),
    ]
    edges += [
        (f"STEP{step}", f"STEP{step + 1}" if step < 69 else "OLD1")
        for step in range(70)
    ]
    entries += [
        (series, None, "mercado", None, successor) for series, successor in edges
    ]
    return [
        (
            series,
            country,
            f"wire{len(series) % 2}",
            f"https://rates.example/{series}",
            tier,
            policy,
            successor,
        )
        for series, country, tier, policy, successor in entries
    ]


def _make_downloads(rng: random.Random) -> list[tuple]:
    bodies = [None, "", " \r\n\n", "\ufeff", "DAY,RATE", "DAY,RATE\n \n"]
    bodies += ["<html>\n<p>Try later</p>", '\ufeff\n"a,b",,c \n']
    bodies += [
        "d,v\n2025-01-02,1\n2025-01-02,1",
        "d,v\n2025-01-02,.\n2025-01-02,7",
        "d,v\n2025-01-02,.",
        "d,v\n,.",
    ]
    headers = [
        "DAY,RATE",
        "\ufeffDAY,RATE",
        '"DAY","RATE"',
        "day,RATE",
        "DAY,RATE,status",
        "2024-01-01,5",
    ]
    for _ in range(70):
        field_format = rng.choice(["{}", "{}", '"{}"'])
        newline = rng.choice(["\n", "\r\n"])
        lines = [rng.choice(headers)]
        for offset in rng.sample(range(20), rng.randint(1, 12)):
            edge_case = rng.choice(
                [
                    text
                    for text in EDGE_CASE_NUMBERS
                    if text is not None and "\n" not in text
                ]
            )
            fields = [
                date(2024, 12, 24) + timedelta(offset),
                edge_case if rng.random() < 0.3 else rng.randint(1, 3),
                "x",
            ]
            lines += [
                ",".join(
                    map(field_format.format, fields[: rng.choice([1, 2, 2, 2, 2, 3])])
                )
            ] + ["  "] * (offset == 3)
        bodies.append(newline.join(lines) + rng.choice(["", newline]))
    timestamps = [
        parse_utc(text)
        for text in (
            "2026-03-31T23:59:59",
            "2026-04-01T00:00",
            "2026-04-09T12:00",
            "2026-06-01T01:00",
        )
    ]
    ids = rng.sample(range(-5, 500), len(bodies))
    return [
        (
            download_id,
            (
                rng.choice(["MAIN", "MAIN", "MAIN", "PEG", "OLD1", "main"])
                if index > 11
                else "MAIN"
            ),
            f"https://rates.example/export?try={index}",
            rng.choice(timestamps),
            rng.choice([200] * 9 + [399, 400, 503, None]) if index > 11 else 200,
            body,
        )
        for index, (download_id, body) in enumerate(zip(ids, bodies))
    ]


def _make_feed(rng: random.Random) -> list[tuple]:
    quotes = []
    for series in SERIES:
        for offset in [*range(0, 600, 13), *range(440, 470)]:
            day, n_copies = date(2023, 10, 1) + timedelta(offset), rng.choice(
                [0, 1, 1, 1, 2, 3]
            )
            rates = (
                ["2.50", "2.5"]
                if series == "PEG"
                else ["10", "10", "10.0", "11", "19.99", "20", "100"]
            )
            quotes += [(series, day, rng.choice(rates)) for _ in range(n_copies)]
    quotes += [
        ("MAIN", date(2025, 1, 3), rng.choice(["10", "11", "11"])) for _ in range(400)
    ]
    quotes += [("STEP0", date(1, 1, day), "4") for day in (1, 9)] + [
        ("STEP1", date(1969, 12, 30), "4")
    ]
    rows = []
    for line_id, (series, day, rate) in zip(
        rng.sample(range(-100, 10_000), len(quotes)), quotes
    ):
        received_at = parse_utc(str(max(day, date(1969, 12, 1)))) + timedelta(
            hours=rng.choice([0, 0, 23, 24, 96, 192, 1000])
        )
        date_text = rng.choice(EDGE_CASE_DATES) if rng.random() < 0.03 else str(day)
        value_text = (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.1 and series != "PEG"
            else rate
        )
        rows += [(line_id, series, date_text, value_text, received_at)] * rng.choice(
            [1] * 9 + [3]
        )
    rows += [(20_000, "TWIN", "2025-01-02", "12", parse_utc("2025-01-02T00:00"))] * 300
    rng.shuffle(rows)
    return rows


def _make_stored_rates(rng: random.Random) -> list[tuple]:
    def make_row(series: str, offset: int, rate: float) -> tuple:
        loaded_at = parse_utc(rng.choice(["2026-02-01", "2027-01-01"]))
        return (
            series,
            date(2024, 12, 20) + timedelta(offset),
            rate,
            "wire",
            loaded_at,
            "",
            "primario_oficial",
            False,
        )

    rows = [make_row("SOUND", offset, 1.0 + offset) for offset in range(12, 20)] + [
        make_row("LATE", 13, 1.0)
    ]
    rows += [
        make_row("WIDE", 0, 1.0),
        make_row("WIDE", 1, 100.0),
        make_row("NAN", 0, nan),
        make_row("INF", 0, inf),
        ("VOID", *[None] * 7),
    ]
    rates = [10.0] * 8 + [11.0, 0.0, -1.0, nan]
    for _ in range(300):
        series, *values = make_row(
            rng.choice(SERIES[:3]), rng.randrange(25), rng.choice(rates)
        )
        values[-1] = rng.random() < 0.1
        rows.append(
            (
                series,
                *[
                    None if series != "PEG" and rng.random() < 0.08 else value
                    for value in values
                ],
            )
        )
    return rows


def _records(
    rng: random.Random, countries: list[str | None], months: range, fraction: float
) -> list[tuple]:
    keys = [
        (country, f"{month // 12}-{month % 12 + 1:02d}")
        for country in countries
        for month in months
    ]
    keys = [
        key
        for key in keys
        if rng.random() < fraction
        for _ in range(rng.choice([1, 1, 1, 2, 5]))
    ]
    keys += [(rng.choice(countries), period) for period in EDGE_CASE_PERIODS * 3] + [
        ("VEN", "2025-06")
    ] * int(fraction * 600)
    timestamps = [
        parse_utc(text)
        for text in (
            "2024-01-10",
            "2024-06-30T23:59:59",
            "2024-07-01",
            "2025-12-01",
            "2026-07-01",
        )
    ]
    records = []
    for record_id, (country, period) in zip(
        rng.sample(range(-100, 100_000), len(keys)), keys
    ):
        typical_value = rng.choice(
            ["900", "900", "1000", "1100.5", "20000", "20000.001"][
                : 2 if country == "" else None
            ]
        )
        value = rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.25 else typical_value
        unit = rng.choice(["TBPD"] * 20 + ["BPD", "tbpd", "TBPD ", "M3D", None])
        name = rng.choice(["Name", "name", None])
        source = rng.choice(["desk"] * 20 + [None])
        record = (
            record_id,
            period,
            country,
            name,
            value,
            unit,
            rng.choice(timestamps),
            source,
        )
        records += [record] * rng.choice([1] * 9 + [2])
    rng.shuffle(records)
    return records


def _make_edge_case_records() -> list[tuple]:
    histories = {
        "ANCIENT": [("0001-01", "1"), ("0001-03", None), ("0002-01", "3")],
        "FUTURE": [("9999-11", "1"), ("9999-12", "2")],
        "BLANK": [("2020-01", None), ("2020-03", ".")],
        "FLAT": [(f"2008-{month:02d}", "0.1") for month in range(1, 13)]
        + [("2027-01", "0.1")],
        "DRY": [(f"2012-{month:02d}", "0") for month in range(1, 13)],
    }
    observations = [
        (country, *observation)
        for country, history in histories.items()
        for observation in history
    ]
    records = [
        (
            200_000 + index,
            period,
            country,
            "Edge",
            value,
            "BPD",
            parse_utc("2024-01-10"),
            "desk",
        )
        for index, (country, period, value) in enumerate(observations)
    ]
    return (
        records
        + [
            (
                300_000,
                "2020-02",
                "BRA",
                "Copy",
                "7",
                "TBPD",
                parse_utc("2024-01-10"),
                "desk",
            )
        ]
        * 500
    )


def _make_breaks(rng: random.Random) -> list[tuple]:
    periods = [
        "2001-01",
        "2019-01",
        "2019-01",
        "2020-02",
        "2020-07",
        "2025-06",
        "2030-01",
        *EDGE_CASE_PERIODS[:4],
    ]
    countries = [*COUNTRIES, "NOWHERE", "BLANK"]
    return [
        (
            break_id,
            rng.choice(countries),
            rng.choice(periods),
            rng.choice(["A", "B", None]),
            None,
        )
        for break_id in rng.sample(range(1000), 90)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table. The two largest are skewed by a hot key and a heavily duplicated row."""
    rng = random.Random(seed)
    return {
        "series_catalog": _make_catalog(),
        "rate_downloads": _make_downloads(rng),
        "rate_feed": _make_feed(rng),
        "bronze_exchange": _make_stored_rates(rng),
        "bronze_production": _records(
            rng, COUNTRIES, range(2018 * 12, 2026 * 12 + 6), 0.85
        )
        + _make_edge_case_records(),
        "production_revisions": _records(
            rng, ["VEN", "", "NEW", None], range(2023 * 12, 2026 * 12 + 8), 0.15
        ),
        "structural_breaks": _make_breaks(rng),
        "unit_factors": [("TBPD", 1000.0), ("BPD", 1.0), ("M3D", 6.2898)],
    }
