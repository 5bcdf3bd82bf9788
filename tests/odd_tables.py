"""Generate small edge-case tables for tests. All rows, including corrupt ones, are synthetic.

Values are sampled from short lists so that ties and values exactly on a threshold are common.
The data is skewed: one location and one exactly duplicated row each account for a large share
of the readings.
"""

import math
import random

from rainledger.schemas import DISTRICT_MONTHS, LOCATIONS, WEATHER
from tests.building import (
    WEATHER_HEADER,
    make_delivery,
    lines,
    month,
    place,
    make_reading,
)

DISTRICT_NAMES = [
    "Alder",
    "alder",
    "Alder ",
    " Birch, North",
    'Cedar "Bay"',
    "Dune - 2019-05",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "Elm\\[1]",
    "#Fir",
    "null",
    "",
    None,
]
LOCATION_IDS = [*range(-1, 20), 7_000_000_000_001, None]
BAD_DATES = [
    None,
    "",
    "2/29/2019",
    "2/30/2020",
    "13/1/2019",
    "0/1/2019",
    "5/0/2019",
    "2019-05-03",
    " 5/3/2019",
    "5/3/2019 ",
    "5/3/19",
    "005/3/2019",
    "5/3/02019",
    "5/3/0000",
    "5/3/-2019",
    "5/2019",
    "5/3/2019/1",
    "99999999999/3/2019",
    "\N{ARABIC-INDIC DIGIT FIVE}/3/2019",
    "####",
]
MISSING_VALUES = [None, None, math.nan, math.inf, -math.inf]
MEASURE_VALUES = {
    "temp_max": [-0.005, 25.0, 25.005, 30.0, 30.1, 35.0],
    "temp_min": [-4.0, 20.0, 31.0],
    "temp_mean": [-0.005, 29.9, 30.0, 30.1, 30.1, 30.115, 33.0, 33.0],
    "daylight_duration": [30000.0, 43000.0],
    "sunshine_duration": [0.0, 18000.0, 36000.5],
    "precipitation_sum": [-0.1, 0.0, 0.1, 0.2, 0.3, 50.0, 50.1, 75.0, 120.0],
    "rain_sum": [0.0, 0.2],
    "precipitation_hours": [-1.0, 0.0, 1.005, 24.0, 30.0],
    "wind_speed": [5.0, 20.0, 55.0],
    "wind_gusts": [40.0, 50.0, 50.1, 70.0, 90.0],
    "shortwave_radiation": [5.0, 15.0, 15.1],
    "evapotranspiration": [0.0, 1.005, 1.49, 1.5, 4.0],
}
JUNK_CELLS = [
    *[
        "",
        " ",
        "null",
        "n/a",
        "NaN",
        "nan",
        "Infinity",
        "-inf",
        "12..5",
        "--",
        "+",
        ".",
        "1 2",
    ],
    *["1d", "2f", "0x1p3", "1_000", "1e999", "9" * 400, '"7"', "\x0b7", "1/2", "3:4"],
    *[
        "\N{ARABIC-INDIC DIGIT FIVE}",
        "1e1",
        "-2.5E-1",
        ".5",
        "5.",
        "+7",
        "007",
        "3000000000",
    ],
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    extreme_values = {name: values[-1] for name, values in MEASURE_VALUES.items()}
    daily_rows = [_generate_reading(rng) for _ in range(1600)] + [
        make_reading(3, "5/1/2019", **extreme_values)
    ] * 800
    daily_rows += [
        make_reading(4, "7/4/2005"),
        make_reading(4, "1/1/0001", **extreme_values),
        make_reading(5, "12/31/9999"),
    ]
    daily_rows += [make_reading(None, "5/3/2019\n", **extreme_values)]
    feed_rows = [
        {**make_delivery(i, rng.randrange(3), None, None), **_generate_reading(rng)}
        for i in range(300)
    ]
    return {
        "weather_daily": daily_rows,
        "locations": [
            place(
                i,
                DISTRICT_NAMES[i % len(DISTRICT_NAMES)],
                latitude=rng.choice([7.0, math.nan]),
                longitude=80.0,
            )
            for i in [*range(18), 77, 7_000_000_000_001]
        ],
        "weather_feed": feed_rows + rng.choices(feed_rows, k=40) + feed_rows[:1] * 150,
        "gauge_daily": [
            {**row, "gauge_id": i % 2, "date_str": date_override or row["date_str"]}
            for i, row in enumerate(daily_rows[:100] + daily_rows[1600:1900])
            for date_override in (None, "12/31/2018", "1/1/2019", f"1/{i % 5}/2019")
        ],
        "district_months": [_generate_monthly_row(rng) for _ in range(500)]
        + [month("Lone", 1999, 6)],
        "weather_lines": lines(generate_weather_files(rng)),
        "location_lines": lines(generate_location_files(rng)),
        "overview_lines": lines(generate_overview_files(rng)),
    }


def generate_weather_files(rng: random.Random) -> dict[str, list[str]]:
    def generate_data_lines(count: int) -> list[str]:
        rows = (_generate_reading(rng) for _ in range(count))
        return [
            _generate_csv_line(rng, [row.get(name, 1) for name in WEATHER.names])
            for row in rows
        ]

    padded_header = WEATHER_HEADER.replace(",", " ,\t")
    return {
        "a.csv": [
            WEATHER_HEADER,
            *generate_data_lines(500),
            padded_header,
            "".join(generate_data_lines(30)),
        ],
        "b c+100%.csv": [
            WEATHER_HEADER + "\r",
            *generate_data_lines(200),
            WEATHER_HEADER,
            '#"unclosed',
            *generate_data_lines(5) * 3,
        ],
        "only_header.csv": [padded_header],
    }


def generate_location_files(rng: random.Random) -> dict[str, list[str]]:
    def generate_data_lines() -> list[str]:
        rows = (
            [
                rng.choice(LOCATION_IDS),
                7,
                80,
                4,
                0,
                "Z",
                "0",
                rng.choice(DISTRICT_NAMES),
            ]
            for _ in range(25)
        )
        return [_generate_csv_line(rng, row) for row in rows]

    return {
        name: [",".join(LOCATIONS.names), *generate_data_lines()]
        for name in ("p10.csv", "p2.csv")
    }


def generate_overview_files(rng: random.Random) -> dict[str, list[str]]:
    all_columns = DISTRICT_MONTHS.names
    columns_by_file = {
        "a.csv": all_columns,
        "b.csv": rng.sample(all_columns, len(all_columns)),
        "c.csv": all_columns[:8],
    }
    return {
        file_name: [
            ", ".join(columns) + "\r",
            *(
                _generate_csv_line(
                    rng, [_generate_monthly_row(rng)[name] for name in columns]
                )
                for _ in range(150)
            ),
        ]
        for file_name, columns in columns_by_file.items()
    }


def _generate_reading(rng: random.Random) -> dict:
    location_id = 0 if rng.random() < 0.4 else rng.choice(LOCATION_IDS)
    month_number, day = rng.choice(
        [(1, 1), (1, 2), (2, 29), (3, 31), (4, 1), (8, 31), (9, 1), (12, 31)]
    )
    if rng.random() < 0.5:
        month_number = 5
        day = rng.choice([1, 2, 3, 4, 7, 8, 28, 29, 30, 31])
    date_str = rng.choice(["{}/{}/{}", "{:02}/{:02}/{}"]).format(
        month_number, day, rng.randint(2018, 2020)
    )
    if rng.random() < 0.1:
        date_str = rng.choice(BAD_DATES)
    return make_reading(
        location_id,
        date_str,
        **{k: _sample_value(rng, v) for k, v in MEASURE_VALUES.items()},
    )


def _generate_monthly_row(rng: random.Random) -> dict:
    measures = {
        name: _sample_value(rng, [0.0, 0.1, 0.2, 0.3])
        for name in DISTRICT_MONTHS.names[3:]
    }
    measures["mean_temperature_c"] = _sample_value(rng, [-1.0, 29.99, 30.0, 30.01])
    measures["extreme_weather_days"] = rng.choice([None, 0, 0, 1, 2])
    year = rng.choice([None, 2017, 2018, 2019, 2019, 2020])
    return month(
        rng.choice(DISTRICT_NAMES),
        year,
        rng.choice([None, 0, 1, 5, 5, 10, 12, 13]),
        **measures,
    )


def _sample_value(rng: random.Random, values: list[float]) -> float | None:
    return rng.choice(MISSING_VALUES if rng.random() < 0.08 else values)


def _generate_csv_line(rng: random.Random, values: list) -> str:
    cells = ["" if value is None else str(value) for value in values]
    for _ in range(rng.choice([0, 0, 1, 3])):
        cells[rng.randrange(len(cells))] = rng.choice(JUNK_CELLS)
    corruption_draw = rng.random()
    if corruption_draw < 0.04:
        return rng.choice(["", "  ", "\t \r"])
    if corruption_draw < 0.12:
        cells = cells[: rng.choice([1, 2, 7, 13, 14, 17])]
    elif corruption_draw < 0.16:
        cells += ["surplus", "1"]
    elif corruption_draw < 0.3:
        cells = [f" {cell}\t" for cell in cells]
    return ",".join(cells) + rng.choice(["", "", "\r"])
