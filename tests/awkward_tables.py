"""Synthetic input tables covering the edge cases that can occur in the source feeds."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa

from tests.builders import (
    QUARTER_HOUR,
    SLOTS_PER_WEEK,
    blanked,
    readings,
    seasonal_load,
    sine_wave,
    weather,
)

START = pd.Timestamp("2019-03-20")
NAN = float("nan")
REGULAR = 1
HOT = 2
EMPTY = 3
CONSTANT = 4
SINGLE = 5
PAUSED = 6
ANCIENT = -7
ABSENT = 99

# Synthetic timestamps, deliberately malformed.
MALFORMED_TIMESTAMPS = [
    "n/a",
    "",
    "2019-02-30T08:30:00Z",
    "2019-03-20T24:00:00Z",
    "2019-03-20T00:15",
    "2019-3-20T00:15:00Z",
    " 2019-03-20T00:15:00Z",
    "2019-03-20T00:15:00Z\n",
    '2019-03-20,"00:15"',
]


def _load_readings() -> pd.DataFrame:
    gaps = [
        (0, 3),
        (700, 1),
        (1500, 29),
        (1700, 30),
        (2000, 150),
        (2400, 151),
        (3300, 40),
        (6 * SLOTS_PER_WEEK + 90, 6),
    ]
    regular = readings(
        REGULAR,
        blanked(seasonal_load(6 * SLOTS_PER_WEEK + 96, noise=0.02), *gaps),
        START,
    )
    regular.loc[[50, 3500, 3501], "load_actual"] = [-40.0, 0.0, 90_000.0]
    regular.loc[800:900, "received_at"] += pd.Timedelta(days=9)
    regular = regular.drop(range(2050, 2100))
    restated = regular[::37].assign(load_actual=lambda pdf: pdf["load_actual"].shift(1))

    hot = readings(
        HOT,
        blanked(seasonal_load(4000, 50, 0.1), (900, 700)),
        "2019-04-28 22:00:01",
        "61500001us",
    )
    paused = [
        readings(
            PAUSED,
            blanked(seasonal_load(300, 70, 0.1), (0, 2), (290, 10)),
            "2017-12-31",
        ),
        readings(PAUSED, [NAN], "2018-07-01 00:07"),
        readings(PAUSED, seasonal_load(1100, 90, 0.1), "2018-12-30"),
    ]
    zone_frames = [
        *(regular, restated, regular[::11]),
        *(hot, hot.loc[[5] * 3000]),
        readings(EMPTY, [NAN] * 40, START),
        readings(CONSTANT, [0.1] * (2 * SLOTS_PER_WEEK), "2014-12-25"),
        readings(SINGLE, [12.5], START + pd.Timedelta(minutes=20)),
        *paused,
        readings(ANCIENT, [1, NAN, 4, NAN, NAN, 9, 7], "1969-12-31 23:10", "20min"),
    ]
    return pd.concat(zone_frames).sample(frac=1, random_state=1)


def _weather_readings() -> list[pd.DataFrame]:
    hours = 43 * 24
    temperatures = blanked(
        15.5 + sine_wave(hours, 400, 9) + sine_wave(hours, 24, 1.5),
        (0, 2),
        (300, 30),
        (hours - 70, 70),
    )
    temperatures[96:120] = 15.5
    regular = weather(REGULAR, temperatures, START).drop(range(500, 540))
    return [
        *(
            regular,
            regular[::5],
            regular[::50].assign(temperature=3.0, radi_direct=NAN),
        ),
        weather(HOT, [NAN] * 5, "2019-04-29"),
        weather(CONSTANT, sine_wave(300, 24), "2014-12-24"),
        *(weather(PAUSED, [2, 3], "2018-01-01"), weather(PAUSED, [20], "2018-12-31")),
        weather(ABSENT, [30], START),
    ]


def _forecasts() -> list[pd.DataFrame]:
    def make_forecast(zone_id: int, issued_at, start, values) -> pd.DataFrame:
        pdf = readings(zone_id, values, start).rename(
            columns={"load_actual": "load_forecast"}
        )
        return pdf.drop(columns="received_at").assign(issued_at=pd.Timestamp(issued_at))

    week_ahead = make_forecast(
        REGULAR,
        "2019-04-20 06:07",
        "2019-04-20",
        blanked(seasonal_load(SLOTS_PER_WEEK), (0, 2), (100, 30)),
    )
    return [
        *(week_ahead, week_ahead[::3], week_ahead[::40].assign(load_forecast=1.0)),
        make_forecast(
            REGULAR, "2019-04-26", "2019-04-26", seasonal_load(SLOTS_PER_WEEK, 1100)
        ),
        make_forecast(REGULAR, "2019-03-19", "2019-03-19 23:00", [900.0] * 10),
        make_forecast(HOT, "2019-04-28", "2019-04-29", [50.0] * 100),
        make_forecast(EMPTY, START, START, [NAN] * 3),
        make_forecast(ABSENT, START, START, [5.0]),
    ]


def _corrections() -> pd.DataFrame:
    matched_ts = START + 20 * QUARTER_HOUR
    unmatched_ts = START - QUARTER_HOUR
    rows = [
        (1, REGULAR, matched_ts, 1.0, "2019-04-03"),
        (1, REGULAR, matched_ts, 1.0, "2019-04-03"),
        (2, REGULAR, matched_ts, 2.0, "2019-04-01"),
        (3, REGULAR, matched_ts + QUARTER_HOUR, 3.0, "2019-04-02"),
        (4, REGULAR, matched_ts + QUARTER_HOUR, NAN, "2019-04-02"),
        (5, REGULAR, unmatched_ts, 5.0, "2019-03-01"),
        (6, REGULAR, unmatched_ts, 6.0, "2019-05-01"),
        (7, ABSENT, matched_ts, NAN, "2019-05-01"),
    ]
    pdf = pd.DataFrame(
        rows,
        columns=[
            "correction_id",
            "zone_id",
            "utc_timestamp",
            "load_actual",
            "issued_at",
        ],
    )
    return pdf.assign(
        issued_at=pd.to_datetime(pdf["issued_at"]),
        reason=["", "", None, " Late ", *"abcd"],
    )


def _masks() -> pd.DataFrame:
    regular_gaps = [
        (-5, 10),
        (4, 2),
        (100, 1),
        (100, 8),
        (108, 3),
        (720, 700),
        (1490, 20),
        (2870, 20),
        (2900, 200),
    ]
    regular_gaps += [(2950, 10), (3200, 45), (3290, 20), (3600, 8), (4100, 20_000)]
    rows = [
        (REGULAR, START + offset * QUARTER_HOUR, size) for offset, size in regular_gaps
    ]
    rows += [
        (HOT, pd.Timestamp("2019-04-29"), 8),
        (CONSTANT, pd.Timestamp("2015-01-01"), 2),
        (ABSENT, START, 4),
    ]
    masks = pd.DataFrame(rows, columns=["zone_id", "start_ts", "gap_size"]).astype(
        {"gap_size": "int32"}
    )
    return masks.assign(mask_id=np.arange(len(masks))[::-1])


def _model_runs() -> pa.Table:
    def make_importances(*pairs) -> list:
        return [pair and {"feature": pair[0], "importance": pair[1]} for pair in pairs]

    params = {
        "max_depth": 3,
        "learning_rate": 0.1,
        "n_estimators": 50,
        "subsample": None,
    }
    early = datetime(2019, 1, 1)
    late = datetime(2019, 2, 1)
    runs = [
        (
            "base",
            1,
            early,
            "FINISHED",
            params,
            2.0,
            make_importances(("a", 1), ("B", 1), ("é", 798)),
        ),
        (
            "base",
            1,
            early,
            "FINISHED",
            None,
            2.0,
            make_importances(("a", 1), ("b", 997), ("a", 1), ("c", 1), (None, 9), None),
        ),
        (
            "base",
            1,
            late,
            "FINISHED",
            params,
            1.5,
            make_importances(("a", 0), ("b", 0), ("c", None)),
        ),
        ("Base ", 1, late, "FINISHED", params, NAN, None),
        ("base", 1, late, "FAILED", params, 0.5, make_importances(("a", 3))),
        ("base", 2, early, "FINISHED", params, None, []),
    ]
    column_names = [
        "experiment_name",
        "zone_id",
        "started_at",
        "run_status",
        "params",
        "mae",
        "importances",
    ]
    columns = dict(zip(column_names, map(list, zip(*runs))))
    params_type = pa.struct(
        zip(params, [pa.int32(), pa.float64(), pa.int32(), pa.float64()])
    )
    return pa.table(
        columns
        | {
            "params": pa.array(columns["params"], params_type),
            "mape": columns["mae"][::-1],
            "run_id": range(6),
        }
    )


def _with_bad_records(records: pd.DataFrame) -> list[pd.DataFrame]:
    conflicting = records[20:23].assign(**{records.columns[4]: 1.0})
    off_grid = records[30:31].assign(utc_timestamp="2018-12-31T10:20:30Z")
    malformed = records[: len(MALFORMED_TIMESTAMPS)].assign(
        utc_timestamp=MALFORMED_TIMESTAMPS
    )
    return [
        records.drop(range(60, 64)),
        records[::9],
        conflicting,
        off_grid,
        malformed,
        malformed.assign(dataset_id=3),
    ]
