"""Rule-based national holidays, used when a data folder has no holiday calendar."""

from collections.abc import Iterable, Iterator
from datetime import date, timedelta

from dateutil.easter import easter
from pyspark.sql import DataFrame, SparkSession

# Nationwide public holidays on a fixed (month, day).
FIXED_DATES = {
    "AT": [
        (1, 1),
        (1, 6),
        (5, 1),
        (8, 15),
        (10, 26),
        (11, 1),
        (12, 8),
        (12, 25),
        (12, 26),
    ],
    "BE": [(1, 1), (5, 1), (7, 21), (8, 15), (11, 1), (11, 11), (12, 25)],
    "DE": [(1, 1), (5, 1), (10, 3), (12, 25), (12, 26)],
    "HU": [(1, 1), (3, 15), (5, 1), (8, 20), (10, 23), (11, 1), (12, 25), (12, 26)],
    "LU": [(1, 1), (5, 1), (6, 23), (8, 15), (11, 1), (12, 25), (12, 26)],
    "NL": [(1, 1), (12, 25), (12, 26)],
}

# Movable holidays, as day offsets from Easter Sunday.
GOOD_FRIDAY = -2
EASTER = 0
EASTER_MONDAY = 1
ASCENSION = 39
WHITSUN = 49
WHIT_MONDAY = 50
CORPUS_CHRISTI = 60
EASTER_OFFSETS = {
    "AT": [EASTER_MONDAY, ASCENSION, WHIT_MONDAY, CORPUS_CHRISTI],
    "BE": [EASTER, EASTER_MONDAY, ASCENSION, WHITSUN, WHIT_MONDAY],
    "DE": [GOOD_FRIDAY, EASTER_MONDAY, ASCENSION, WHIT_MONDAY],
    "HU": [EASTER, EASTER_MONDAY, WHITSUN, WHIT_MONDAY],
    "LU": [EASTER_MONDAY, ASCENSION, WHIT_MONDAY],
    "NL": [GOOD_FRIDAY, EASTER, EASTER_MONDAY, ASCENSION, WHITSUN, WHIT_MONDAY],
}

DEFAULT_YEARS = range(2014, 2041)


def _holidays_in(year: int) -> Iterator[tuple[str, date]]:
    easter_sunday = easter(year)
    for country, fixed_dates in FIXED_DATES.items():
        yield from ((country, date(year, month, day)) for month, day in fixed_dates)
        yield from (
            (country, easter_sunday + timedelta(offset))
            for offset in EASTER_OFFSETS[country]
        )

    kings_day = date(year, 4, 27)
    yield "NL", kings_day - timedelta(1) if kings_day.isoweekday() == 7 else kings_day
    if year % 5 == 0:
        yield "NL", date(year, 5, 5)
    if year == 2017:
        yield "DE", date(year, 10, 31)
    if year >= 2017:
        yield "HU", easter_sunday + timedelta(GOOD_FRIDAY)
    if year >= 2019:
        yield "LU", date(year, 5, 9)


def national_holidays(
    spark: SparkSession, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return ``country`` and ``holiday_date`` for the six supported countries, using the rules in force since 2014."""
    holidays = sorted({holiday for year in years for holiday in _holidays_in(year)})
    return spark.createDataFrame(holidays, "country string, holiday_date date")
