from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.clock import RunSeries
from patronlens.functions import dates, numbers, text
from patronlens.functions.expressions import case_by_threshold, literal, is_in


def evaluate(spark, *expressions):
    return list(spark.sql(f"SELECT {', '.join(expressions)}").first())


def at(iso_timestamp):
    return literal(datetime.fromisoformat(iso_timestamp))


def test_literals_round_trip_through_sql(spark):
    values = [None, True, -7, 1e-12, Decimal("-0.50"), date(1900, 1, 1)]
    values += [datetime(2025, 3, 9, 2, 30), datetime.min]
    values += ["it's", "back\\slash\\", "${spark.app.name}", "100%_\n", ""]
    assert evaluate(spark, *map(literal, values)) == values


def test_title_case_capitalizes_after_punctuation_except_apostrophes(spark):
    samples = {
        " mary-jane O'BRIEN ": "Mary-Jane O'brien",
        "all-weather d'oro mk.ii": "All-Weather D'oro Mk.Ii",
        "new_york - (east)  side": "New_York - (East)  Side",
        "éLAN\tłódź": "Élan\tŁódź",
        "": "",
        None: None,
    }
    assert evaluate(
        spark, *(text.title_case(literal(sample)) for sample in samples)
    ) == [*samples.values()]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("aZé1'=` " + text.WORD_SEPARATORS), min_size=10, max_size=30))
def test_title_case_matches_python_reference(spark, samples):
    def reference_title_case(sample):
        lowered = sample.strip(" ").lower()
        word_starts = [
            prev_char in " " + text.WORD_SEPARATORS for prev_char in " " + lowered
        ]
        return "".join(
            c.upper() if is_start else c
            for c, is_start in zip(lowered, word_starts, strict=False)
        )

    assert evaluate(
        spark, *(text.title_case(literal(sample)) for sample in samples)
    ) == [reference_title_case(sample) for sample in samples]


@pytest.mark.parametrize(
    ("unit", "start", "end", "expected"),
    [
        ("hour", "2025-01-01 10:59", "2025-01-01 11:01", 1),
        ("hour", "2025-01-01 10:01", "2025-01-01 10:59", 0),
        ("hour", "2025-01-01 10:01", "2025-01-01 09:59", -1),
        ("year", "2023-12-31", "2024-01-01", 1),
        ("day", "2024-02-28 23:59", "2024-03-01 00:00", 2),
        ("second", "2025-01-01 00:00:00.9", "2025-01-01 00:00:01.1", 1),
        ("second", "1969-12-31 23:59:59.5", "1970-01-01 00:00:00.5", 1),
    ],
)
def test_date_diff_counts_unit_boundaries_crossed(spark, unit, start, end, expected):
    assert evaluate(spark, dates.boundaries_between(unit, at(start), at(end))) == [
        expected
    ]


def test_derives_time_of_day_weekday_and_weekend_flag(spark):
    hours = [at(f"2025-01-01 {hour:02}:00") for hour in (5, 6, 11, 12, 17, 18, 22, 23)]
    expected = "night morning morning afternoon afternoon evening evening night".split()
    assert evaluate(spark, *map(dates.time_of_day, hours)) == expected
    days = [at(f"2025-06-{day}") for day in (27, 28, 29, 30)]
    assert evaluate(spark, *map(dates.day_of_week, days)) == [5, 6, 0, 1]
    assert evaluate(spark, *map(dates.is_weekend, days)) == [False, True, True, False]


def test_ratio_and_scaling_edge_cases(spark):
    samples = {
        numbers.ratio("1", "0"): None,
        numbers.safe_divide("1", "0"): 0,
        numbers.safe_divide("1", "int(NULL)"): 0,
        numbers.safe_divide("1", "-4"): -0.25,
        numbers.divide_if_positive("1", "-4"): 0,
        numbers.capped_ratio("51", 50): 1,
        numbers.min_max_scale("3", "2", "6"): 0.25,
        numbers.min_max_scale("3", "2", "6", invert=True): 0.75,
        numbers.min_max_scale("1 + 2", "1 + 1", "7 - 1"): 0.25,
        numbers.min_max_scale("2", "2", "2", invert=True): 0,
        numbers.cents_to_dollars("1999"): 19.99,
    }
    assert evaluate(spark, *samples) == [*samples.values()]


def test_conditional_expressions_return_default_for_null(spark):
    assert evaluate(
        spark, case_by_threshold("NULL", "<", {5: "low"}, "other"), is_in("NULL", [1])
    ) == [
        "other",
        False,
    ]


@pytest.mark.parametrize(("step", "after_a_month"), [("day", 31), ("month", 1)])
def test_load_maps_to_first_run_at_or_after_load_time(spark, step, after_a_month):
    runs = RunSeries(datetime(2025, 1, 1, 6), 40, step)
    load_times = [
        "2020-01-01",
        "2025-01-01 06:00",
        "2025-01-01 06:00:00.000001",
        "2025-02-01 06:00",
    ]
    run_indices = evaluate(
        spark, *(runs.first_run_from(at(load_time)) for load_time in load_times)
    )
    assert run_indices == [0, 0, 1, after_a_month]
    assert evaluate(spark, runs.time_of(str(after_a_month))) == [
        datetime(2025, 2, 1, 6)
    ]
