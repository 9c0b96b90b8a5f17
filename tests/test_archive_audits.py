"""Tests for impossible measurements and station class transitions, using synthetic data and hand-computed results."""

import math

from aquagrade.queries import cleaning, exploration
from tests.building import DRINKABLE, POLLUTED, TREATABLE, make_raw_df
from tests.comparing import assert_same_rows


def write_archive(spark, data_dir, records):
    make_raw_df(spark, records).write.parquet(f"{data_dir}/water_samples.parquet")
    return str(data_dir)


def test_each_impossible_measurement_is_reported_once(spark, tmp_path):
    records = [
        {
            "ph_min": 0.0,
            "ph_max": 14.0,
            "temp_min": math.nan,
            "temp_max": 3.0,
            "do_min": "BDL",
            "do_max": "0.1",
        },
        {"ph_min": 72.0, "ph_max": 8.0, "temp_min": 20.0, "temp_max": -9.0},
        {
            "bod_min": " 3",
            "bod_max": "2",
            "nitrate_min": "-1",
            "nitrate_max": "not done",
            "fecal_max": "inf",
        },
        {},
    ]
    assert_same_rows(
        cleaning.impossible_measurements(
            spark, write_archive(spark, tmp_path, records)
        ).drop("stn_code"),
        [
            (1, "ph_min", 72.0, "too_high", True),
            (1, "temp_max", -9.0, "too_low", False),
            (2, "bod_min", 3.0, "reversed", False),
            (2, "bod_max", 2.0, "reversed", True),
            (2, "nitrate_min", -1.0, "too_low", False),
            (2, "fecal_max", math.inf, "too_high", False),
        ],
    )


def test_station_transitions_use_worst_class_in_consecutive_years(spark, tmp_path):
    reports = {
        "1": [(2020, DRINKABLE), (2021, DRINKABLE), (2022, TREATABLE)],
        "1.0": [(21, POLLUTED)],
        "2": [
            (2020, DRINKABLE),
            (2021, DRINKABLE),
            (2021, DRINKABLE),
            (2023, POLLUTED),
            (None, POLLUTED),
        ],
        "3": [
            (99, TREATABLE),
            (0, TREATABLE),
            (2**31 - 1, POLLUTED),
            (-(2**31), POLLUTED),
        ],
        "NA": [(2020, POLLUTED), (2021, POLLUTED)],
    }
    records = [
        sample | {"stn_code": code, "sample_year": year}
        for code in reports
        for year, sample in reports[code]
    ]
    assert_same_rows(
        exploration.station_class_transitions(
            spark, write_archive(spark, tmp_path, records)
        ),
        [
            (2000, 1, 1, 1, 1.0),
            (2021, 2, 0, 1, 0.5),
            (2021, 2, 2, 1, 0.5),
            (2022, 0, 1, 1, 1.0),
        ],
    )
