import json
import math
import statistics
from collections import defaultdict
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tallymill.plans.trips import jobs, metrics, outliers, queries
from tallymill.plans.trips.files import read_trip_files
from tallymill.plans.trips.summaries import MonthlySummaries
from tallymill.plans.trips.validation import (
    DROPOFF_COLUMN,
    PICKUP_COLUMN,
    filter_valid_trips,
)
from tests.support import assert_rows_equal, read_table_records, make_input_table

NEW_YEAR = datetime(2024, 1, 1)
LEAP_DAY = datetime(2024, 2, 29, 23, 59)


def make_trip(fare=10.0, distance=1.0, pickup=NEW_YEAR, month="2024-01", **overrides):
    amounts = {"fare_amount": fare, "trip_distance": distance}
    return {
        "file_month": month,
        PICKUP_COLUMN: pickup,
        DROPOFF_COLUMN: pickup,
        **amounts,
        **overrides,
    }


def write_monthly_trips(directory, month, pickups, fares):
    directory.mkdir(exist_ok=True)
    columns = {
        PICKUP_COLUMN: pickups,
        "Fare_Amount": fares,
        "trip_distance": [2.0] * len(fares),
    }
    pq.write_table(pa.table(columns), directory / f"trips_{month}.parquet")


@pytest.fixture
def monthly_files(tmp_path):
    """Write two monthly files with different column types.

    The second contains a late-arriving trip and an unparseable timestamp.
    """
    directory = tmp_path / "months"
    write_monthly_trips(
        directory, "2024-01", [NEW_YEAR, datetime(2023, 12, 31)], [10.5, 7.0]
    )
    write_monthly_trips(
        directory,
        "2024-02",
        ["2024-02-29 23:59:00", "2024-01-01 08:00:00", "?"],
        [5, 4, 3],
    )
    return directory


@pytest.mark.parametrize(
    "rows, expected",
    [
        (
            [
                make_trip(10.0, 6.0),
                make_trip(5.0, None),
                make_trip(1.0, math.nan),
                make_trip(math.inf),
            ],
            (3, 16.0, 2.0),
        ),
        ([make_trip(0.0), make_trip(math.nan), make_trip(pickup=None)], (0, 0.0, 0.0)),
    ],
)
def test_totals_include_trips_with_missing_distance(spark, rows, expected):
    valid_df = filter_valid_trips(make_input_table(spark, "taxi_trips", rows), 2024)
    assert_rows_equal(
        metrics.totals(metrics.aggregate_daily_sums(valid_df)), [expected]
    )


def test_write_year_metrics_is_idempotent(spark, monthly_files, tmp_path):
    for _ in range(2):
        jobs.write_year_metrics(spark, str(monthly_files), str(tmp_path / "out"), 2024)
        [daily_file] = (tmp_path / "out" / "daily").glob("part-*")
        [totals_file] = (tmp_path / "out" / "totals").glob("part-*")
        assert daily_file.read_text() == "2024-01-01,2,14.5\n2024-02-29,1,5.0\n"
        expected = {"Total trips": 3, "Total fare": 19.5, "Avg trip distance": 2.0}
        assert json.loads(totals_file.read_text()) == expected


def test_reads_files_without_month_in_filename(spark, monthly_files):
    write_monthly_trips(monthly_files, "extra", [NEW_YEAR], [1.0])
    month_counts = (
        read_trip_files(spark, str(monthly_files)).groupBy("file_month").count()
    )
    assert_rows_equal(month_counts, [("2024-01", 2), ("2024-02", 3), (None, 1)])


def test_invalid_trips_are_quarantined_with_all_columns_and_first_reject_reason(
    spark, tmp_path
):
    rows = [
        make_trip(),
        make_trip(pickup=LEAP_DAY),
        make_trip(math.nan, pickup=None, vendorid=1),
        make_trip(0.0, vendorid=2),
        make_trip(pickup=None, vendorid=3),
        make_trip(pickup=datetime(2025, 1, 1), vendorid=4),
    ]
    trips = make_input_table(spark, "taxi_trips", rows)
    report = jobs.quarantine_invalid(trips, str(tmp_path), 2024)
    reject_reasons = [
        "fare_missing",
        "fare_not_positive",
        "pickup_missing",
        "pickup_outside_year",
    ]
    assert_rows_equal(
        report.drop("file_month"),
        [("valid", 2, 1), *zip(reject_reasons, [1] * 4, [0, 0, 0, 1])],
    )
    quarantined = jobs.get_quarantine_table(spark, str(tmp_path)).read()
    assert quarantined.columns == [*trips.columns, "outcome"]
    assert_rows_equal(
        quarantined.select("vendorid", "outcome"), enumerate(reject_reasons, start=1)
    )


def test_clean_trips_write_is_partitioned_by_day_and_idempotent(spark, tmp_path):
    rows = [
        make_trip(0.0, total_amount=1.0),
        make_trip(0.0, total_amount=1.0),
        make_trip(pickup=LEAP_DAY, total_amount=2.0),
        make_trip(-1.0),
        make_trip(**{DROPOFF_COLUMN: datetime(2025, 1, 1)}),
    ]
    trips = make_input_table(spark, "taxi_trips", rows)
    for _ in range(2):
        daily_df = jobs.write_clean_trips_by_day(
            trips, str(tmp_path), 2024, ["fare_amount"]
        )
        assert_rows_equal(
            daily_df,
            [(date(2024, 1, 1), 2, 2.0, 2.0), (date(2024, 2, 29), 1, 1.0, 2.0)],
        )
    partition_dirs = sorted(
        path.name for path in (tmp_path / "trips").glob("pickup_date=*")
    )
    assert partition_dirs == ["pickup_date=2024-01-01", "pickup_date=2024-02-29"]


def test_summaries_read_only_new_or_changed_files(spark, monthly_files, tmp_path):
    summaries = MonthlySummaries(spark, str(tmp_path / "store"), 2024)
    assert summaries.add_new_files(str(monthly_files)) == ["2024-01", "2024-02"]
    assert summaries.add_new_files(str(monthly_files)) == []
    expected = [
        (date(2024, 1, 1), 2, 14.5, 2.0, 2),
        (date(2024, 2, 29), 1, 5.0, 2.0, 1),
    ]
    assert_rows_equal(summaries.daily(), expected)

    write_monthly_trips(monthly_files, "2024-02", [LEAP_DAY], [-5.0])
    assert summaries.add_new_files(str(monthly_files)) == ["2024-02"]
    assert_rows_equal(summaries.daily(), [(date(2024, 1, 1), 1, 10.5, 2.0, 1)])


def test_summaries_resume_after_failure(spark, monthly_files, tmp_path):
    # Corrupt this file so that the first run fails after processing one month.
    (monthly_files / "trips_2024-02.parquet").write_text("cut off")
    with pytest.raises(Py4JJavaError):
        MonthlySummaries(spark, str(tmp_path / "store"), 2024).add_new_files(
            str(monthly_files)
        )
    write_monthly_trips(monthly_files, "2024-02", [LEAP_DAY], [5.0])
    restarted = MonthlySummaries(spark, str(tmp_path / "store"), 2024)
    assert restarted.add_new_files(str(monthly_files)) == ["2024-02"]
    assert restarted.daily().count() == 2


def test_zones_with_single_trip_or_constant_fares_have_no_outliers(spark):
    fares_by_zone = {
        1: [500.0],
        2: [0.1] * 30,
        3: [1.0] * 9 + [11.0],
        None: [1.0] * 9 + [11.0],
    }
    rows = [
        make_trip(fare, pulocationid=zone)
        for zone in fares_by_zone
        for fare in fares_by_zone[zone]
    ]
    outliers_df = outliers.fare_outliers(
        make_input_table(spark, "taxi_trips", rows), 2024
    )
    assert_rows_equal(outliers_df, [(3, NEW_YEAR, 11.0, 8.0)])


def test_sigma_clipping_matches_brute_force_and_stops_after_ten_iterations(spark):
    distances_by_month = {
        1: [1.0, 2.0] * 20 + [10.0**n for n in range(1, 14)],
        2: [1e9 + 0.1] * 25,
        3: [-4.0],
    }
    rows = [make_trip(distance=math.inf), make_trip(distance=None)]
    expected = []
    for month, distances in distances_by_month.items():
        rows += [
            make_trip(distance=d, pickup=datetime(2024, month, 5)) for d in distances
        ]
        inliers, inlier_counts = distances, {len(distances)}
        for _ in range(10):
            upper_bound = (
                statistics.mean(inliers) + 3 * statistics.pstdev(inliers) + 1e-6
            )
            inliers = [distance for distance in inliers if distance <= upper_bound]
            inlier_counts.add(len(inliers))
        counts = len(inlier_counts) - 1, len(inliers), len(distances) - len(inliers)
        expected.append(
            (f"2024-0{month}", *counts, statistics.mean(inliers), max(inliers))
        )
    assert expected[0][1] == 10
    assert_rows_equal(
        outliers.sigma_clip_distances(
            make_input_table(spark, "taxi_trips", rows), 2024
        ),
        expected,
    )


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    fares_by_zone = defaultdict(list)
    for row in read_table_records(data_dir, "taxi_trips"):
        if (
            0 < (row["fare_amount"] or 0) < math.inf
            and row[PICKUP_COLUMN]
            and row[PICKUP_COLUMN].year == 2024
        ):
            fares_by_zone[row["pulocationid"]].append(row["fare_amount"])
    results = queries.approx_trip_quartiles(spark, data_dir).collect()
    assert {row.pulocationid for row in results} == set(fares_by_zone) - {None}
    for zone, trip_count, min_fare, *quartiles, max_fare in results:
        fares = fares_by_zone[zone]
        assert (trip_count, min_fare, max_fare) == (len(fares), min(fares), max(fares))
        assert quartiles == sorted(quartiles)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                sum(fare < estimate for fare in fares)
                <= (quantile + 0.01) * trip_count + 1
            )
            assert (
                sum(fare <= estimate for fare in fares)
                >= (quantile - 0.01) * trip_count - 1
            )


def test_reads_mixed_column_types_regardless_of_filename(spark, tmp_path):
    pickup_by_filename = {
        "t_2024_01.parquet": datetime(2024, 1, 5),
        "t_2024-02.snappy.parquet": "2024-02-05 00:00:00",
        "t_2024_03.parquet": datetime(2024, 3, 5),
    }
    for filename, pickup in pickup_by_filename.items():
        pq.write_table(
            pa.table({"tpep_pickup_datetime": [pickup]}), tmp_path / filename
        )
    trips = read_trip_files(spark, str(tmp_path)).select("tpep_pickup_datetime")
    assert_rows_equal(trips, [(datetime(2024, month, 5),) for month in (1, 2, 3)])
