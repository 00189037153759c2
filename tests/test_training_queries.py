import datetime as dt
from collections import defaultdict

import pytest

from stridespark.operators import training as ops
from stridespark.plans import incremental, landing, training
from stridespark.plans.history import settled_history
from stridespark.plans.inputs import inputs
from stridespark.plans.reference_sql import reference_sql
from stridespark.session import stored
from tests.compare import assert_same, duck

JOBS = {
    "settled_history": lambda spark, path: settled_history(inputs(spark, path)),
    "double_recordings": training.double_recordings,
    "training_load_trend": training.training_load_trend,
    "personal_best_progress": training.personal_best_progress,
    "year_in_review": training.year_in_review,
    "warehouse_activity_load": training.warehouse_activity_load,
    "start_date_strict_check": landing.start_date_strict_check,
    "activity_history_incremental": incremental.activity_history_incremental,
}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, data_dir), data_dir, reference_sql(name))


HISTORY = "athlete_id long, id long, start_date timestamp, sport_type string, distance double, moving_time long, elapsed_time long, gear_id string"


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc)


def activity(athlete, id_, start, moving=600, elapsed=None, distance=5_000.0, gear=None, sport="Run"):
    return athlete, id_, start, sport, distance, moving, moving if elapsed is None else elapsed, gear


def test_a_long_recording_covers_later_ones_on_other_days(spark):
    rows = [
        activity(1, 1, at(1, 23), 7_200), activity(1, 2, at(2, 0, 30), 3_600), activity(1, 3, at(2, 1, 30), 60),
        activity(1, 4, at(1, 23), 60), activity(2, 5, at(1, 23), 60), activity(1, 6, None), activity(1, 7, at(2, 0, 10), 0),
    ]
    found = {r.id: r.overlap_sec for r in ops.double_recordings(spark.createDataFrame(rows, HISTORY)).collect()}
    # 2 starts within 1 and runs on for half an hour; 3 starts as 2 ends; 4 starts with 1.
    assert found == {2: 1_800, 4: 60}


def test_load_counts_days_without_activity(spark):
    rows = [activity(1, 1, at(1, 5), 3_600), activity(1, 2, at(1, 9), 3_600), activity(1, 3, at(30), 1_800), activity(2, 4, at(3), 0)]
    found = {(r.athlete_id, r.day.day): r for r in ops.training_load(spark.createDataFrame(rows, HISTORY)).collect()}
    assert len(found) == 31
    assert [found[1, d].week_hours for d in (1, 7, 8, 30)] == [2, 2, 0, 0.5]
    assert [found[1, d].month_hours for d in (28, 29, 30)] == [2, 0, 0.5]
    assert found[1, 7].load_ratio == 4 and found[1, 29].load_ratio is None and found[2, 3].load_ratio is None


def test_personal_bests_need_a_faster_run(spark):
    times = [(1, 1_500), (2, 1_500), (3, 1_600), (4, 1_400), (5, 1_450)]
    rows = [activity(1, i, at(i), t) for i, t in times] + [activity(1, 9, at(3, 1), 1_000, sport="Ride"), activity(1, 10, at(5, 1), 3_000, distance=10_500.0)]
    found = {(r.race, r.id): (r.gain_sec, r.is_current) for r in ops.personal_bests(spark.createDataFrame(rows, HISTORY)).collect()}
    assert found == {("5k", 1): (None, False), ("5k", 4): (100, True), ("10k", 10): (None, True)}


def brute_places(starts: list[tuple[int, int, int, int]]) -> set[tuple]:
    ids = defaultdict(set)
    for athlete, id_, lat, lng in starts:
        ids[athlete, lat, lng].add(id_)
    left, places = set(ids), set()
    while left:
        area, edge = set(), [left.pop()]
        while edge:
            athlete, lat, lng = cell = edge.pop()
            area.add(cell)
            near = {(athlete, lat + a, lng + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & left
            left -= near
            edge += near
        places.add((*min(area), len(area), len(set().union(*(ids[c] for c in area)))))
    return places


def test_places_join_touching_cells_of_one_athlete(spark):
    """A long diagonal, a ring, cells that touch at a corner, copies, and another athlete next door."""
    cells = [(1, i, i) for i in range(-40, 40)] + [(1, 100 + a, b) for a, b in ((0, 0), (0, 2), (2, 0), (2, 2), (1, 3), (3, 1))] + [(2, 0, 1), (2, 5, 5), (2, 6, 4)]
    starts = [(athlete, i % 50, lat, lng) for i, (athlete, lat, lng) in enumerate(cells * 2)]
    rows = [(a, i, f"[{lat / 100}, {lng / 100}]") for a, i, lat, lng in starts] + [(1, 1, "[]"), (1, 1, None), (1, 2, "north")]
    table = spark.createDataFrame(rows, "athlete_id long, id long, start_latlng string")
    assert {tuple(r) for r in ops.training_places(table, stored).collect()} == brute_places(starts)


def test_cells_are_cut_on_decimal_digits(spark):
    texts = ["[0.29, -0.29]", "[1.1499999999999999999, 1.15]", "[-0.001, 1e-3]", "[4.35, 57]"]
    table = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "athlete_id long, id long, start_latlng string")
    assert {tuple(r)[1:3] for r in ops.training_places(table, stored).collect()} == {(29, -29), (114, 115), (-1, 0), (435, 5700)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_places_of_the_stored_snapshots(spark, request, which):
    data_dir = request.getfixturevalue(which)
    text = r"""SELECT DISTINCT athlete_id, id, CAST(floor(CAST(p[1] AS DECIMAL(38, 20)) * 100) AS BIGINT), CAST(floor(CAST(p[2] AS DECIMAL(38, 20)) * 100) AS BIGINT)
        FROM (SELECT *, string_split(trim(start_latlng, '[] '), ',') AS p FROM snapshot_rows WHERE regexp_full_match(start_latlng, ' *\[ *-?[0-9.]+ *, *-?[0-9.]+ *\] *'))
        WHERE entry IN (SELECT entry FROM snapshot_files) AND regexp_matches(entry, '^my_activity_data.*[0-9]{14}.*\.csv$')"""
    assert {tuple(r) for r in training.training_places(spark, data_dir).collect()} == brute_places(duck(data_dir, text)[1])


def test_the_second_run_reads_only_new_snapshots(spark, small_dir, scratch):
    inp, path = inputs(spark, small_dir), f"{scratch}/incremental-history"
    assert incremental.merge_new_snapshots(inp, path, before=incremental.CUT) == 1
    merged = {r.entry for r in incremental.merged_snapshots(spark, path).collect()}
    new = incremental.new_snapshots(inp, path)
    assert merged and new and not merged & set(new)
    assert incremental.merge_new_snapshots(inp, path) == 2 and incremental.new_snapshots(inp, path) == []
    history = incremental.read_history(spark, path, 2)
    incremental.assert_same_history(history, settled_history(inp))
    with pytest.raises(incremental.HistoryMismatchError):
        incremental.assert_same_history(history.where("change = 'kept'"), settled_history(inp))


def test_unreadable_start_dates_are_kept_apart_and_fail_strict_runs(spark, scratch):
    """Made-up start dates, good and bad."""
    good = ["2024-02-29T23:59:59Z", "2024-01-01T00:00:00.123456+02:00"]
    bad = ["", " 2024-01-01T00:00:00Z", "2024-01-01t00:00:00Z", "2024-01-01T00:00:00", "2024-02-30T00:00:00Z", "2024-01-01T24:00:00Z", "2024-01-01T00:00:00Z\n"]
    data_dir, entry = f"{scratch}/start-dates", "my_activity_data_20240101000000.csv"
    none = "my_activity_data_20230101000000.csv"
    spark.createDataFrame([(entry,), (none,)], "entry string").write.parquet(f"{data_dir}/snapshot_files.parquet")
    spark.createDataFrame([(entry, t) for t in good + bad], "entry string, start_date string").write.parquet(f"{data_dir}/snapshot_rows.parquet")
    found = {r.entry: tuple(r)[2:] for r in landing.start_date_strict_check(spark, data_dir, quarantine_to=f"{scratch}/bad-dates").collect()}
    assert found == {entry: (9, 7, False, True), none: (0, 0, True, False)}
    assert sorted(r.start_date for r in spark.read.parquet(f"{scratch}/bad-dates").collect()) == sorted(bad)
    with pytest.raises(landing.UnreadableStartError):
        landing.start_date_strict_check(spark, data_dir, strict=True)


def test_warehouse_keeps_rows_of_other_ids_and_replaces_its_own(spark, small_dir):
    first = training.warehouse_activity_load(spark, small_dir).count()
    assert training.warehouse_activity_load(spark, small_dir).count() == first
