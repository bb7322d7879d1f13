"""Ingestion checks against hand-computed results, using synthetic input data."""

from datetime import date, datetime

from crossgrain.plans import intake, merging
from crossgrain.queries import loading
from tests.helpers import create_df, collect_sorted, write_data_folder
from tests.odd_data import make_edge_case_tables


def day(day_of_month):
    return date(2024, 1, day_of_month)


def test_detects_duplicates_in_resent_file_regardless_of_formatting(spark, tmp_path):
    files = [
        ("z.txt", datetime(2024, 1, 1), "1:\n7,3,2021-01-02\n8,3,2021-01-02"),
        ("a.txt", datetime(2024, 1, 2), "01:\r\n 7 ,+3,2021-01-02\r\n8,4,2021-01-02"),
        (
            "b.txt",
            datetime(2024, 1, 2),
            "2:\n7,3,2021-01-02\n7,3,2021-01-02\n7,3,2021-01-02",
        ),
    ]
    duplicates_df = loading.rating_file_repeats(
        spark, write_data_folder(tmp_path, rating_files=files)
    )
    assert collect_sorted(duplicates_df) == [("a.txt", 1, 2, 1), ("b.txt", 2, 3, 2)]


def test_title_conflicts_require_differing_values(spark, tmp_path):
    lines = [
        "1,2001,Same",
        " 1,2001, Same",
        "2,NULL,Old",
        "2,NULL,Old",
        "2,1999,New",
        "2,x,Bad",
    ]
    folder = write_data_folder(tmp_path, title_lines=[(line,) for line in lines])
    assert collect_sorted(loading.title_conflicts(spark, folder)) == [
        (2, 1000, "Old", 2, 1999, "New")
    ]


def test_reconciliation_compares_latest_ratings_of_incoming_movies(spark):
    stored = [(1, 9, 2, day(1)), (1, 9, 5, day(2)), (2, 9, 3, None), (3, 9, 1, day(1))]
    stored += [(None, 9, 1, day(1)), (1, 8, 1, day(1))]
    incoming = [
        (1, 9, 5, day(1)),
        (2, 9, 4, day(1)),
        (4, 9, 4, day(1)),
        (4, 7, 4, day(1)),
    ]
    result_df = intake.reconcile(
        create_df(spark, "ratings", stored), create_df(spark, "ratings", incoming)
    )
    assert collect_sorted(result_df) == [(7, 0, 0, 1, 0), (9, 1, 1, 1, 1)]


def test_feed_delay_summary_deduplicates_events(spark):
    received_at = datetime(2024, 1, 21, 23, 59)
    events = [(1, 1, 3, day(21 - delay), received_at, delay) for delay in range(1, 21)]
    events += events[-1:] * 30 + [(1, 1, 3, None, datetime(2024, 1, 22), 99)]
    assert collect_sorted(
        intake.summarise_feed_delays(create_df(spark, "rating_feed", events))
    ) == [
        (day(21), 20, 30, 10, 19, 20),
        (day(22), 1, 0, None, None, None),
    ]


def test_history_merges_consecutive_periods_with_same_rating(spark):
    stored = [
        (1, 9, rating, day(n), None, None)
        for n, rating in [(1, 4), (2, 4), (3, 5), (4, 4)]
    ]
    events = [
        (1, 9, 2, day(3), datetime(2024, 2, 1), 1),
        (1, 9, 1, None, datetime(2024, 2, 1), 2),
    ]
    history_df = merging.build_rating_history(
        create_df(spark, "rating_feed", stored + events)
    )
    assert collect_sorted(history_df.select("valid_from", "valid_until", "rating")) == [
        (day(1), day(3), 4),
        (day(3), day(4), 2),
        (day(4), None, 4),
        (None, day(1), 1),
    ]


def test_history_as_of_date_matches_merge_of_events_up_to_that_date(spark):
    events_df = create_df(
        spark, "rating_feed", make_edge_case_tables(seed=8)["rating_feed"]
    )
    history = merging.build_rating_history(events_df).collect()
    for as_of in (date(2022, 6, 14), date(2022, 6, 15), date(2030, 1, 1)):
        as_of_df = events_df.filter(
            events_df.review_date.isNull() | (events_df.review_date <= as_of)
        )
        merged_df = merging.latest_events(as_of_df)
        snapshot = [
            r[:3] for r in history if (r[3] or date.min) <= as_of < (r[4] or date.max)
        ]
        assert sorted(snapshot) == collect_sorted(
            merged_df.select("user_id", "movie_id", "rating")
        )


def test_current_history_rows_match_merged_ratings_including_null_dates(spark):
    undated_event = (404, 404, 3, None, None, None)
    events_df = create_df(
        spark,
        "rating_feed",
        [*make_edge_case_tables(seed=8)["rating_feed"], undated_event],
    )
    current_df = merging.build_rating_history(events_df).filter("valid_until IS NULL")
    columns = ["user_id", "movie_id", "rating"]
    assert collect_sorted(current_df[columns]) == collect_sorted(
        merging.latest_events(events_df)[columns]
    )
