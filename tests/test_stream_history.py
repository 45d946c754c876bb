"""Test that streams give the same results over many micro-batches while limiting history scans."""

import re
from datetime import timedelta

import pytest

from lossloom.operators.small_tables import create_small_table
from lossloom.queries import streams
from lossloom.schema import CATEGORICAL, FEED_SCHEMA, SETTLEMENT_SCHEMA
from lossloom.sources.tables import read_stream
from lossloom.streaming import history, labels, monitors
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan

NUM_BATCHES = 10


@pytest.fixture(autouse=True)
def few_state_stores(spark_setting) -> None:
    spark_setting("spark.sql.shuffle.partitions", "2")


def stream_one_file_per_batch(
    spark, tmp_path, table_name: str, batches: list[list[dict]]
):
    for rows in batches:
        path = made_up.append_table_file(tmp_path, table_name, rows)
    schema = FEED_SCHEMA if table_name == "claim_feed" else SETTLEMENT_SCHEMA
    return read_stream(spark, path, schema, bytes_per_trigger=1)


def stream_in_random_order(spark, tmp_path, table_name: str):
    batches = [
        made_up.EDGE_CASE_ROWS[table_name][start::NUM_BATCHES]
        for start in range(NUM_BATCHES)
    ]
    return stream_one_file_per_batch(spark, tmp_path, table_name, batches)


def test_settlement_matching_across_batches_with_compaction(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "COMPACT_AFTER", 3)
    input_streams = (
        stream_in_random_order(spark, tmp_path, name)
        for name in ("claim_feed", "claim_settlements")
    )
    matches_df = labels.match_messages_with_settlements(
        *input_streams, f"{tmp_path}/job"
    )
    assert_matches_sql(matches_df, streams.CLAIM_SETTLEMENT_MATCH_SQL, odd_tables)
    assert len(list(tmp_path.glob("job/matches/commit=*"))) == NUM_BATCHES
    assert list(tmp_path.glob("job/events/*/*/snapshot=8"))


def test_history_scan_is_pruned_by_period_and_event_type(spark, tmp_path):
    def create_events(*rows: tuple):
        events = [
            (is_message, claim_id, made_up.START_TIME + timedelta(days=day))
            for is_message, claim_id, day in rows
        ]
        return create_small_table(
            spark, events, "is_message boolean, id bigint, at timestamp"
        )

    history_df = create_events(
        *(
            (is_message, claim_id, day)
            for is_message in (True, False)
            for claim_id in (1, 2)
            for day in range(6)
        )
    )
    event_history = history.EventHistory(
        spark, str(tmp_path), history_df.schema, hours=24
    )
    event_history.commit(history_df, 0)
    candidates_df = event_history.partners(create_events((True, 1, 3)))
    assert_rows_equal(
        candidates_df[history_df.columns].collect(),
        create_events((False, 1, 3), (False, 1, 4)).collect(),
    )
    scanned_partitions = {
        re.search(r"(\w+)/period(\d+)", file).groups()
        for file in candidates_df.inputFiles()
    }
    assert [event_type for event_type, _ in scanned_partitions] == ["settlements"] * 2


def test_cardinality_profile_across_batches(spark, odd_tables, tmp_path):
    feed_df = stream_in_random_order(spark, tmp_path, "claim_feed")
    profile_df = monitors.track_cardinality(feed_df, CATEGORICAL, f"{tmp_path}/job")
    assert_matches_sql(profile_df, streams.FEED_CARDINALITY_SQL, odd_tables)
    assert len(list(tmp_path.glob("job/arrivals/commit=*"))) == NUM_BATCHES


def test_profile_rescans_column_only_when_latest_value_is_backdated(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_latest_arrivals = monitors.latest_arrivals

    def capture_plan(*args):
        plans.append(get_physical_plan(result_df := original_latest_arrivals(*args)))
        return result_df

    def ingest_and_get_arrival_days(
        message_id: int, day: int, category: str
    ) -> list[int]:
        received_at = made_up.START_TIME + timedelta(days=day)
        message = {
            "message_id": message_id,
            "received_at": received_at,
            "cat1": "same",
            "cat2": category,
        }
        feed_df = stream_one_file_per_batch(spark, tmp_path, "claim_feed", [[message]])
        profile_df = monitors.track_cardinality(
            feed_df, ["cat1", "cat2"], f"{tmp_path}/job"
        )
        arrivals = (
            profile_df.orderBy("feature").toArrow()["last_new_value_at"].to_pylist()
        )
        return [(arrival - made_up.START_TIME).days for arrival in arrivals]

    monkeypatch.setattr(monitors, "latest_arrivals", capture_plan)
    assert ingest_and_get_arrival_days(1, 1, "a") == [1, 1]
    assert ingest_and_get_arrival_days(2, 5, "b") == [1, 5]
    assert ingest_and_get_arrival_days(3, 9, "c") == [1, 9] and not plans
    assert ingest_and_get_arrival_days(4, 2, "c") == [1, 5]
    (plan,) = plans
    assert re.search(r"PartitionFilters: .*position#\d+ = 1\)", plan)
