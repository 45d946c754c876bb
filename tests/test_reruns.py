"""Test that jobs produce the same tables when their input is split, replayed or interrupted."""

from itertools import count
from pathlib import Path

import pytest
from lossloom.operators.csv_lines import REJECTION_REASONS
from lossloom.plans.ingest import load_csv_lines
from lossloom.queries import encoding, inputs
from lossloom.queries import sql_fragments as sql
from lossloom.sources.csv_files import read_csv_lines
from lossloom.streaming.claims import score_messages
from lossloom.workspace import job_folder, new_folder
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal

_NULL_ID_MESSAGES_SQL = f"SELECT message_id FROM {sql.MESSAGES} WHERE id IS NULL"
_REJECTED_LINES_SQL = f"""
    SELECT line_id, file_name, line_no, line_text, verdict AS reason
    FROM {sql.VALIDATED_LINES} WHERE verdict IN {REJECTION_REASONS}"""
_INVALID_SETTLEMENTS_SQL = """
    SELECT DISTINCT settlement_id FROM claim_settlements
    WHERE id IS NULL OR isfinite(loss) IS NOT TRUE"""
_UNMATCHED_SETTLEMENTS_SQL = f"""
    SELECT DISTINCT settlement_id FROM claim_settlements ANTI JOIN {sql.ALL_CLAIMS} USING (id)"""


def test_reloading_input_appends_only_new_lines(spark, odd_tables, tmp_path):
    lines_df = inputs.read_csv_line_table(spark, odd_tables)
    load_csv_lines(lines_df.filter("line_no < 20"), str(tmp_path))
    accepted_sql = (
        f"SELECT line_id FROM {sql.VALIDATED_LINES} WHERE verdict = 'accepted'"
    )
    assert_matches_sql(
        load_csv_lines(lines_df, str(tmp_path)).select("line_id"),
        accepted_sql,
        odd_tables,
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").drop("commit")
    assert_matches_sql(rejected_df, _REJECTED_LINES_SQL, odd_tables)


def write_input_file(path: Path, ids: list) -> str:
    lines = (
        made_up.csv_line({"id": claim_id, "cat1": hash((claim_id, 1))})
        for claim_id in ids
    )
    path.write_text("\n".join(["header", *lines]))
    return str(path)


def test_overwritten_file_is_loaded_with_new_line_ids(spark, tmp_path):
    for ids in (["x"], [1, 2, "y"], [3, 4], [3, 4]):
        lines_df = read_csv_lines(spark, write_input_file(tmp_path / "daily.csv", ids))
        claims_df = load_csv_lines(lines_df, f"{tmp_path}/job")
    rejected_df = spark.read.parquet(f"{tmp_path}/job/rejected")
    assert_rows_equal(claims_df.select("id"), zip([1, 2, 3, 4]))
    line_ids = [row.line_id for row in claims_df.collect() + rejected_df.collect()]
    assert len(set(line_ids)) == len(line_ids) == 6


def test_load_does_not_retain_copy_of_input(spark, tmp_path):
    path = tmp_path / "large.csv"
    with job_folder(spark):
        load_csv_lines(
            read_csv_lines(spark, write_input_file(path, range(5000))),
            f"{tmp_path}/job",
        )
        staged_bytes = sum(
            file.stat().st_size
            for file in Path(new_folder(spark, "any")).parent.rglob("part-*")
        )
    assert staged_bytes < path.stat().st_size / 100
    assert sorted(entry.name for entry in (tmp_path / "job").iterdir()) == [
        "claims",
        "rejected",
    ]


def test_category_index_extend_is_idempotent(spark, odd_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(encoding, "new_folder", lambda *_: str(tmp_path))
    encoding.category_index_extend(spark, odd_tables)
    rerun_df = encoding.category_index_extend(spark, odd_tables)
    assert_matches_sql(rerun_df, encoding.CATEGORY_INDEX_EXTEND_SQL, odd_tables)
