"""Test I/O for CSV files, score files, stored tables and the shared folder."""

from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession

from lossloom.errors import InputError
from lossloom.operators.small_tables import create_small_table
from lossloom.plans.ingest import profile_csv_lines, validate_inputs
from lossloom.sources import files
from lossloom.sources.claims import read_claims, read_with_rejects
from lossloom.sources.csv_files import read_csv_lines, read_header
from lossloom.workspace import (
    ScratchFolder,
    checkpoint_rows,
    job_folder,
    new_folder,
    get_shared_folder,
    staged,
)
from tests.compare import assert_rows_equal


def scores(spark: SparkSession, *rows: tuple[int, float]) -> DataFrame:
    return create_small_table(spark, rows, "id bigint, prediction double")


def test_csv_profile_handles_bom_crlf_and_trailing_blank_line(spark, tmp_path, capsys):
    path = tmp_path / "codes.csv"
    path.write_text(
        "cat1,cat2,cat3\r\np,p,q\r\np,,r\r\np,q,s\r\n\r\n", encoding="utf-8-sig"
    )
    profile_df = profile_csv_lines(
        read_csv_lines(spark, str(path)), read_header(spark, str(path))
    )
    assert profile_df.collect() == [("cat1", 1, 1), ("cat2", 2, 2), ("cat3", 3, 3)]
    assert "cat_num" in capsys.readouterr().out
    assert_rows_equal(spark.sql("SELECT cat2 FROM event"), [("p",), (None,), ("q",)])


def test_lines_are_numbered_across_splits(spark, spark_setting, tmp_path):
    expected = []
    for name, num_lines in (("a", 150), ("b", 3)):
        lines = [f"{name} {i}" * (i % 3) for i in range(num_lines)]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
        expected += enumerate(lines, 1)
    spark_setting("spark.sql.files.maxPartitionBytes", "100")
    lines_df = read_csv_lines(spark, str(tmp_path))
    spark_setting("spark.sql.files.maxPartitionBytes", "170")
    assert_rows_equal(
        lines_df.drop("file_name"), [(i, *line) for i, line in enumerate(expected, 1)]
    )


def test_csv_schema_does_not_depend_on_column_values(spark, tmp_path):
    path = tmp_path / "claims.csv"
    path.write_text(
        'id,cat1,cat2,cont1,cont2,loss\n1,007,"a,""b""",,,5\n2,7, x,0.5,,6\n'
    )
    claims_df = read_claims(spark, str(path))
    assert [dtype for _, dtype in claims_df.dtypes] == [
        "bigint",
        *["string"] * 2,
        *["double"] * 3,
    ]
    assert_rows_equal(
        claims_df, [(1, "007", 'a,"b"', None, None, 5), (2, "7", " x", 0.5, None, 6)]
    )


def test_rejects_malformed_lines_and_infers_string_column(spark, tmp_path):
    # The malformed lines are synthetic test data.
    malformed = {
        '3,"1,234.5",n,7': "bad_number",
        "4,0.5": "bad_cell_count",
        '5,"0': "bad_quoting",
    }
    malformed |= {"x,0.5,n,7": "bad_id", "6,n/a,n,7": "bad_number"}
    valid = ["1,NaN,north,5", "-2,1e2,12,", "7,,south,1"]
    (tmp_path / "a.csv").write_text(
        "\n".join(["id,cont1,region,loss", *malformed, *valid])
    )
    (tmp_path / "b.csv").write_text(
        '"id","cont1","region","loss"\r\n8,1,w,2\r\n', "utf-8-sig"
    )
    (tmp_path / "c.csv").write_text("id,loss,region,cont1\n9,1,w,2\n")
    claims_df, rejected_df = read_with_rejects(spark, str(tmp_path))
    assert_rows_equal(
        claims_df,
        [
            (1, nan, "north", 5),
            (-2, 100, "12", None),
            (7, None, "south", 1),
            (8, 1, "w", 2),
        ],
    )
    header_mismatches = dict.fromkeys(
        ["id,loss,region,cont1", "9,1,w,2"], "other_header"
    )
    assert_rows_equal(
        rejected_df.select("line_text", "reason"),
        (malformed | header_mismatches).items(),
    )
    assert_rows_equal(
        read_with_rejects(spark, str(tmp_path), strict=True)[0].select("id"),
        [(7,), (8,)],
    )


@pytest.mark.parametrize("form", ["csv", "parquet"])
def test_reads_partitioned_directories_and_glob_patterns(spark, tmp_path, form):
    df = spark.range(4).selectExpr(
        "id", "id / 2 loss", "lpad(id, 2, '0') cat1", "id % 2 day"
    )
    partition_cols = ["day", "cat1"] if form == "parquet" else ["day"]
    df.write.save(f"{tmp_path}/t", form, partitionBy=partition_cols, header=True)
    expected = df.drop("day").collect()
    assert_rows_equal(read_claims(spark, f"{tmp_path}/t"), expected)
    assert_rows_equal(read_claims(spark, f"{tmp_path}/t/day=1/*"), expected[1::2])
    with pytest.raises(FileNotFoundError):
        read_claims(spark, f"{tmp_path}/t/none*")


def test_validation_quarantines_rows_with_null_or_non_finite_loss(spark, tmp_path):
    rows = [(1, 2.0), (2, None), (3, nan), (4, -inf)]
    train_df = create_small_table(spark, rows, "id bigint, loss double").selectExpr(
        "*", "'a' cat1", "0D cont1"
    )
    validate_inputs(train_df, train_df.drop("loss"), f"{tmp_path}/aside")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/aside").select("id", "loss"), rows[1:]
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert Path(new_folder(spark, "any")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_job_cleans_up_only_its_own_intermediate_data(spark):
    shared_dir = Path(get_shared_folder(spark))
    retained_df = staged(spark.range(3), "kept")
    with pytest.raises(OSError, match="stopped"), job_folder(spark):
        with ScratchFolder(spark, "inner") as scratch:
            copies = (
                scratch.staged(retained_df),
                staged(retained_df, "copy"),
                checkpoint_rows(retained_df),
            )
        (job_dir,) = shared_dir.glob("job-*")
        assert not list(job_dir.rglob("inner-*")) and list(job_dir.rglob("rdd-*"))
        assert copies[1].count() == copies[2].count() == 3
        raise OSError("stopped")
    assert not job_dir.exists() and checkpoint_rows(retained_df).count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
