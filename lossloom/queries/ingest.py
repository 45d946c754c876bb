"""CSV ingestion queries and pre-training validation of the training and test inputs."""

from pyspark.sql import DataFrame, SparkSession

from lossloom.operators.csv_lines import infer_types, validate_lines, reconcile_files
from lossloom.plans.ingest import load_csv_lines, profile_csv_lines, validate_inputs
from lossloom.queries import inputs
from lossloom.queries import sql_fragments as sql
from lossloom.schema import CATEGORICAL, CLAIM_COLUMNS, CONTINUOUS
from lossloom.sources.csv_files import infer_and_parse
from lossloom.workspace import new_folder


def cardinality_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile categorical CSV columns to find those whose cardinality is too high for trees."""
    return profile_csv_lines(inputs.read_csv_line_table(spark, sf_dir))


CSV_CARDINALITY_SQL = f"""
SELECT feature, position::INT AS cat_index, count(DISTINCT cells[position + 1]) AS cat_num
FROM {sql.names(CATEGORICAL)}
LEFT JOIN {sql.VALIDATED_LINES} ON verdict NOT IN ('header', 'blank', 'bad_quoting')
GROUP BY ALL ORDER BY cat_num, cat_index
"""


def csv_typed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV files into a table with the declared schema, quarantining invalid lines."""
    claims = load_csv_lines(
        inputs.read_csv_line_table(spark, sf_dir), new_folder(spark, "csv-load")
    )
    return claims.select("line_id", "id", *inputs.feature_arrays(), "loss")


CSV_TYPED_LOAD_SQL = f"""
SELECT line_id, cells[1]::BIGINT AS id, cells[2:117] AS cats, cells[118:131]::DOUBLE[] AS conts,
       cells[132]::DOUBLE AS loss
FROM {sql.VALIDATED_LINES} WHERE verdict = 'accepted'
"""


def csv_inferred_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse CSV lines as the training commands do: infer the schema and reject invalid lines."""
    parsed_csv = infer_and_parse(
        inputs.read_csv_line_table(spark, sf_dir), list(CLAIM_COLUMNS)
    )
    return parsed_csv.claims.select("id", *inputs.feature_arrays(), "loss")


CSV_INFERRED_LOAD_SQL = f"""
SELECT try_cast(cells[1] AS BIGINT) AS id, cells[2:117] AS cats,
       try_cast(cells[118:131] AS DOUBLE[]) AS conts, try_cast(cells[132] AS DOUBLE) AS loss
FROM {sql.VALIDATED_LINES}
WHERE verdict IN ('accepted', 'bad_id', 'bad_number')
  AND regexp_full_match(cells[1], '[+-]?[0-9]+') AND id IS NOT NULL
  AND len(list_filter(cells[118:], lambda cell:
      NOT regexp_full_match(lower(cell), 'nan|[+-]?inf(inity)?')
      AND (regexp_full_match(cell, '{sql.DECIMAL_PATTERN}')
           AND isfinite(try_cast(cell AS DOUBLE))) IS NOT TRUE)) = 0
"""


def csv_file_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each CSV file's line counts: header, blank, accepted, and rejected by reason."""
    return reconcile_files(validate_lines(inputs.read_csv_line_table(spark, sf_dir)))


CSV_FILE_RECONCILIATION_SQL = f"""
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (verdict = 'header') AS header_lines,
       count(*) FILTER (verdict = 'blank') AS blank_lines,
       count(*) FILTER (verdict = 'bad_quoting') AS bad_quoting,
       count(*) FILTER (verdict = 'bad_cell_count') AS bad_cell_count,
       count(*) FILTER (verdict = 'bad_id') AS bad_id,
       count(*) FILTER (verdict = 'bad_number') AS bad_number,
       count(*) FILTER (verdict = 'accepted') AS accepted_lines
FROM {sql.VALIDATED_LINES} GROUP BY file_name
"""


def csv_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each column's type per file and overall, to find files that force type widening."""
    return infer_types(inputs.read_csv_line_table(spark, sf_dir))


CSV_TYPE_INFERENCE_SQL = f"""
WITH ranked AS (
    SELECT *, CASE
        WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL THEN 1
        WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(cell, '{sql.DECIMAL_PATTERN}')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN 3
        WHEN cell IS NOT NULL THEN 4 END AS width
    FROM (SELECT file_name, unnest({list(CLAIM_COLUMNS)}) AS column_name, unnest(cells) AS cell
          FROM {sql.VALIDATED_LINES} WHERE verdict IN ('bad_id', 'bad_number', 'accepted')))
SELECT file_name, column_name, count(cell) AS filled_cells,
       ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS file_type,
       ['int', 'bigint', 'double', 'string'][
           coalesce(max(max(width)) OVER (PARTITION BY column_name), 4)] AS overall_type
FROM ranked GROUP BY file_name, column_name
"""


def training_input_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing values and duplicate ids that would break or bias a long training run."""
    train_df = inputs.read_train_claims(spark, sf_dir)
    test_df = inputs.read_test_claims(spark, sf_dir)
    return validate_inputs(
        train_df, test_df, quarantine=new_folder(spark, "unlabelled")
    )


TRAINING_INPUT_VALIDATION_SQL = f"""
WITH claims AS {sql.ALL_CLAIMS},
problems AS (
    SELECT source, id, feature AS column_name, if(category IS NULL, 'null', NULL) AS problem
    FROM {sql.cells("claims", CATEGORICAL, "source", "id")}
    UNION ALL
    SELECT source, id, feature, CASE WHEN category IS NULL THEN 'null'
        WHEN isnan(category) THEN 'nan' WHEN isinf(category) THEN 'infinite' END
    FROM {sql.cells("claims", [*CONTINUOUS, "loss"], "source", "id")}
    WHERE source = 'train' OR feature <> 'loss'
    UNION ALL
    SELECT source, id, 'id', 'repeated' FROM claims
    QUALIFY count(*) OVER (PARTITION BY source, id) > 1
    UNION ALL
    SELECT source, id, 'id', 'in_both' FROM claims
    QUALIFY count(DISTINCT source) OVER (PARTITION BY id) > 1)
SELECT source, column_name, problem, count(*) AS row_count, count(*) / all_rows AS row_share,
       min(id) AS first_id
FROM problems JOIN (SELECT source, count(*) AS all_rows FROM claims GROUP BY source) USING (source)
WHERE problem IS NOT NULL GROUP BY source, column_name, problem, all_rows
"""
