"""Category indexes, feature vectors and one-hot vectors."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossloom.operators.indexing import CategoryIndex
from lossloom.plans.upkeep import extend_index, store_feature_vectors, store_index
from lossloom.queries import inputs
from lossloom.queries import sql_fragments as sql
from lossloom.schema import CATEGORICAL, CONTINUOUS, KEPT_CATEGORICAL
from lossloom.workspace import new_folder

INDEXED_VIEW = "indexed_claims"


def _indexed_cells_sql(fit_table: str, transform_table: str) -> str:
    """Build the CTEs ``claims`` (with row number ``line``), ``sizes`` and ``indexed``."""
    return f"""
WITH claims AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM {transform_table}),
learned AS {sql.category_index(fit_table, KEPT_CATEGORICAL)},
sizes AS (
    SELECT feature, count(category)::INT AS size,
           (sum(count(category)) OVER (ORDER BY position) - count(category))::INT AS first_slot
    FROM {sql.names(KEPT_CATEGORICAL)} LEFT JOIN learned USING (feature)
    GROUP BY feature, position),
indexed AS (
    SELECT line, list(coalesce(category_index, size) ORDER BY position) AS indexes,
           coalesce(list(first_slot + category_index ORDER BY position)
               FILTER (category_index IS NOT NULL), []) AS active_slots,
           (count(category) - count(category_index))::INT AS unseen_count,
           (count(*) - count(category))::INT AS null_count
    FROM {sql.cells("claims", KEPT_CATEGORICAL, "line")}
    JOIN sizes USING (feature) LEFT JOIN learned USING (feature, category) GROUP BY line)"""


def category_index_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index every categorical column over training and test claims to avoid unseen categories."""
    index = store_index(
        inputs.all_claims(spark, sf_dir), CATEGORICAL, new_folder(spark, "index")
    )
    return index.drop("first_message_id")


CATEGORY_INDEX_FIT_SQL = f"""
SELECT feature, category, category_index, row_count
FROM {sql.category_index(sql.ALL_CLAIMS, CATEGORICAL)}
"""


def category_index_extend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the feed's new categories to the stored index, preserving the indexes models use."""
    path = new_folder(spark, "index")
    store_index(inputs.all_claims(spark, sf_dir), CATEGORICAL, path)
    return extend_index(inputs.feed(spark, sf_dir), CATEGORICAL, path).drop("row_count")


CATEGORY_INDEX_EXTEND_SQL = f"""
WITH known AS {sql.category_index(sql.ALL_CLAIMS, CATEGORICAL)},
added AS (
    SELECT feature, category, min(message_id) AS first_message_id
    FROM {sql.cells("claim_feed", CATEGORICAL, "message_id")}
    ANTI JOIN known USING (feature, category) WHERE category IS NOT NULL GROUP BY ALL)
SELECT feature, category, category_index, NULL::BIGINT AS first_message_id FROM known
UNION ALL
SELECT feature, category,
       ((SELECT count(*) FROM known WHERE known.feature = added.feature) - 1
           + row_number() OVER (PARTITION BY feature ORDER BY first_message_id))::INT,
       first_message_id
FROM added
"""


def category_index_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the selected categorical columns of all claims as frequency-ordered indexes.

    The view ``indexed_claims`` has the same rows with each index in its own ``idx_`` column.
    """
    claims = inputs.all_claims(spark, sf_dir)
    index = CategoryIndex.fit(claims, KEPT_CATEGORICAL)
    indexed_df = index.apply(claims)
    indexed_df.createOrReplaceTempView(INDEXED_VIEW)
    return indexed_df.select("source", "id", index.indexes().alias("indexes"))


CATEGORY_INDEX_APPLY_SQL = f"""{_indexed_cells_sql(sql.ALL_CLAIMS, sql.ALL_CLAIMS)}
SELECT source, id, indexes FROM claims JOIN indexed USING (line)
"""


def unseen_category_encoding(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Encode test claims with an index fitted on training claims, counting unseen and null values.

    With ``strict``, a null or unseen value fails the query with an error naming its column.
    """
    index = CategoryIndex.fit(inputs.read_train_claims(spark, sf_dir), KEPT_CATEGORICAL)
    return index.coverage(inputs.read_test_claims(spark, sf_dir), ["id"], strict)


UNSEEN_CATEGORY_ENCODING_SQL = f"""{_indexed_cells_sql("claims_train", "claims_test")}
SELECT id, indexes, unseen_count, null_count FROM claims JOIN indexed USING (line)
"""


def feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble and store each claim's 125-element feature vector for reuse across models."""
    vectors = store_feature_vectors(
        inputs.read_train_claims(spark, sf_dir),
        inputs.read_test_claims(spark, sf_dir),
        KEPT_CATEGORICAL + CONTINUOUS,
        new_folder(spark, "feature-vectors"),
    )
    return vectors.withColumn("features", vector_to_array("features"))


FEATURE_VECTORS_SQL = f"""{_indexed_cells_sql(sql.ALL_CLAIMS, sql.ALL_CLAIMS)},
filled AS (
    SELECT line, position, if(isfinite(category), category, coalesce(avg(category)
        FILTER (isfinite(category) AND source = 'train') OVER (PARTITION BY position), 0)) AS x
    FROM {sql.cells("claims", CONTINUOUS, "line", "source")})
SELECT source, id, if(isfinite(loss), loss, NULL) AS label, indexes::DOUBLE[] || numbers AS features
FROM claims JOIN indexed USING (line)
JOIN (SELECT line, list(x ORDER BY position) AS numbers FROM filled GROUP BY line) USING (line)
"""


def one_hot_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the selected categorical columns as sparse one-hot vectors."""
    claims = inputs.all_claims(spark, sf_dir)
    index = CategoryIndex.fit(claims, KEPT_CATEGORICAL)
    return index.apply(claims).select(
        "source",
        "id",
        F.lit(sum(index.sizes)).alias("vector_size"),
        index.active_slots().alias("active_slots"),
    )


ONE_HOT_VECTORS_SQL = f"""{_indexed_cells_sql(sql.ALL_CLAIMS, sql.ALL_CLAIMS)}
SELECT source, id, (SELECT sum(size)::INT FROM sizes) AS vector_size, active_slots
FROM claims JOIN indexed USING (line)
"""
