"""Encode claim columns as feature vectors for the learners."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossloom.concurrency import run_concurrently
from lossloom.errors import InputError
from lossloom.functions.columns import finite_sql, quoted, sum_or_zero
from lossloom.operators.indexing import CategoryIndex, Vocabulary, index_column
from lossloom.operators.roles import categorical_columns, encoded_name, require_columns
from lossloom.operators.small_tables import create_small_table
from lossloom.sources.files import read_json, write_json

# Size limit for the labels of high-cardinality columns embedded in an exported model.
EXPORTED_VALUE_BYTES = 64 << 20


@dataclass(frozen=True)
class FeatureEncoder:
    """Index categorical columns by frequency and impute missing numbers with the column mean.

    Rows are never dropped. With ``one_hot``, each category gets its own binary feature, and the
    vectors are sparse.
    """

    columns: Sequence[str]
    index: CategoryIndex
    fills: Mapping[str, float]
    one_hot: bool = False

    @classmethod
    def fit(
        cls,
        claims: DataFrame,
        columns: Sequence[str],
        scoring_df: DataFrame | None = None,
    ) -> Self:
        """Fit category indexes and column means on ``claims``. The loss is never read.

        Values in ``scoring_df``, the claims to be scored, also contribute to the category indexes.
        """
        if not columns:
            raise InputError("There are no feature columns")
        categorical = categorical_columns(columns)
        continuous = [name for name in columns if name not in categorical]
        text_cols = [
            col
            for col, dtype in claims.dtypes
            if col in continuous and dtype == "string"
        ]
        if text_cols:
            raise InputError(
                f"Drop these text columns, or name them cat...: {', '.join(text_cols)}"
            )
        categories_df = claims.selectExpr(*map(quoted, categorical))
        if scoring_df is not None:
            categories_df = categories_df.union(
                scoring_df.selectExpr(*map(quoted, categorical))
            )
        mean_exprs = [f"coalesce(avg({finite_sql(name)}), 0D)" for name in continuous]
        index, fill_values = run_concurrently(
            claims.sparkSession,
            lambda: CategoryIndex.fit(categories_df, categorical),
            lambda: claims.selectExpr(*mean_exprs).first() if mean_exprs else (),
        )
        return cls(list(columns), index, dict(zip(continuous, fill_values)))

    def narrowed(self, columns: Sequence[str]) -> Self:
        """Return an encoder restricted to ``columns``, reusing the fitted encodings."""
        vocabs = {
            name: self.index.vocabularies[name] for name in categorical_columns(columns)
        }
        return replace(
            self, columns=list(columns), index=replace(self.index, vocabularies=vocabs)
        )

    @property
    def element_names(self) -> list[str]:
        """The feature names, in vector order."""
        return [attribute["name"] for _, attribute in self._elements()]

    def encode(self, claims: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the encoded ``features`` vector.

        The vector's metadata holds each feature's name and cardinality. Tree learners use it to
        identify categorical features, and it is preserved in Parquet.
        """
        require_columns(claims, self.columns)
        df = self.index.apply(claims)
        if self.one_hot:
            df = df.selectExpr(*map(quoted, keep_cols), *self._named_inputs())
            for stage in self._assembly(claims.sparkSession):
                df = stage.transform(df)
            vector = F.col("features")
        else:
            vector = array_to_vector(
                F.expr(f"array({', '.join(self._inputs().values())})")
            )
        return df.select(*keep_cols, self._as_features(vector))

    def pack(self, claims: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Encode rows compactly for shuffles. They group and sort like the output of ``encode``.

        Low-cardinality indexes take a byte instead of a double. Sparse vectors are unchanged.
        """
        if self.one_hot:
            return self.encode(claims, keep_cols)
        require_columns(claims, self.columns)
        exprs = (f"{expr} AS {name}" for name, (expr, _) in self._packing().items())
        return self.index.apply(claims).selectExpr(*map(quoted, keep_cols), *exprs)

    def unpack(self, packed_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Convert the output of ``pack`` to the format returned by ``encode``."""
        if self.one_hot:
            return packed_df
        exprs = (
            f"cast({name} AS array<double>)" if is_array else f"array({name})"
            for name, (_, is_array) in self._packing().items()
        )
        vector = array_to_vector(F.expr(f"concat({', '.join(exprs)})"))
        return packed_df.select(*keep_cols, self._as_features(vector))

    def _packing(self) -> dict[str, tuple[str, bool]]:
        """Map each packed column, in vector order, to its SQL and whether it is an index array."""
        vocabularies, specs = self.index.vocabularies, []
        for is_categorical, group in groupby(
            self.columns, lambda name: name in vocabularies
        ):
            names = list(group)
            if is_categorical:
                dtype = (
                    "tinyint"
                    if all(vocabularies[name].size < 128 for name in names)
                    else "int"
                )
                indexes = (f"{dtype}({quoted(index_column(name))})" for name in names)
                specs.append((f"array({', '.join(indexes)})", True))
            else:
                specs += [(finite_sql(name, self.fills[name]), False) for name in names]
        return {f"packed_{i}": spec for i, spec in enumerate(specs)}

    def _as_features(self, vector: Column) -> Column:
        attributes, elements = {}, self._elements()
        for i, (attr_type, attribute) in enumerate(elements):
            attributes.setdefault(attr_type, []).append({"idx": i, **attribute})
        metadata = {"ml_attr": {"num_attrs": len(elements), "attrs": attributes}}
        return vector.alias("features", metadata=metadata)

    def stages(self, spark: SparkSession) -> tuple[list[Transformer], list[str]]:
        """Return built-in MLlib stages equivalent to ``encode``, and all the columns they add."""
        vocabularies = self.index.vocabularies
        wide_cols = [
            name
            for name, vocabulary in vocabularies.items()
            if vocabulary.values is None
        ]
        lookups = (
            self.index.lookup_sql(name)
            for name in vocabularies
            if name not in wide_cols
        )
        index_sql = f"SELECT {', '.join(['*', *lookups])} FROM __THIS__"
        statement = f"SELECT *, {', '.join(self._named_inputs())} FROM ({index_sql})"
        assembly = self._assembly(spark)
        added_cols = {
            *map(index_column, vocabularies),
            *self._inputs(),
            *assembly[-1].getInputCols(),
        }
        stages = [
            *self._indexers(wide_cols),
            SQLTransformer(statement=statement),
            *assembly,
        ]
        return stages, [*sorted(added_cols), "features"]

    def _indexers(self, wide_cols: Sequence[str]) -> list[StringIndexerModel]:
        if not wide_cols:
            return []
        df = self.index.wide_table
        if (
            df.agg(sum_or_zero(F.octet_length("category") + 16)).first()[0]
            > EXPORTED_VALUE_BYTES
        ):
            raise InputError(
                f"Too many values for a plain model in {', '.join(wide_cols)}"
            )
        labels = {name: [] for name in wide_cols}
        for row in (
            df.filter(F.col("feature").isin(wide_cols))
            .orderBy("category_index")
            .collect()
        ):
            labels[row.feature].append(row.category)
        return [
            StringIndexerModel.from_labels(
                labels[name], name, index_column(name), "keep"
            )
            for name in wide_cols
        ]

    def _inputs(self) -> dict[str, str]:
        """Map a generated alias for each column to the SQL expression for its numeric value."""

        def to_numeric_sql(name: str) -> str:
            if name in self.index.vocabularies:
                return f"double({quoted(index_column(name))})"
            return finite_sql(name, self.fills[name])

        return {
            f"input_{i}": to_numeric_sql(name) for i, name in enumerate(self.columns)
        }

    def _named_inputs(self) -> list[str]:
        return [f"{expr} AS {name}" for name, expr in self._inputs().items()]

    def _assembly(self, spark: SparkSession) -> list[Transformer]:
        """Build the MLlib stages that assemble the aliased inputs into ``features``."""
        inputs = dict(
            zip(self._inputs(), map(self.index.vocabularies.get, self.columns))
        )
        sizes = {
            name: vocab.size for name, vocab in inputs.items() if vocab and self.one_hot
        }
        one_hot_cols = {name: f"{name}_slots" for name, size in sizes.items() if size}
        input_cols = [
            one_hot_cols.get(name, name) for name in inputs if sizes.get(name) != 0
        ]
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        if not one_hot_cols:
            return [assembler]
        # Null and unseen values map to the last index, which is dropped from the vector.
        encoder = OneHotEncoder(
            inputCols=list(one_hot_cols),
            outputCols=list(one_hot_cols.values()),
            dropLast=True,
        )
        last_indexes = [[float(sizes[name]) for name in one_hot_cols]]
        schema = ", ".join(f"{name} double" for name in one_hot_cols)
        return [encoder.fit(create_small_table(spark, last_indexes, schema)), assembler]

    def _elements(self) -> list[tuple[str, dict]]:
        """Return the MLlib attribute type and fields of each vector element."""
        elements = []
        for column in self.columns:
            name, vocabulary = encoded_name(column), self.index.vocabularies.get(column)
            if vocabulary is None:
                elements.append(("numeric", {"name": name}))
            elif self.one_hot:
                elements += [
                    ("binary", {"name": f"{name}={i}"}) for i in range(vocabulary.size)
                ]
            else:
                elements.append(
                    (
                        "nominal",
                        {"name": name, "num_vals": max(vocabulary.categories, 1)},
                    )
                )
        return elements

    def identity(self) -> object:
        """Return a plain-value fingerprint that is equal exactly for equivalent encoders."""
        df = self.index.wide_table
        checksum_sql = "bit_xor(xxhash64(feature, category, category_index))"
        checksum = None if df is None else df.selectExpr(checksum_sql).first()[0]
        return self._inputs(), self.one_hot, dict(self.index.vocabularies), checksum

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the feature order and all encodings to the model directory."""
        vocabularies = {
            name: asdict(entry) for name, entry in self.index.vocabularies.items()
        }
        metadata = {
            "columns": self.columns,
            "fills": self.fills,
            "one_hot": self.one_hot,
        }
        write_json(
            spark,
            f"{model_dir}/encoder.json",
            metadata | {"vocabularies": vocabularies},
        )
        if self.index.wide_table is not None:
            self.index.wide_table.write.parquet(f"{model_dir}/wide_index")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load an encoder written by ``save``."""
        metadata = read_json(spark, f"{model_dir}/encoder.json")
        serialized_vocabs = metadata.pop("vocabularies")
        vocabularies = {
            name: Vocabulary(**entry) for name, entry in serialized_vocabs.items()
        }
        has_wide_cols = any(entry.values is None for entry in vocabularies.values())
        wide_table = (
            spark.read.parquet(f"{model_dir}/wide_index") if has_wide_cols else None
        )
        return cls(index=CategoryIndex(vocabularies, wide_table), **metadata)
