"""Integer encoding, feature crosses and one-hot encoding for categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from atrium.defaults import FEATURE_CROSS_BASE, PLACEHOLDER_BSSIDS
from atrium.operators.joins import left_join_skipping_key
from atrium.operators.numbering import with_row_index
from atrium.operators.readings import TOP_WIFI
from atrium.sources.scratch import stage

REPORT_FEATURES = ("connected_wifi", *TOP_WIFI, "weekday", "hour")
SHOP_FEATURES = ("category_id", "mall_id", "shop_id")

_LOW_CARDINALITY_THRESHOLD = 64


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``features`` into ``(feature, value)`` rows, keeping ``id_columns`` and casting values to strings."""
    entries = ", ".join(
        f"struct('{name}' AS feature, string({name}) AS value)" for name in features
    )
    return df.selectExpr(*id_columns, f"inline(array({entries}))")


def _build_feature_case_sql(value_by_feature: dict[str, int]) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {value}L" for name, value in value_by_feature.items()
    )
    return f"CASE feature {cases} ELSE 0L END" if value_by_feature else "0L"


@dataclass(frozen=True)
class Vocabulary:
    """Maps the distinct values of each feature to codes 0 to n-1, in lexicographic order.

    ``codes`` is a DataFrame of ``(feature, value, code)`` because there can be billions of access
    points. Null and unseen values get the out-of-vocabulary code n, one past the feature's last code.
    """

    codes: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Vocabulary:
        """Build a vocabulary from the non-null values of the given columns."""
        return cls.of_values(unpivot_features(df, features))

    @classmethod
    def of_values(cls, values: DataFrame) -> Vocabulary:
        """Build a vocabulary from the non-null values in a DataFrame of ``(feature, value)``."""
        distinct_values = values.filter("value IS NOT NULL").distinct()
        indexed = with_row_index(distinct_values, ["feature", "value"], "overall")
        index_ranges = (
            indexed.groupBy("feature").agg(F.min("overall"), F.count("*")).collect()
        )
        offset_sql = _build_feature_case_sql(
            {feature: start for feature, start, _ in index_ranges}
        )
        codes = stage(
            indexed.selectExpr("feature", "value", f"overall - {offset_sql} AS code")
        )
        return cls(codes, {feature: size for feature, _, size in index_ranges})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a saved vocabulary."""
        codes = spark.read.schema("feature STRING, value STRING, code BIGINT").parquet(
            path
        )
        return cls(codes, dict(codes.groupBy("feature").count().collect()))

    def save(self, path: str) -> None:
        """Write the vocabulary as Parquet, overwriting any existing one."""
        self.codes.write.parquet(path, mode="overwrite")

    def size(self, feature: str) -> int:
        """Return the number of known values, which is also the out-of-vocabulary code."""
        return self.sizes.get(feature, 0)

    @cached_property
    def _common_codes(self) -> list[Row]:
        """The codes that most rows share: those of placeholder BSSIDs and low-cardinality features."""
        low_cardinality = [
            feature
            for feature, size in self.sizes.items()
            if size <= _LOW_CARDINALITY_THRESHOLD
        ]
        return self.codes.filter(
            F.col("feature").isin(low_cardinality)
            | F.col("value").isin(*PLACEHOLDER_BSSIDS)
        ).collect()

    def encode(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``<feature>_code`` for each given column. Common values are looked up in a map literal, not joined."""
        for name in features:
            common_rows = (row for row in self._common_codes if row.feature == name)
            entries = [
                F.lit(item) for row in common_rows for item in (row.value, row.code)
            ]
            common_code = F.create_map(*entries).cast("MAP<STRING, BIGINT>")[
                F.col("_value")
            ]
            df = df.withColumn("_value", F.col(name).cast("string"))
            code_cols = [common_code]
            if self.size(name) > _LOW_CARDINALITY_THRESHOLD:
                codes = self.codes.filter(f"feature = '{name}'").selectExpr(
                    "value AS _value", "code AS _code"
                )
                df = left_join_skipping_key(df, codes, ["_value"], PLACEHOLDER_BSSIDS)
                code_cols = [common_code, "_code"]
            df = df.withColumn(
                f"{name}_code", F.coalesce(*code_cols, F.lit(self.size(name)))
            ).drop("_value", "_code")
        return df

    def encode_values(self, values: DataFrame) -> DataFrame:
        """Replace ``value`` with ``code`` in the output of :func:`unpivot_features`."""
        common_codes = {
            (row.feature, row.value): row.code for row in self._common_codes
        }
        encoded = self._translate(values, "value", "code", common_codes)
        return encoded.withColumn(
            "code", F.expr(f"coalesce(code, {_build_feature_case_sql(self.sizes)})")
        ).drop("value")

    def decode_values(self, encoded: DataFrame) -> DataFrame:
        """Add the ``value`` of each ``(feature, code)``; null for the out-of-vocabulary code."""
        common_values = {
            (row.feature, row.code): row.value for row in self._common_codes
        }
        return self._translate(encoded, "code", "value", common_values)

    def _translate(
        self,
        df: DataFrame,
        input_col: str,
        output_col: str,
        common: dict[tuple, object],
    ) -> DataFrame:
        """Look up ``output_col`` by ``feature`` and ``input_col``, using ``common`` if possible, otherwise a join."""
        common_by_key = {
            f"{feature}={source}": target
            for (feature, source), target in common.items()
        }
        join_key = F.concat("feature", F.lit("="), F.col(input_col).cast("string"))
        dtype = self.codes.schema[output_col].dataType
        literal_map = F.create_map(
            *(F.lit(item) for entry in common_by_key.items() for item in entry)
        )
        lookup_df = self.codes.select(join_key.alias("_key"), output_col)
        joined = left_join_skipping_key(
            df.withColumn("_key", join_key), lookup_df, ["_key"], list(common_by_key)
        )
        literal_value = literal_map.cast(MapType(StringType(), dtype))[F.col("_key")]
        return joined.withColumn(
            output_col, F.coalesce(output_col, literal_value)
        ).drop("_key")


def with_feature_crosses(
    pairs: DataFrame,
    access_point_cols: Sequence[str],
    shop_count: int,
    min_base: int = FEATURE_CROSS_BASE,
) -> DataFrame:
    """Add ``<access point>_shop_id``, a unique ID for each combination of access point code and shop code.

    The multiplier grows with the number of shops to prevent collisions.
    """
    base = max(min_base, shop_count)
    crosses = (
        f"{name}_code * {base} + shop_id_code AS {name}_shop_id"
        for name in access_point_cols
    )
    return pairs.selectExpr("*", *crosses)


@dataclass(frozen=True)
class OneHotLayout:
    """Layout of a concatenated one-hot vector. ``widths`` maps each feature to its block width, in block order."""

    widths: dict[str, int]

    @property
    def width(self) -> int:
        """The total size of the vector."""
        return sum(self.widths.values())

    def slots(self, features: Sequence[str]) -> Column:
        """Return the active vector indices of the encoded features, in ascending order."""
        index_exprs, offset = [], 0
        for name, width in self.widths.items():
            if name in features:
                index_exprs.append(f"{offset}L + {name}_code")
            offset += width
        return F.expr(f"array({', '.join(index_exprs)})")

    def sparse_vector(self, indices: Column) -> Column:
        """Build a ``(size, indices, values)`` struct from one index per block, using 64 bits so any width fits."""
        return F.struct(
            F.lit(self.width).cast("long").alias("size"),
            indices.alias("indices"),
            F.array_repeat(F.lit(1.0), len(self.widths)).alias("values"),
        )


def as_mllib_vector(sparse_vector: Column) -> Column:
    """Convert a :meth:`OneHotLayout.sparse_vector` to an MLlib vector. Fails if it exceeds MLlib's 32-bit size."""
    vector_json = F.to_json(
        F.struct(sparse_vector.withField("type", F.lit(0)).alias("vector"))
    )
    return F.from_json(
        vector_json,
        StructType([StructField("vector", VectorUDT())]),
        {"mode": "FAILFAST"},
    ).vector


def read_vectors(spark: SparkSession, path: str, column: str = "features") -> DataFrame:
    """Read a Parquet table and convert its :meth:`OneHotLayout.sparse_vector` column to MLlib vectors."""
    return spark.read.parquet(path).withColumn(column, as_mllib_vector(F.col(column)))
