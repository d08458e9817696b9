"""A linear pair ranker stored as a table with one weight per categorical value, feature cross and numeric feature."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.defaults import PLACEHOLDER_BSSIDS
from atrium.models.pair_grids import PairGrids
from atrium.models.regression import TableLogistic
from atrium.operators.joins import left_join_skipping_key, lookup
from atrium.sources.readers import create_small_df
from atrium.sources.scratch import stage

INTERCEPT = "intercept"

_WEIGHT_KEY_SQL = "xxhash64(feature, value, candidate_id)"
# The XOR of two hashes, so that the report and candidate sides can each be hashed before they are paired.
_SEPARABLE_KEY_SQL = "xxhash64(feature, value) ^ xxhash64(candidate_id)"


@dataclass(frozen=True)
class ModelTerms:
    """The model's feature columns: numeric ones in ``numbers``, and categorical ones with a weight per value.

    The categorical features describe the report's time (``calendar``), its ``access_points`` or the ``shop``. Each
    access point column in ``crossed`` also has a weight for every candidate that it co-occurred with.
    """

    numbers: tuple[str, ...]
    calendar: tuple[str, ...] = ()
    access_points: tuple[str, ...] = ()
    shop: tuple[str, ...] = ()
    crossed: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The pair columns that the model reads."""
        return list(
            dict.fromkeys((*self.numbers, *self._categories, *self.crossed, "shop_id"))
        )

    @property
    def indicators(self) -> list[str]:
        """SQL for the ``feature``, ``value`` and ``candidate_id`` of each of a pair's active indicators."""
        categorical_exprs = [
            f"'{name}', coalesce(string({name}), ''), ''" for name in self._categories
        ]
        return categorical_exprs + [
            f"'{name}_shop_id', {name}, shop_id" for name in self.crossed
        ]

    @property
    def half_keys(self) -> tuple[str, str]:
        """SQL for the report and candidate ``half_keys``, whose XOR is each indicator's ``_SEPARABLE_KEY_SQL``."""
        hash_pairs = [
            (f"xxhash64('{name}_shop_id', {name})", "xxhash64(shop_id)")
            for name in self.crossed
        ]
        for name in self._categories:
            value_hash = f"xxhash64('{name}', coalesce(string({name}), ''))"
            empty_hash = "xxhash64('')"
            hash_pairs.append(
                (empty_hash, value_hash)
                if name in self.shop
                else (value_hash, empty_hash)
            )
        sides = (", ".join(hashes[side] for hashes in hash_pairs) for side in (0, 1))
        return tuple(
            f"CAST(array({side}) AS ARRAY<LONG>) AS half_keys" for side in sides
        )

    def switched_on(self, visits: DataFrame, candidates: DataFrame) -> list[DataFrame]:
        """Return DataFrames of the distinct indicators active when visits are joined to candidates on ``circle``."""

        def unpivot_categoricals(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
            stack_args = ", ".join(
                f"'{name}', coalesce(string({name}), ''), ''" for name in names
            )
            return df.selectExpr(f"stack({len(names)}, {stack_args})")

        def build_crosses(name: str) -> DataFrame:
            joined = (
                visits.select("circle", name)
                .distinct()
                .join(candidates.hint("merge"), "circle")
            )
            return joined.selectExpr(f"'{name}_shop_id'", name, "shop_id")

        matched_candidates = candidates.join(
            visits.select("circle").distinct(), "circle", "left_semi"
        )
        sides = (visits, self.calendar + self.access_points), (
            matched_candidates,
            self.shop,
        )
        dfs = [
            *(unpivot_categoricals(df, names) for df, names in sides if names),
            *map(build_crosses, self.crossed),
        ]
        return [df.distinct() for df in dfs]

    @property
    def _categories(self) -> tuple[str, ...]:
        return (*self.calendar, *self.access_points, *self.shop)


@dataclass(frozen=True)
class WeightTable:
    """Model weights as rows of ``feature``, ``value``, ``candidate_id`` and ``weight``.

    Key columns that do not apply hold an empty string. Weights are joined to reports and to shops before the two are
    paired, so scoring does not shuffle the pairs. Values unseen in training have zero weight.
    """

    terms: ModelTerms
    table: DataFrame

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        terms: ModelTerms,
        estimator: TableLogistic,
        n_positives: int,
        n_pairs: int,
    ) -> WeightTable:
        """Fit on labelled pairs with scaled numeric features. Requires ``0 < n_positives < n_pairs``."""
        examples = pairs.selectExpr(
            "label",
            f"CAST(array({', '.join(terms.numbers)}) AS ARRAY<FLOAT>) AS values",
            f"CAST(array({', '.join(f'xxhash64({term})' for term in terms.indicators)}) AS ARRAY<LONG>) AS keys",
        )
        unpivot_sql = f"stack({len(terms.indicators)}, {', '.join(terms.indicators)})"
        indicators = (
            [pairs.selectExpr(unpivot_sql).distinct()] if terms.indicators else []
        )
        return cls._learn(
            examples,
            indicators,
            _WEIGHT_KEY_SQL,
            terms,
            estimator,
            n_positives,
            n_pairs,
        )

    @classmethod
    def fit_grids(
        cls,
        grids: PairGrids,
        indicators: list[DataFrame],
        terms: ModelTerms,
        estimator: TableLogistic,
        *counts: int,
    ) -> WeightTable:
        """Like :meth:`fit`, but on grids with half keys and their indicators from :meth:`ModelTerms.switched_on`."""
        return cls._learn(
            grids.examples(terms.numbers),
            indicators,
            _SEPARABLE_KEY_SQL,
            terms,
            estimator,
            *counts,
        )

    @classmethod
    def _learn(
        cls,
        examples: DataFrame,
        indicators: list[DataFrame],
        key_sql: str,
        terms: ModelTerms,
        estimator: TableLogistic,
        *counts: int,
    ) -> WeightTable:
        dense_rows = [(name, "", "") for name in (INTERCEPT, *terms.numbers)]
        features = create_small_df(
            examples.sparkSession,
            dense_rows,
            "feature STRING, value STRING, candidate_id STRING",
        )
        key_by_feature = dict(features.selectExpr("feature", key_sql).collect())
        weights = estimator.fit(
            examples, [key_by_feature[name] for name, _, _ in dense_rows], *counts
        )
        features = reduce(DataFrame.union, indicators, features)
        return cls(
            terms,
            stage(
                features.withColumn("key", F.expr(key_sql))
                .join(weights, "key")
                .drop("key")
            ),
        )

    def describe_shops(self, shops: DataFrame) -> DataFrame:
        """Add the weights of each shop's categorical features and of its crosses with placeholder BSSIDs."""
        for name in self.terms.shop:
            weights = self._of(name).selectExpr("value", f"weight AS {name}_weight")
            shops = lookup(
                shops.selectExpr("*", f"coalesce({name}, '') AS value"),
                weights,
                "value",
            ).drop("value")
        for name in self.terms.crossed:
            crosses = self._of(f"{name}_shop_id").filter(
                F.col("value").isin(*PLACEHOLDER_BSSIDS)
            )
            weight_map = F.expr(
                f"map_from_entries(collect_list((value, weight))) AS {name}_stand_ins"
            )
            shops = lookup(
                shops,
                crosses.groupBy(F.col("candidate_id").alias("shop_id")).agg(weight_map),
                "shop_id",
            )
        return shops

    def describe_reports(self, reports: DataFrame) -> DataFrame:
        """Add the weights of each report's access points."""
        for name in self.terms.access_points:
            weights = self._of(name).selectExpr(
                f"value AS {name}", f"weight AS {name}_weight"
            )
            reports = left_join_skipping_key(
                reports, weights, [name], PLACEHOLDER_BSSIDS
            )
        return reports

    def crosses(self, name: str) -> DataFrame:
        """Return the ``bssid``, ``shop_id`` and ``weight`` of the feature crosses for one access point column."""
        return self._of(f"{name}_shop_id").selectExpr(
            "value AS bssid", "candidate_id AS shop_id", "weight"
        )

    def margin(self) -> Column:
        """Return the log odds of a pair.

        Expects the columns added by :meth:`describe_reports` and :meth:`describe_shops`, scaled numeric features,
        and each cross's weight as ``*_cross``.
        """
        terms, common_weights = self.terms, self._common

        def lookup_common_weight(name: str) -> Column:
            entries = (
                F.lit(item)
                for entry in common_weights.get(name, {}).items()
                for item in entry
            )
            return F.create_map(*entries).cast("MAP<STRING, DOUBLE>")[
                F.col(name).cast("string")
            ]

        contributions = [
            *(F.col(name) * common_weights[name][""] for name in terms.numbers),
            *map(lookup_common_weight, terms.calendar),
            *(
                F.coalesce(f"{name}_weight", lookup_common_weight(name))
                for name in terms.access_points
            ),
            *(F.col(f"{name}_weight") for name in terms.shop),
            *(
                F.expr(f"coalesce({name}_cross, {name}_stand_ins[{name}])")
                for name in terms.crossed
            ),
        ]
        return sum(
            (F.coalesce(term, F.lit(0.0)) for term in contributions),
            F.lit(common_weights[INTERCEPT][""]),
        )

    def _of(self, feature: str) -> DataFrame:
        return self.table.filter(F.col("feature") == feature)

    @cached_property
    def _common(self) -> dict[str, dict[str, float]]:
        """The few dozen weights that most pairs use: numeric features, calendar features and placeholder BSSIDs."""
        is_common = F.col("value").isin(*PLACEHOLDER_BSSIDS) | F.col("feature").isin(
            *self.terms.calendar
        )
        common_weights = {}
        for row in self.table.filter(
            is_common & (F.col("candidate_id") == "")
        ).collect():
            common_weights.setdefault(row.feature, {})[row.value] = row.weight
        return common_weights
