"""Features of (report, candidate shop) pairs and the lookup tables used to compute them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.defaults import PLACEHOLDER_BSSIDS
from atrium.models.pair_grids import NEIGHBOURHOOD_COL, PairGrids
from atrium.models.pair_lanes import LOOKUP_SCOPE_SQL, LookupSpec
from atrium.models.weights import ModelTerms, WeightTable
from atrium.operators import pairs
from atrium.operators.encoding import OneHotLayout, Vocabulary, as_mllib_vector
from atrium.operators.joins import SizedTable, left_join_skipping_key
from atrium.operators.pairs import ShopNeighbourhoods
from atrium.operators.popularity import (
    WifiPopularity,
    build_shop_features,
    compute_wifi_shop_shares,
)
from atrium.operators.readings import TOP_WIFI, with_report_features
from atrium.operators.shop_blocks import SHOPS_PER_BLOCK, ShopBlocks
from atrium.operators.validation import join_shop_columns
from atrium.session import run_concurrently
from atrium.sources.scratch import checkpoint, stage
from atrium.sources.writers import write_table

# Number of categories per calendar feature. Their values are already category codes and need no vocabulary.
CALENDAR_CARDINALITIES = {"weekday": 7, "hour": 24}


@dataclass(frozen=True)
class FeatureSet:
    """The optional features a ranker uses.

    ``top_four`` uses the four strongest access points instead of only the strongest. ``crossed`` adds
    feature crosses of the candidate with the strongest and the connected access point. ``distance_rank``
    adds the candidate's rank by distance, which is consistent between training and scoring only in malls
    that have no more shops than a visit has training candidates.

    ``indicators`` one-hot encodes the category, weekday and hour. ``id_indicators`` does the same for the
    mall, shop and access-point ids, which requires a learner that stores its weights in a table.

    A mall's shops are paired in blocks of up to about ``block_shops``; this does not affect feature values.
    """

    top_four: bool = False
    distance_rank: bool = False
    crossed: bool = False
    wifi_shares: bool = True
    indicators: bool = False
    id_indicators: bool = False
    block_shops: int = SHOPS_PER_BLOCK

    @property
    def access_points(self) -> tuple[str, ...]:
        """A report's access-point columns: the connected one first, then by descending signal strength."""
        return ("connected_wifi", *(TOP_WIFI if self.top_four else ("max_wifi",)))

    @property
    def report_features(self) -> tuple[str, ...]:
        """The columns derived from a report's timestamp and Wi-Fi scan."""
        return tuple(
            dict.fromkeys(
                (
                    *CALENDAR_CARDINALITIES,
                    *self.access_points,
                    *self.crossed_access_points,
                )
            )
        )

    @property
    def strongest(self) -> str:
        """The column that holds the strongest access point."""
        return self.access_points[1]

    @property
    def crossed_access_points(self) -> tuple[str, ...]:
        """The access-point columns that are crossed with the candidate."""
        return ("max_wifi", "connected_wifi") if self.crossed else ()

    @property
    def shares(self) -> tuple[str, ...]:
        """The columns that hold, per access point, the share of its counted visits that went to the candidate.

        This target encoding (Micci-Barreca, 2001) links a scan to a shop. In a tree model it replaces
        the mall, shop and access-point ids, whose cardinality is too high to split on.
        """
        return (
            tuple(f"{name}_share" for name in self.access_points)
            if self.wifi_shares
            else ()
        )

    @property
    def measures(self) -> tuple[str, ...]:
        """The numeric features other than the shares; they have no fixed range."""
        return (
            (*pairs.CONTINUOUS_FEATURES, "rn")
            if self.distance_rank
            else pairs.CONTINUOUS_FEATURES
        )

    @property
    def terms(self) -> ModelTerms:
        """The model terms stored in a weight table."""
        return ModelTerms(
            numbers=(*self.measures, *self.shares),
            calendar=tuple(CALENDAR_CARDINALITIES) if self.indicators else (),
            access_points=self.access_points if self.id_indicators else (),
            shop=("category_id",) * self.indicators
            + ("mall_id", "shop_id") * self.id_indicators,
            crossed=self.crossed_access_points,
        )

    @property
    def indicator_vectors(self) -> tuple[str, ...]:
        """The columns that hold one-hot vectors."""
        return ("report_indicators", "shop_indicators") if self.indicators else ()

    def of_reports(self, reports: DataFrame, *columns: str) -> DataFrame:
        """Select the given columns from valid reports, plus those needed to compute pair features."""
        if "wifi_infos" in reports.columns:
            reports = with_report_features(
                reports, in_batches=True, top_four=self.top_four
            )
        return reports.selectExpr(
            *columns, "mall_id", "longitude", "latitude", *self.report_features
        )


@dataclass(frozen=True)
class PairFeatures:
    """Counts and encodings fitted on historical visits, applied identically to training and scoring pairs.

    If the ranker's model is a table of ``weights``, the applicable weights are also joined to each pair.
    """

    feature_set: FeatureSet
    shops: DataFrame
    blocks: ShopBlocks
    wifi: WifiPopularity
    wifi_shops: DataFrame
    vocabulary: Vocabulary
    weights: WeightTable | None = None

    @classmethod
    def fit(
        cls, feature_set: FeatureSet, shops: DataFrame, visits: DataFrame
    ) -> PairFeatures:
        """Fit on visits from :meth:`FeatureSet.of_reports`; only rows flagged ``counted`` contribute to the counts."""
        counted_visits = visits.filter("counted")

        def count_by_block() -> tuple[ShopBlocks, DataFrame]:
            blocks, shares = run_concurrently(
                shops.sparkSession,
                lambda: ShopBlocks.of(shops, feature_set.block_shops),
                lambda: compute_wifi_shop_shares(
                    counted_visits, {name: name for name in feature_set.access_points}
                ),
            )
            return blocks, stage(
                blocks.gather(
                    _drop_placeholder_bssids(shares),
                    "visits",
                    "bssid",
                    "kind",
                    "ap_visits",
                )
            )

        shop_features, wifi, (blocks, wifi_shops), vocabulary = run_concurrently(
            shops.sparkSession,
            lambda: build_shop_features(shops, counted_visits),
            lambda: WifiPopularity.count(counted_visits, feature_set.strongest),
            count_by_block,
            lambda: Vocabulary.fit(shops, ["category_id"]),
        )
        encoded_shops = vocabulary.encode(shop_features, ["category_id"]).withColumn(
            "shop_key", F.xxhash64("shop_id")
        )
        return cls(
            feature_set,
            stage(blocks.place(encoded_shops)),
            blocks,
            wifi,
            wifi_shops,
            vocabulary,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, feature_set: FeatureSet, weighted: bool
    ) -> PairFeatures:
        """Load the tables written by :meth:`save`."""
        shops = spark.read.parquet(f"{path}/shops")
        return cls(
            feature_set,
            shops,
            ShopBlocks.of(shops, feature_set.block_shops),
            WifiPopularity(
                spark.read.parquet(f"{path}/wifi_counts"), feature_set.strongest
            ),
            spark.read.parquet(f"{path}/wifi_shops"),
            Vocabulary.load(spark, f"{path}/vocabulary"),
            (
                WeightTable(feature_set.terms, spark.read.parquet(f"{path}/weights"))
                if weighted
                else None
            ),
        )

    def save(self, path: str) -> None:
        """Write the count tables, the vocabulary and any weights."""
        run_concurrently(
            self.shops.sparkSession,
            lambda: write_table(self.shops, f"{path}/shops"),
            lambda: write_table(self.wifi.counts, f"{path}/wifi_counts"),
            lambda: write_table(self.wifi_shops, f"{path}/wifi_shops"),
            lambda: self.vocabulary.save(f"{path}/vocabulary"),
        )
        if self.weights:
            write_table(self.weights.table, f"{path}/weights")

    def training_pairs(
        self, visits: DataFrame, neighbourhoods: ShopNeighbourhoods
    ) -> DataFrame:
        """Build labelled pairs. A ``counted`` visit is excluded from its own shares to prevent target leakage."""
        pairs_df = pairs.training_pairs(
            checkpoint(self._describe(visits)),
            self._candidates(),
            neighbourhoods,
            "block",
        )
        return self._complete(
            pairs_df, own_visit="int(counted)", own_hit="int(counted) * label"
        )

    def scoring_pairs(self, requests: DataFrame, *columns: str) -> DataFrame:
        """Pair valid requests with every shop in their mall, passing the given columns through."""
        reports = self._describe(
            self.feature_set.of_reports(requests, "row_id", *columns)
        )
        return self._complete(
            pairs.build_candidate_pairs(reports, self._scoring_candidates, "block")
        )

    def training_grids(
        self, visits: DataFrame, neighbourhoods: ShopNeighbourhoods, keyed: bool = False
    ) -> PairGrids:
        """Build :meth:`training_pairs` as grids. If ``keyed``, include indicator keys for the feature set's terms."""
        reports = self.blocks.repeat(pairs.with_neighbourhood(visits, neighbourhoods))
        candidates = pairs.as_candidates(self.shops)
        reports = reports.selectExpr(
            "*", "true_shop_id AS label_shop_id", "int(counted) AS own_visits"
        )
        if keyed:
            report_keys_sql, shop_keys_sql = self.feature_set.terms.half_keys
            reports = reports.selectExpr("*", report_keys_sql)
            candidates = candidates.selectExpr("*", shop_keys_sql)
        members = neighbourhoods.members.groupBy("circle").agg(
            F.expr("collect_list(xxhash64(shop_id)) AS shop_keys")
        )
        members = members.selectExpr(
            f"'{NEIGHBOURHOOD_COL}' AS kind",
            "circle AS name",
            "'' AS scope",
            "shop_keys",
        )
        lookup_df = self._facts().unionByName(members, allowMissingColumns=True)
        lookup_specs = [*self._questions(), LookupSpec(NEIGHBOURHOOD_COL, "circle")]
        return PairGrids.of(
            reports, candidates, lookup_df, lookup_specs, self.feature_set.distance_rank
        )

    def scoring_grids(self, requests: DataFrame, *columns: str) -> PairGrids:
        """Build :meth:`scoring_pairs` as grids."""
        reports = self.blocks.repeat(
            stage(self.feature_set.of_reports(requests, "row_id", *columns))
        )
        reports = reports.selectExpr(
            "*", "string(NULL) AS label_shop_id", "0 AS own_visits"
        )
        candidates = pairs.as_candidates(self.shops)
        rank_by_distance = self.feature_set.distance_rank
        return PairGrids.of(
            reports,
            candidates,
            self._facts(),
            self._questions(),
            rank_by_distance,
            columns,
        )

    def _facts(self) -> DataFrame:
        """Return the overall and per-shop access-point counts as a lookup table for pair buckets."""
        overall_counts = self.wifi.counts.selectExpr(
            "kind", "bssid AS name", "'' AS scope", "buy_num AS total"
        )
        array_exprs = "map_keys(by_shop) AS shop_keys", "map_values(by_shop) AS hits"
        shop_counts = self.wifi_shops.selectExpr(
            "kind",
            "bssid AS name",
            f"{LOOKUP_SCOPE_SQL} AS scope",
            "ap_visits AS total",
            *array_exprs,
        )
        return shop_counts.unionByName(overall_counts, allowMissingColumns=True)

    def _questions(self) -> list[LookupSpec]:
        overall_specs = [
            LookupSpec(kind, column) for kind, column in self.wifi.kinds.items()
        ]
        return overall_specs + [
            LookupSpec(name, name, local=True) for name in self._shared_access_points()
        ]

    @cached_property
    def _scoring_candidates(self) -> SizedTable:
        return pairs.prepare_candidates(self._candidates())

    @cached_property
    def _crosses(self) -> dict[str, DataFrame]:
        """The weights of each crossed column, grouped by access point and block."""

        def group_by_block(name: str) -> DataFrame:
            crosses = join_shop_columns(
                _drop_placeholder_bssids(self.weights.crosses(name)),
                self.shops,
                "mall_id",
            )
            return stage(self.blocks.gather(crosses, "weight", "bssid"))

        return (
            {name: group_by_block(name) for name in self.weights.terms.crossed}
            if self.weights
            else {}
        )

    def _with_indicators(
        self, encoded_df: DataFrame, output_col: str, widths: dict[str, int]
    ) -> DataFrame:
        if not self.feature_set.indicators:
            return encoded_df
        layout = OneHotLayout(widths)
        return encoded_df.withColumn(
            output_col,
            as_mllib_vector(layout.sparse_vector(layout.slots(list(widths)))),
        )

    def _candidates(self) -> DataFrame:
        if self.weights:
            return self.weights.describe_shops(self.shops)
        widths = {"category_id": self.vocabulary.size("category_id") + 1}
        return self._with_indicators(self.shops, "shop_indicators", widths)

    def _shared_access_points(self) -> tuple[str, ...]:
        return self.feature_set.access_points if self.feature_set.wifi_shares else ()

    def _describe(self, reports: DataFrame) -> DataFrame:
        reports = self.wifi.attach(reports)
        reports = self.blocks.repeat(
            self.weights.describe_reports(reports) if self.weights else reports
        )

        def join_lookup(lookup_df: DataFrame, name: str, *columns: str) -> DataFrame:
            renamed_df = lookup_df.selectExpr(
                "mall_id", "block", f"bssid AS {name}", *columns
            )
            return left_join_skipping_key(
                reports, renamed_df, ["mall_id", "block", name], PLACEHOLDER_BSSIDS
            )

        for name in self._shared_access_points():
            counts = self.wifi_shops.filter(f"kind = '{name}'")
            reports = join_lookup(
                counts,
                name,
                f"by_shop AS {name}_by_shop",
                f"ap_visits AS {name}_visits",
            )
        for name, weights in self._crosses.items():
            reports = join_lookup(weights, name, f"by_shop AS {name}_cross_by_shop")
        encoded_df = reports.withColumns(
            {f"{name}_code": F.col(name) for name in CALENDAR_CARDINALITIES}
        )
        return self._with_indicators(
            encoded_df, "report_indicators", CALENDAR_CARDINALITIES
        )

    def _complete(
        self, pairs_df: DataFrame, own_visit: str = "0", own_hit: str = "0"
    ) -> DataFrame:
        share_exprs = (
            f"coalesce(try_divide({name}_by_shop[shop_key] - {own_hit}, {name}_visits - {own_visit}), 0D)"
            f" AS {name}_share"
            for name in self._shared_access_points()
        )
        cross_exprs = (
            f"{name}_cross_by_shop[shop_key] AS {name}_cross" for name in self._crosses
        )
        passthrough_cols = (
            name for name in pairs_df.columns if not name.endswith("_by_shop")
        )
        pairs_df = pairs_df.selectExpr(*passthrough_cols, *share_exprs, *cross_exprs)
        return (
            pairs.with_distance_rank(pairs_df)
            if self.feature_set.distance_rank
            else pairs_df
        )


def _drop_placeholder_bssids(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("bssid").isin(*PLACEHOLDER_BSSIDS))
