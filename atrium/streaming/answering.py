"""Streaming jobs that predict the shop for each incoming request."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.models.pair_ranker import PairRanker, RankerSettings
from atrium.operators.rules import WifiVote
from atrium.operators.validation import validate_requests, filter_invalid_rows
from atrium.session import run_concurrently
from atrium.sources import files
from atrium.sources.writers import write_table
from atrium.streaming.feeds import StreamingJob


class _PredictionJob(StreamingJob):
    """Appends one row per request to ``answers``, and invalid requests with their ``fault`` to ``quarantine``."""

    schema: str

    def __init__(self, shops: DataFrame, path: str):
        super().__init__(shops.sparkSession, path)
        self._shops = shops

    @abstractmethod
    def _answer(self, valid_df: DataFrame, invalid_df: DataFrame) -> DataFrame:
        """Return the output rows for one micro-batch of requests."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = self.hold("checked", validate_requests(batch_df, self._shops))
        valid_df = validated_df.filter("fault IS NULL")
        invalid_df = filter_invalid_rows(validated_df)
        run_concurrently(
            self.spark,
            lambda: write_table(
                self._answer(valid_df, invalid_df),
                f"{self.path}/answers/batch={batch_id}",
            ),
            lambda: write_table(invalid_df, f"{self.path}/quarantine/batch={batch_id}"),
        )

    def result(self) -> DataFrame:
        paths = files.matches(self.spark, f"{self.path}/answers")
        return self.spark.read.schema(self.schema).parquet(*paths).drop("batch")


class VoteAnswering(_PredictionJob):
    """Predicts with the Wi-Fi vote over static visits; ``rule`` is ``wifi``, ``nearest`` or ``invalid``."""

    schema = "row_id BIGINT, shop_id STRING, rule STRING"

    def __init__(self, shops: DataFrame, visits: DataFrame, path: str):
        super().__init__(shops, path)
        self._vote = WifiVote(visits, shops)

    def _answer(self, valid_df: DataFrame, invalid_df: DataFrame) -> DataFrame:
        predictions = self._vote.locate(valid_df).selectExpr(
            "row_id", "predicted AS shop_id", "rule"
        )
        rejected_df = invalid_df.select("row_id", F.lit("invalid").alias("rule"))
        return predictions.unionByName(rejected_df, allowMissingColumns=True)


class RankerAnswering(_PredictionJob):
    """Predicts with the pair ranker saved under ``model``, training it only if no saved model exists."""

    schema = "row_id BIGINT, shop_id STRING, score DOUBLE"

    def __init__(
        self, shops: DataFrame, visits: DataFrame, path: str, settings: RankerSettings
    ):
        super().__init__(shops, path)
        model_path = f"{path}/model"
        if not PairRanker.is_saved(self.spark, model_path):
            PairRanker.train(shops, visits, settings).save(model_path)
        self.ranker = PairRanker.load(self.spark, model_path)

    def _answer(self, valid_df: DataFrame, invalid_df: DataFrame) -> DataFrame:
        request_ids = valid_df.select("row_id").union(invalid_df.select("row_id"))
        return request_ids.join(self.ranker.predict(valid_df), "row_id", "left")
