"""Tests that streaming jobs recover from failures and late-arriving rows update stored results."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from atrium.models.pair_ranker import PairRanker
from atrium.queries import streams
from atrium.sources import files, schemas
from atrium.sources.scratch import get_scratch_root
from atrium.streaming.answering import RankerAnswering, VoteAnswering
from atrium.streaming.counters import AccuracyMonitor, HourlyFootfall, ShopPopularity
from atrium.streaming.feeds import read_feed
from atrium.streaming.frequent_wifi import FrequentWifi
from atrium.streaming.stays import MallStays
from tests.comparing import assert_agrees_with_wifi_vote, assert_matches_sql, rows
from tests.samples import create_arrow_table


def crash_once_after_second_batch(monkeypatch, job_class) -> list[int]:
    """Fail once after the second micro-batch is written but before Spark commits it; return the applied batch IDs."""
    original_apply, batch_ids = job_class.apply, []

    def failing_apply(self, batch, batch_id):
        original_apply(self, batch, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise OSError("power cut")

    monkeypatch.setattr(job_class, "apply", failing_apply)
    return batch_ids


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (VoteAnswering, streams.stream_locate_requests),
        (ShopPopularity, streams.stream_shop_popularity),
        (FrequentWifi, streams.stream_frequent_wifi),
        (HourlyFootfall, streams.stream_hourly_footfall),
        (MallStays, streams.stream_mall_stays),
        (AccuracyMonitor, streams.stream_accuracy_monitor),
    ],
)
def test_batch_replay_is_idempotent(
    spark, small_dir, tmp_path, monkeypatch, job, query
):
    batch_ids = crash_once_after_second_batch(monkeypatch, job)
    with pytest.raises(StreamingQueryException, match="power cut"):
        query(spark, small_dir, str(tmp_path))
    assert_matches_sql(
        query(spark, small_dir, str(tmp_path)), query.__name__, small_dir
    )
    assert batch_ids == [0, 1, 1, 2]


def test_ranker_resumes_without_retraining_and_matches_batch_scoring(
    spark, small, small_dir, tmp_path, monkeypatch
):
    crash_once_after_second_batch(monkeypatch, RankerAnswering)
    with pytest.raises(StreamingQueryException, match="power cut"):
        streams.stream_ranker_scoring(spark, small_dir, str(tmp_path))
    monkeypatch.delattr(PairRanker, "train")
    stream_predictions = streams.stream_ranker_scoring(spark, small_dir, str(tmp_path))

    assert_agrees_with_wifi_vote(stream_predictions, small_dir)
    batch_predictions = PairRanker.load(spark, f"{tmp_path}/model").predict(
        small.requests
    )
    assert rows(stream_predictions) == rows(
        small.raw_requests.select("row_id").join(batch_predictions, "row_id", "left")
    )
    rejected = spark.read.parquet(f"{tmp_path}/quarantine")
    assert rows(stream_predictions.filter("score IS NULL"), "row_id") == rows(
        rejected, "row_id"
    )


def test_late_visits_extend_and_merge_sessions_without_leaking_scratch_files(
    spark, worked, tmp_path
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    job = MallStays(worked.shops, str(tmp_path / "job"))
    scratch_before = set(files.matches(spark, f"{get_scratch_root(spark)}/*"))

    def ingest_visits(shop_id, *visit_times):
        visits = [
            ("u_1", shop_id, f"2017-08-01 {time}", 0.0, 0.0, "b|-1|")
            for time in visit_times
        ]
        pq.write_table(
            create_arrow_table(visits, schemas.VISITS), feed_dir / f"{shop_id}.parquet"
        )
        stays = job.run(read_feed(spark, str(feed_dir), schemas.VISITS))
        return rows(stays, "right(started, 5)", "right(ended, 5)", "visits", "shops")

    assert ingest_visits("s_1", "10:00", "11:00", "11:31") == [
        (time, time, 1, 1) for time in ("10:00", "11:00", "11:31")
    ]
    assert ingest_visits("s_2", "10:30") == [
        ("10:00", "11:00", 3, 2),
        ("11:31", "11:31", 1, 1),
    ]
    assert ingest_visits("s_3", "09:30", "10:05", "11:01") == [("09:30", "11:31", 7, 3)]
    assert set(files.matches(spark, f"{get_scratch_root(spark)}/*")) <= scratch_before
