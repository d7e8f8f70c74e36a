"""Tests that streaming jobs match batch results across micro-batches, crashes and late files."""

import json
import threading

import pytest
from shoprec.queries import features_sql, streams_sql
from shoprec.sources.inputs import stream_input
from shoprec.streaming.ingest import ReviewIngest
from shoprec.streaming.monitoring import MonthlyModelError
from shoprec.streaming.popularity import PopularList, WeeklyPopularity
from shoprec.streaming.serving import CacheReplica, RequestServer
from shoprec.streaming.users import UserProfiles, WarmUsers
from tests.odd_shop import DAY_MS, generate_tables, write, write_part_file
from tests.support import assert_same_table, sql

# Maps each job class to its input table and the SQL for its expected final result.
STREAM_JOB_CASES = {
    ReviewIngest: ("review_lines", streams_sql.INGESTED_FILES),
    UserProfiles: ("reviews", features_sql.USER_PROFILES),
    WarmUsers: ("reviews", streams_sql.WARM_USERS),
    PopularList: ("reviews", streams_sql.PUBLISHED_POPULAR_LIST),
    WeeklyPopularity: ("reviews", streams_sql.WEEKLY_POPULARITY),
    MonthlyModelError: ("reviews", streams_sql.MONTHLY_MODEL_ERRORS),
    CacheReplica: ("cache_writes", streams_sql.LIVE_CACHE_ENTRIES),
    RequestServer: ("rec_requests", streams_sql.STREAMED_RESPONSES),
}


@pytest.mark.parametrize("job", [PopularList, WeeklyPopularity, WarmUsers])
def test_single_row_batch_reads_only_its_own_bucket(spark, tmp_path, job):
    def write_and_process(part_number, reviews):
        write_part_file(tmp_path, "reviews", reviews, part_number)
        stream_df = stream_input(spark, str(tmp_path), "reviews")
        return job(spark, str(tmp_path / "job"), n_buckets=4).catch_up(stream_df)

    review = ("ann", "A", 5.0, 0)
    write_and_process(0, [review])
    (target_bucket,) = tmp_path.rglob("bucket=*")
    other_reviews = [(f"u{i % 9}", f"P{i}", 4.0, i * 7 * DAY_MS) for i in range(30)]
    write_and_process(1, [review, *other_reviews])
    other_bucket_files = [
        file
        for file in tmp_path.rglob("bucket=*/*.parquet")
        if file.parent.name != target_bucket.name
    ]
    assert len(other_bucket_files) >= 2
    for file in other_bucket_files:
        file.write_text("spoilt on purpose, so that reading it would fail")
    full_data_dir = write(tmp_path / "all", {"reviews": [review] * 3 + other_reviews})
    assert_same_table(
        write_and_process(2, [review]).toArrow(),
        sql(full_data_dir, STREAM_JOB_CASES[job][1]),
    )


def test_cached_popular_list_is_updated_after_each_batch(spark, tmp_path):
    job = PopularList(spark, str(tmp_path / "job"))
    batches = [[("ann", "A", 5.0, 0), ("ann", "B", 3.0, 0)], [("bob", "B", 4.0, 0)]]
    expected = [[("A", 1.0), ("B", 0.6)], [("B", 1.4), ("A", 1.0)]]
    for part_number, (reviews, expected_entries) in enumerate(zip(batches, expected)):
        write_part_file(tmp_path, "reviews", reviews, part_number)
        job.catch_up(stream_input(spark, str(tmp_path), "reviews"))
        (cache_entry,) = job.sink.live_entries().collect()
        assert cache_entry.cache_key == "recs:cold_start"
        assert [
            (e["asin"], e["score"]) for e in json.loads(cache_entry.payload)
        ] == expected_entries
