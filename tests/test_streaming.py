"""Streaming results do not depend on batching or restarts."""

import os
import tempfile

import pyarrow.parquet as pq

from compare import diff, duck, rows_of_duck, rows_of_spark
from sparkrec.operators import stats
from sparkrec.plans import queries as q
from sparkrec.sources.ratings import VALID_RATINGS_SQL
from sparkrec.streaming import jobs
from sparkrec.streaming.jobs import RATING_UPSERTS_SQL


def _chunks(src: str, n: int):
    table = pq.read_table(src)
    step = -(-table.num_rows // n)
    return [table.slice(i * step, step) for i in range(n)]


def test_upserts_survive_restart_and_batching(spark, sf0001):
    work = tempfile.mkdtemp(prefix="sparkrec-stream-test-")
    source = os.path.join(work, "log")
    os.makedirs(source)
    # the log arrives in reverse order (late rows first), in four files
    parts = _chunks(os.path.join(sf0001, "rating_log.parquet"), 4)[::-1]
    target = jobs.StreamTarget(os.path.join(work, "target"))
    for i, part in enumerate(parts[:2]):
        pq.write_table(part, os.path.join(source, f"part-{i}.parquet"))
    jobs.rating_upserts(spark, source, target, max_files=1)
    for i, part in enumerate(parts[2:], start=2):
        pq.write_table(part, os.path.join(source, f"part-{i}.parquet"))
    # a restart on the same checkpoint picks up only the new files
    out = jobs.rating_upserts(spark, source, target, max_files=1)
    got = rows_of_spark(out)
    want = rows_of_duck(duck(sf0001), RATING_UPSERTS_SQL, out.columns)
    assert diff(got, want) is None, diff(got, want)
    quarantined = spark.read.parquet(target.quarantine).count()
    valid = duck(sf0001).sql(f"SELECT count(*) FROM ({VALID_RATINGS_SQL})").fetchall()[0][0]
    total = sum(p.num_rows for p in parts)
    assert quarantined + valid == total


def test_monthly_volume_with_many_batches(spark, sf0001):
    work = tempfile.mkdtemp(prefix="sparkrec-stream-test-")
    source = os.path.join(work, "log")
    os.makedirs(source)
    for i, part in enumerate(_chunks(os.path.join(sf0001, "rating_log.parquet"), 3)):
        pq.write_table(part, os.path.join(source, f"part-{i}.parquet"))
    out = jobs.monthly_volume(spark, source, jobs.StreamTarget(os.path.join(work, "t")), max_files=1)
    want = rows_of_duck(duck(sf0001), stats.MONTHLY_VOLUME_SQL, out.columns)
    assert diff(rows_of_spark(out), want) is None


def test_jobs_resume_in_their_output_folder(spark, sf0001):
    work = tempfile.mkdtemp(prefix="sparkrec-stream-test-")
    data, out = os.path.join(work, "tables"), os.path.join(work, "out")
    log = os.path.join(data, "rating_log.parquet")
    os.makedirs(log)
    first, second = _chunks(os.path.join(sf0001, "rating_log.parquet"), 2)
    pq.write_table(first, os.path.join(log, "part-0.parquet"))
    q.stream_movie_popularity(spark, data, out)
    pq.write_table(second, os.path.join(log, "part-1.parquet"))
    result = q.stream_movie_popularity(spark, data, out)
    assert len(os.listdir(os.path.join(out, "checkpoint", "commits"))) // 2 == 2  # each commit has a checksum file
    want = rows_of_duck(duck(sf0001), jobs.MOVIE_POPULARITY_SQL, result.columns)
    assert diff(rows_of_spark(result), want) is None
