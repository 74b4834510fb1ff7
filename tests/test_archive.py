import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from probestats.operators import archive as ops
from probestats.operators.results import filter_window
from probestats.plans import archive
from probestats.sources.lines import parse_lines, result_rows, unreadable_lines
from tests.oracle import assert_matches

CASES = [
    (archive.requested_measurement_ids, archive.REQUESTED_IDS_SQL),
    (archive.day_windows, archive.DAY_WINDOWS_SQL),
    (archive.clamp_to_lifetime, archive.CLAMP_TO_LIFETIME_SQL),
    (archive.backfill_plan, archive.BACKFILL_PLAN_SQL),
    (archive.missing_archive_days, archive.MISSING_ARCHIVE_DAYS_SQL),
    (archive.requested_archive_days, archive.REQUESTED_ARCHIVE_DAYS_SQL),
    (archive.merge_summary_cache, archive.MERGE_SUMMARY_CACHE_SQL),
    (archive.parse_result_lines, archive.PARSE_RESULT_LINES_SQL),
    (archive.archive_daily_ingest, archive.ARCHIVE_DAILY_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def test_line_parsing_edge_cases(spark):
    # Made-up raw lines: padding and CR, double and triple encoding, truncation, junk, wrong kinds.
    lines = [
        ' {"msm_id": 1, "prb_id": 2, "timestamp": 3, "type": "ping", "from": "10.0.0.1"}\r',
        '"{\\"msm_id\\": 4, \\"type\\": \\"dns\\"}"',
        '"\\"{\\\\\\"msm_id\\\\\\": 5}\\""',
        '{"msm_id": 6, "prb_id": "7", "timestamp": 8.5, "type": "sslcert", "from": "caf\\u00e9"}',
        '{"msm_id": 9, "prb_id": 10, "timest',
        '',
        '   ',
        'not json',
        '[1, 2]',
    ]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line string")
    parsed = parse_lines(df)
    rows = {r.line_no: r for r in result_rows(parsed).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1].msm_id, rows[1].prb_id, rows[1].origin) == (1, 2, "10.0.0.1")
    assert (rows[2].msm_id, rows[2].type) == (4, "dns")
    assert rows[3].msm_id == 5
    assert (rows[4].prb_id, rows[4].timestamp, rows[4].type, rows[4].origin) == (None, None, "sslcert", "café")
    bad = sorted(r.line_no for r in unreadable_lines(parsed).collect())
    assert bad == [5, 8, 9]


def test_only_whole_objects_are_results(spark):
    # Made-up lines that are not one JSON object, then objects with odd but legal content.
    bad = ['{"msm_id":1}{"msm_id":2}', '{"msm_id":1},{"msm_id":2}', '{"msm_id":10} trailing }', "{'msm_id': 3}",
           '{"msm_id":1}] [{"a":2}', '{"msm_id":1}} {"b":{}', '{"msm_id":1},"b":{"c":2}']
    good = ['{"msm_id":1,"msm_id":2,"type":"ping"}', '{"msm_id":3,"type":5,"from":{"a":1}}', '{}']
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(bad + good)], "file_name string, line_no bigint, line string")
    parsed = parse_lines(df)
    assert sorted(r.line for r in unreadable_lines(parsed).collect()) == sorted(bad)
    rows = sorted(result_rows(parsed).collect(), key=lambda r: r.line_no)
    assert [(r.msm_id, r.type, r.origin) for r in rows] == [(2, "ping", None), (3, None, None), (None, None, None)]


def test_day_windows_and_plan_edges(spark):
    # Made-up requests: open stop, inverted range, missing start, and an auto range of one day.
    reqs = spark.createDataFrame(
        [(1, [101, 101, None], 1741046400 + 100, None, "daily"),
         (2, [101], 1741132800, 1741046400, "daily"),
         (3, [101], None, 1741132799, "exact"),
         (4, [101, 999], 1741046400, 1741046400 + 86400, "auto")],
        "request_id bigint, measurements array<bigint>, start_time bigint, stop_time bigint, mode string")
    windows = ops.day_windows(reqs, dt.date(2025, 3, 16)).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in windows} == {1: 12, 4: 2}
    msm = spark.createDataFrame([(101, ("ping",), 1741000000, None)],
                                "msm_id bigint, type struct<name string>, start_time bigint, stop_time bigint")
    plan = ops.backfill_plan(ops.clamp_to_lifetime(ops.requested_ids(reqs), msm, dt.date(2025, 3, 16)))
    by_req = {}
    for r in plan.collect():
        by_req.setdefault(r.request_id, []).append(r)
    assert len(by_req[1]) == 12 and 2 not in by_req
    assert [(r.window_start, r.window_end) for r in by_req[3]] == [(1741000000, 1741132799)]
    assert by_req[3][0].file_name == "/archive/results/2025/03/2025-03-03-11-06_daily.ping.101"
    assert [r.window_start for r in by_req[4]] == [1741046400]
    assert by_req[4][0].file_name.endswith("2025-03-04-00-00_daily.ping.101")


def test_daily_ingest_is_idempotent(spark, sf_small, scratch):
    out, quarantine = f"{scratch}/archive", f"{scratch}/quarantine"
    archive.run_daily_ingest(spark, sf_small, out, quarantine)
    first = spark.read.schema(ops.ARCHIVE_SCHEMA).parquet(out)
    n = first.count()
    assert n == archive.archive_daily_ingest(spark, sf_small).count()
    assert first.select("file_name", "line_no").distinct().count() == n
    archive.run_daily_ingest(spark, sf_small, out, quarantine)
    assert spark.read.schema(ops.ARCHIVE_SCHEMA).parquet(out).count() == n
    assert spark.read.parquet(quarantine).count() == archive.unreadable_result_lines(spark, sf_small).dropDuplicates(
        ["file_name", "line_no"]).count()


def test_ingest_completes_a_partly_written_day(spark, sf_small, scratch):
    out, quarantine = f"{scratch}/archive", f"{scratch}/quarantine"
    rows = archive.archive_daily_ingest(spark, sf_small)
    # Simulate a stop after some rows of one day were committed.
    one_day = rows.select("day").where("day IS NOT NULL").orderBy("day").first().day
    partial = rows.where(F.col("day") == F.lit(one_day)).limit(3)
    partial.select([f.name for f in ops.ARCHIVE_SCHEMA.fields]).write.partitionBy("day", "msm_id").parquet(out)
    archive.run_daily_ingest(spark, sf_small, out, quarantine)
    back = spark.read.schema(ops.ARCHIVE_SCHEMA).parquet(out)
    assert back.count() == rows.count()
    assert back.select("file_name", "line_no").distinct().count() == rows.count()


def test_summary_cache_versions(spark, sf_small, scratch):
    path = f"{scratch}/cache"
    merged = archive.merge_summary_cache(spark, sf_small)
    assert archive.write_summary_cache(spark, merged, path) == 0
    assert archive.write_summary_cache(spark, merged, path) == 1
    current = archive.read_summary_cache(spark, path)
    assert current.count() == merged.count()
    assert current.select("msm_id").distinct().count() == merged.count()


def test_results_archive_skips_stored_days(spark, sf_tiny, scratch):
    out = f"{scratch}/results-archive"
    pings = spark.read.parquet(f"{sf_tiny}/ping_results.parquet").where("timestamp IS NOT NULL")
    first_day = pings.select(F.min("timestamp")).first()[0] // 86400
    early = pings.where(F.floor(F.col("timestamp") / 86400) == first_day)
    ops.write_archive(spark, early, out)
    n_early = early.count()
    assert spark.read.parquet(out).count() == n_early
    ops.write_archive(spark, pings, out)
    assert spark.read.parquet(out).count() == pings.count()
    ops.write_archive(spark, pings, out)
    assert spark.read.parquet(out).count() == pings.count()
    stored = ops.stored_partitions(spark, out).count()
    assert stored == pings.select(F.floor(F.col("timestamp") / 86400), "msm_id").distinct().count()


def test_undated_results_are_archived_once(spark, scratch):
    rows = spark.createDataFrame([(1, None, 5.0), (None, None, 6.0), (1, 1741000000, 7.0)], "msm_id bigint, timestamp bigint, avg double")
    for _ in range(3):
        ops.write_archive(spark, rows, f"{scratch}/undated")
        assert spark.read.parquet(f"{scratch}/undated").count() == 3


def test_existing_archive_is_pruned_to_touched_days(spark, scratch):
    import contextlib
    import io
    # Made-up existing rows on two days, stored partitioned by day; new rows touch one of them and a NULL day.
    existing = spark.createDataFrame([("2025-03-02", "a"), ("2025-03-03", "b")], "day string, k string").withColumn(
        "day", F.col("day").cast("date"))
    existing.write.partitionBy("day").parquet(f"{scratch}/t")
    table = spark.read.schema("k string, day date").parquet(f"{scratch}/t")
    rows = spark.createDataFrame([("2025-03-02", "x"), (None, "y")], "day string, k string").withColumn(
        "day", F.col("day").cast("date"))
    pruned = ops.in_day_range(table, rows)
    assert sorted(r.k for r in pruned.collect()) == ["a"]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        pruned.explain()
    scan = [line for line in buf.getvalue().splitlines() if "PartitionFilters" in line][0]
    assert "2025-03-02" in scan and "2025-03-03" not in scan


def _archived(spark, rows, out):
    """Store made-up results ``file_name, msm_id, timestamp, avg`` by the day in the file name."""
    results = spark.createDataFrame(rows, "day_text string, msm_id bigint, timestamp bigint, avg double")
    ops.write_archive(spark, results, out, F.col("day_text").cast("date"))
    return sorted((r.day_text, r.msm_id, r.timestamp, r.avg) for r in spark.read.parquet(out).collect())


def test_rerun_completes_a_partly_written_day(spark, scratch):
    out = f"{scratch}/archive"
    rows = [("2025-03-02", 1, 5, 1.0), ("2025-03-02", 1, 5, 1.0), ("2025-03-02", 1, 6, None), ("2025-03-02", 2, 7, 2.0),
            ("2025-03-03", 1, 8, 3.0)]
    # A write that stopped after one of two equal rows of a day, and before another day.
    assert _archived(spark, rows[:1] + rows[3:4], out) == rows[:1] + rows[3:4]
    for _ in range(2):
        assert _archived(spark, rows, out) == sorted(rows, key=str)


def test_only_requested_folders_are_read(spark, scratch):
    out = f"{scratch}/archive"
    rows = [(f"2025-03-{d:02}", m, 1741000000 + d, 1.0) for d in range(1, 6) for m in (1, 2, 3)]
    _archived(spark, rows, out)
    # Damage every file outside the wanted folders: reading any of them would fail.
    wanted = {("2025-03-01", 2), ("2025-03-04", 1)}
    for path in pathlib.Path(out).rglob("*.parquet"):
        if (path.parents[1].name[4:], int(path.parent.name[7:])) not in wanted:
            path.write_bytes(b"?" * path.stat().st_size)
            path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    spark.createDataFrame([(m, d, 1) for d, m in wanted], "msm_id bigint, day string, requests bigint").withColumn(
        "day", F.col("day").cast("date")).write.parquet(f"{scratch}/wanted")
    schema = "day_text string, timestamp bigint, avg double, year int, month int, day date, msm_id bigint"
    found = ops.read_days(spark.read.schema(schema).parquet(out), spark.read.parquet(f"{scratch}/wanted"))
    assert {(r.day_text, r.msm_id) for r in found.collect()} == wanted


def test_window_reads_only_its_day_folders(spark, scratch):
    out = f"{scratch}/archive"
    first = 1740787200  # 2025-03-01 00:00 UTC
    rows = [(f"2025-03-{d:02}", 1, first + (d - 1) * 86400 - late, 1.0) for d in range(1, 6) for late in (0, 5)]
    _archived(spark, rows, out)
    table = spark.read.parquet(out)
    start, stop = first + 86400, first + 2 * 86400 - 1
    on_time = filter_window(table, start, stop, day_column="day")
    assert on_time.count() == 1 and filter_window(table, start, stop, day_column="day", days_late=1).count() == 2
    scan = on_time._jdf.queryExecution().executedPlan().toString()
    filters = scan[scan.index("PartitionFilters"):scan.index("PushedFilters")]
    assert "2025-03-02" in filters and "2025-03-03" not in filters
