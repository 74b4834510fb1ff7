"""Archive upkeep jobs: work lists, backfill planning, summary cache and ingest of landed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.functions.timeutil import archive_day, archive_msm_id
from probestats.operators import archive as ops
from probestats.operators import daily
from probestats.operators.results import RAW_FOR_CANONICAL
from probestats.session import unique_subdir
from probestats.sources.lines import parse_lines, result_rows, unreadable_lines
from probestats.sources.sinks import write_parquet
from probestats.sources.tables import read_if_written, read_results, read_table

# Reference date of the planning jobs: an open range ends the day before it.
AS_OF = dt.date(2025, 3, 16)


def requested_measurement_ids(spark: SparkSession, root: str) -> DataFrame:
    """One row per requested measurement of each work list."""
    return ops.requested_ids(read_table(spark, root, "backfill_requests"))


def day_windows(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each requested range expanded into whole UTC days."""
    return ops.day_windows(read_table(spark, root, "backfill_requests"), as_of)


def _clamped(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    return ops.clamp_to_lifetime(requested_measurement_ids(spark, root), read_table(spark, root, "measurements"), as_of)


def clamp_to_lifetime(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each requested range intersected with the lifetime of each requested measurement."""
    return _clamped(spark, root, as_of).select("request_id", "msm_id", "clamped_start", "clamped_stop")


def backfill_plan(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Result files to fetch: one row per measurement and window with its archive file name."""
    return ops.backfill_plan(_clamped(spark, root, as_of))


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return ops.stored_days(read_results(spark, root, ["file_name"]))


def missing_archive_days(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Planned measurement-days the archive does not hold yet."""
    return ops.missing_days(backfill_plan(spark, root, as_of), _stored(spark, root),
                            read_table(spark, root, "measurements"))


def archive_results_by_day(spark: SparkSession, root: str, archive_path: str) -> None:
    """Store all results in an archive laid out by the day and measurement of the file that brought them.

    Late results stay with their file. A repeated run adds what is new or was not completed.
    """
    rows = read_results(spark, root, RAW_FOR_CANONICAL).withColumn("msm_id", archive_msm_id(F.col("file_name")))
    ops.write_archive(spark, rows, archive_path, archive_day(F.col("file_name")))


def requested_archive_days(spark: SparkSession, root: str, archive_path: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """What the archive holds for each requested measurement-day: results, probes and time span.

    Reads only the folders of the requested days. With :func:`missing_archive_days` every planned measurement-day is
    accounted for. ``archive_path`` names the archive, which is brought up to date first; without one it is built in
    the shared intermediate folder.
    """
    archive_path = archive_path or unique_subdir(spark, "results-by-day")
    archive_results_by_day(spark, root, archive_path)
    plan_path = unique_subdir(spark, "requested-days")
    write_parquet(ops.requested_days(backfill_plan(spark, root, as_of)), plan_path)
    found = ops.read_days(spark.read.parquet(archive_path), spark.read.parquet(plan_path))
    return ops.day_contents(found).select("msm_id", "day", "requests", "results", "probes", "first_timestamp", "last_timestamp")


def requested_range_statistics(spark: SparkSession, root: str, summary_path: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Results, distinct probes and origins, and RTT percentiles for the days of each request.

    ``summary_path`` names the stored daily summaries, to which new days are added first; without one they are built
    in the shared intermediate folder.
    """
    summary_path = summary_path or unique_subdir(spark, "daily-summaries")
    daily.store_new_days(spark, read_table(spark, root, "ping_results").select("msm_id", "prb_id", "timestamp", "from", "avg"), summary_path)
    return daily.range_statistics(clamp_to_lifetime(spark, root, as_of), spark.read.parquet(summary_path))


def merge_summary_cache(spark: SparkSession, root: str) -> DataFrame:
    """The summary cache after upserting the fetched summaries."""
    return ops.merge_summaries(read_table(spark, root, "measurements"), read_table(spark, root, "summary_updates"))


def read_summary_cache(spark: SparkSession, path: str) -> DataFrame:
    """Current summaries of a versioned cache folder written by :func:`write_summary_cache`."""
    cache = spark.read.parquet(path)
    newest = cache.agg(F.max("version").alias("version"))
    return cache.join(F.broadcast(newest), "version", "left_semi").drop("version")


def write_summary_cache(spark: SparkSession, merged: DataFrame, path: str) -> int:
    """Store ``merged`` as the next version of the cache and return that version.

    A version becomes visible only when its write commits, so readers see
    either the old cache or the whole new one; earlier versions are kept.
    """
    written = read_if_written(spark, path)
    current = None if written is None else written.agg(F.max("version")).first()[0]
    version = 0 if current is None else current + 1
    merged.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(path)
    return version


def parse_result_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every raw line that holds a JSON object (string-wrapped lines unwrapped)."""
    return result_rows(parse_lines(read_table(spark, root, "result_lines")))


def unreadable_result_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty raw lines that hold no JSON object: the quarantine."""
    return unreadable_lines(parse_lines(read_table(spark, root, "result_lines")))


def archive_daily_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Rows the daily ingest appends to an empty output archive."""
    return ops.new_archive_rows(read_table(spark, root, "result_lines"), _stored(spark, root))


def run_daily_ingest(spark: SparkSession, root: str, archive_path: str, quarantine_path: str) -> None:
    """Load landed files into ``archive_path`` (partitioned by day and measurement)."""
    ops.ingest(spark, read_table(spark, root, "result_lines"), _stored(spark, root), archive_path, quarantine_path)


_AS_OF_END = ops.last_second_before(AS_OF)

REQUESTED_IDS_SQL = """
SELECT DISTINCT request_id, m AS msm_id, start_time, stop_time, mode
FROM (SELECT request_id, start_time, stop_time, mode, unnest(measurements) AS m FROM backfill_requests)
WHERE m IS NOT NULL
"""

DAY_WINDOWS_SQL = f"""
WITH r AS (SELECT request_id, start_time AS s, COALESCE(stop_time, {_AS_OF_END}) AS e FROM backfill_requests
           WHERE start_time IS NOT NULL AND start_time <= COALESCE(stop_time, {_AS_OF_END})),
d AS (SELECT request_id, unnest(range(CAST(floor(s / 86400) AS BIGINT), CAST(floor(e / 86400) AS BIGINT) + 1)) AS d FROM r)
SELECT request_id, CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day, d * 86400 AS window_start,
       d * 86400 + 86399 AS window_end FROM d
"""

_CLAMP = f"""
SELECT p.request_id, p.msm_id, p.mode, m.type.name AS type,
       GREATEST(COALESCE(p.start_time, m.start_time), m.start_time) AS clamped_start,
       CASE WHEN m.stop_time IS NULL THEN COALESCE(p.stop_time, {_AS_OF_END})
            ELSE LEAST(COALESCE(p.stop_time, {_AS_OF_END}), m.stop_time) END AS clamped_stop
FROM ({REQUESTED_IDS_SQL}) p JOIN measurements m ON p.msm_id = m.msm_id"""

CLAMP_TO_LIFETIME_SQL = f"""
SELECT request_id, msm_id, clamped_start, clamped_stop FROM ({_CLAMP}) WHERE clamped_start <= clamped_stop
"""

_EXACT = "COALESCE(mode = 'exact' OR (mode = 'auto' AND clamped_stop - clamped_start <= 86400), FALSE)"

BACKFILL_PLAN_SQL = f"""
WITH c AS (SELECT * FROM ({_CLAMP}) WHERE clamped_start <= clamped_stop),
w AS (SELECT request_id, msm_id, type, clamped_start AS ws, clamped_stop AS we, TRUE AS ex FROM c WHERE {_EXACT}
      UNION ALL
      SELECT request_id, msm_id, type, d * 86400, d * 86400 + 86399, FALSE FROM (
        SELECT *, unnest(range(CAST(floor(clamped_start / 86400) AS BIGINT), CAST(floor(clamped_stop / 86400) AS BIGINT) + 1)) AS d
        FROM c WHERE NOT {_EXACT}))
SELECT request_id, msm_id, ws AS window_start, we AS window_end,
       '/archive/results/' || strftime(make_timestamp(ws * 1000000), '%Y/%m') || '/'
       || CASE WHEN ex THEN strftime(make_timestamp(ws * 1000000), '%Y-%m-%d-%H-%M')
               ELSE strftime(make_timestamp(ws * 1000000), '%Y-%m-%d') END
       || '_daily.' || type || '.' || CAST(msm_id AS VARCHAR) AS file_name
FROM w
"""

_STORED = """(SELECT DISTINCT CAST(regexp_extract(file_name, '(\\d+)$', 1) AS BIGINT) AS msm_id,
   CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})_daily\\.[^./]+\\.\\d+$', 1) AS DATE) AS day
 FROM (SELECT file_name FROM ping_results UNION ALL SELECT file_name FROM dns_results
       UNION ALL SELECT file_name FROM traceroute_results)
 WHERE regexp_matches(file_name, '\\d{4}-\\d{2}-\\d{2}_daily\\.[^./]+\\.\\d+$'))"""

MISSING_ARCHIVE_DAYS_SQL = f"""
WITH p AS (SELECT request_id, msm_id, CAST(make_timestamp(window_start * 1000000) AS DATE) AS day FROM ({BACKFILL_PLAN_SQL})),
t AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM {_STORED} s WHERE s.msm_id = p.msm_id AND s.day = p.day))
SELECT t.msm_id, t.day, m.type.name AS type, CAST(COUNT(DISTINCT t.request_id) AS BIGINT) AS requests
FROM t LEFT JOIN measurements m ON t.msm_id = m.msm_id GROUP BY t.msm_id, t.day, m.type.name
"""

_SUMMARY_COLS = ("msm_id, type.name AS type, af, dst_name, dst_addr, description, interval, packets, query_argument, "
                 "query_type, query_class, start_time, stop_time, status.name AS status")

REQUESTED_ARCHIVE_DAYS_SQL = f"""
WITH p AS (SELECT msm_id, CAST(make_timestamp(window_start * 1000000) AS DATE) AS day, COUNT(DISTINCT request_id) AS requests
           FROM ({BACKFILL_PLAN_SQL}) GROUP BY ALL),
r AS (SELECT prb_id, timestamp, CAST(regexp_extract(file_name, '(\\d+)$', 1) AS BIGINT) AS msm_id,
             CAST(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})_daily\\.[^./]+\\.\\d+$', 1) AS DATE) AS day
      FROM (SELECT prb_id, timestamp, file_name FROM ping_results UNION ALL SELECT prb_id, timestamp, file_name FROM dns_results
            UNION ALL SELECT prb_id, timestamp, file_name FROM traceroute_results))
SELECT p.msm_id, p.day, p.requests, COUNT(*) AS results, COUNT(DISTINCT prb_id) AS probes,
       MIN(timestamp) AS first_timestamp, MAX(timestamp) AS last_timestamp
FROM p JOIN r ON p.msm_id = r.msm_id AND p.day = r.day GROUP BY p.msm_id, p.day, p.requests
"""

MERGE_SUMMARY_CACHE_SQL = f"""
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msm_id ORDER BY fetched_at DESC) AS rn
                          FROM summary_updates) WHERE rn = 1)
SELECT {_SUMMARY_COLS} FROM u
UNION ALL
SELECT {_SUMMARY_COLS} FROM measurements WHERE msm_id NOT IN (SELECT msm_id FROM summary_updates)
"""

_TRIM = "regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"


def _obj(t: str) -> str:
    return f"(json_valid({t}) AND json_type({t}) = 'OBJECT')"


def _unwrap(t: str) -> str:
    return f"CASE WHEN json_valid({t}) AND json_type({t}) = 'VARCHAR' THEN json_extract_string({t}, '$') END"


def _int(t: str, f: str, cast: str = "BIGINT") -> str:
    return (f"CASE WHEN json_type({t}, '$.{f}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract({t}, '$.{f}') AS {cast}) END")


def _str(t: str, f: str) -> str:
    return f"CASE WHEN json_type({t}, '$.{f}') = 'VARCHAR' THEN json_extract_string({t}, '$.{f}') END"


_PARSED = f"""
WITH l AS (SELECT file_name, line_no, line, landed_at, {_TRIM} AS t1 FROM result_lines),
l2 AS (SELECT *, {_unwrap('t1')} AS t2 FROM l),
l3 AS (SELECT *, {_unwrap('t2')} AS t3 FROM l2),
o AS (SELECT *, CASE WHEN {_obj('t1')} THEN t1 WHEN {_obj('t2')} THEN t2 WHEN {_obj('t3')} THEN t3 END AS j FROM l3)"""

_FIELDS = (f"{_int('j', 'msm_id')} AS msm_id, {_int('j', 'prb_id')} AS prb_id, {_int('j', 'timestamp')} AS timestamp, "
           f"{_str('j', 'type')} AS type, {_str('j', '\"from\"')} AS origin, {_int('j', 'af', 'INTEGER')} AS af, "
           f"{_int('j', 'sent')} AS sent, {_int('j', 'rcvd')} AS rcvd")

PARSE_RESULT_LINES_SQL = f"""{_PARSED}
SELECT file_name, line_no, {_FIELDS} FROM o WHERE j IS NOT NULL
"""

ARCHIVE_DAILY_INGEST_SQL = f"""{_PARSED},
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at) AS rn FROM o)
      WHERE rn = 1 AND j IS NOT NULL),
n AS (SELECT file_name, line_no,
             TRY_CAST(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})_daily\\.[^./]+\\.\\d+$', 1) AS DATE) AS day,
             TRY_CAST(regexp_extract(file_name, '_daily\\.[^./]+\\.(\\d+)$', 1) AS BIGINT) AS msm_id,
             {_int('j', 'prb_id')} AS prb_id, {_int('j', 'timestamp')} AS timestamp, {_str('j', 'type')} AS type,
             {_str('j', '\"from\"')} AS origin
      FROM f)
SELECT * FROM n WHERE NOT EXISTS (SELECT 1 FROM {_STORED} s WHERE s.msm_id = n.msm_id AND s.day = n.day)
"""
