"""Archive upkeep: work lists, time windows, backfill plans, summary cache and daily ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probestats.functions.timeutil import DAY, archive_day, archive_msm_id, archive_name, epoch_day_number, utc_date
from probestats.operators.joins import bounded_broadcast
from probestats.sources.lines import parse_lines, result_rows, unreadable_lines
from probestats.sources.tables import read_if_written


def last_second_before(as_of: dt.date) -> int:
    """Epoch second of 23:59:59 UTC on the day before ``as_of``."""
    return int(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc).timestamp()) - 1


def requested_ids(requests: DataFrame) -> DataFrame:
    """One row per (request, measurement) from the work lists; NULL ids dropped, repeats kept once.

    Ids are made distinct within each list and a request id occurs once in
    the table (its key), so no shuffle is needed.
    """
    ids = F.array_distinct(F.filter(F.col("measurements"), lambda x: x.isNotNull()))
    return requests.select("request_id", F.explode(ids).alias("msm_id"), "start_time", "stop_time", "mode")


def day_windows(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Whole UTC days covered by each request; an open stop means the day before ``as_of``."""
    stop = F.coalesce(F.col("stop_time"), F.lit(last_second_before(as_of)))
    valid = requests.where(F.col("start_time").isNotNull() & (F.col("start_time") <= stop))
    days = valid.select("request_id", F.explode(F.sequence(epoch_day_number(F.col("start_time")),
                                                           epoch_day_number(stop))).alias("_d"))
    return days.select("request_id", F.date_from_unix_date("_d").alias("day"),
                       (F.col("_d").cast("bigint") * DAY).alias("window_start"),
                       (F.col("_d").cast("bigint") * DAY + DAY - 1).alias("window_end"))


def clamp_to_lifetime(pairs: DataFrame, measurements: DataFrame, as_of: dt.date) -> DataFrame:
    """Intersect each requested range with the measurement's lifetime.

    A measurement still running (NULL stop) imposes no upper bound; pairs
    whose intersection is empty, and unknown measurements, give no row.
    """
    life = bounded_broadcast(measurements.select(
        "msm_id", F.col("start_time").alias("_m_start"), F.col("stop_time").alias("_m_stop"),
        F.col("type.name").alias("msm_type")))
    x = pairs.join(life, "msm_id")
    start = F.greatest(F.coalesce("start_time", "_m_start"), F.col("_m_start"))
    stop = F.least(F.coalesce(F.col("stop_time"), F.lit(last_second_before(as_of))), F.col("_m_stop"))
    return (x.select("request_id", "msm_id", "mode", "msm_type", start.alias("clamped_start"),
                     stop.alias("clamped_stop"))
            .where(F.col("clamped_start") <= F.col("clamped_stop")))


def backfill_plan(clamped: DataFrame) -> DataFrame:
    """One row per measurement and fetch window with its archive file name.

    Modes: ``daily`` (or NULL) gives whole UTC days; ``exact`` one window
    over the clamped range; ``auto`` the exact window when the range spans
    at most one day, else daily windows.
    """
    cs, ce = F.col("clamped_start"), F.col("clamped_stop")
    exact = (F.col("mode") == "exact") | ((F.col("mode") == "auto") & (ce - cs <= DAY))
    exact = F.coalesce(exact, F.lit(False))
    day_seq = F.transform(F.sequence(epoch_day_number(cs), epoch_day_number(ce)),
                          lambda d: F.struct((d.cast("bigint") * DAY).alias("ws"),
                                             (d.cast("bigint") * DAY + DAY - 1).alias("we"), F.lit(False).alias("ex")))
    windows = F.when(exact, F.array(F.struct(cs.alias("ws"), ce.alias("we"), F.lit(True).alias("ex")))).otherwise(day_seq)
    x = clamped.select("request_id", "msm_id", "msm_type", F.inline(windows))
    name = F.when(F.col("ex"), archive_name(F.col("ws"), F.col("msm_type"), F.col("msm_id"), "minute")
                  ).otherwise(archive_name(F.col("ws"), F.col("msm_type"), F.col("msm_id"), "day"))
    return x.select("request_id", "msm_id", F.col("ws").alias("window_start"), F.col("we").alias("window_end"),
                    name.alias("file_name"))


def stored_days(file_names: DataFrame) -> DataFrame:
    """(msm_id, day) of every archived file, read from its name.

    Names are reduced to distinct files before they are parsed, so the
    pattern runs once per file, not once per result row. A measurement-day
    stored under several names appears more than once, which the anti joins
    that use this table do not mind.
    """
    files = file_names.select("file_name").distinct()
    # Names that do not fit the pattern give NULL keys, which no anti join matches; filtering them here
    # would be pushed below the distinct and parse every row.
    return files.select(archive_msm_id(F.col("file_name")).alias("msm_id"), archive_day(F.col("file_name")).alias("day"))


def planned_days(plan: DataFrame) -> DataFrame:
    """Every planned measurement-day, once for each window that asks for it: ``request_id, msm_id, day``."""
    return plan.select("request_id", "msm_id", utc_date(F.col("window_start")).alias("day"))


def _requests_per_day(planned: DataFrame) -> DataFrame:
    return planned.groupBy("msm_id", "day").agg(F.count_distinct("request_id").alias("requests"))


def missing_days(plan: DataFrame, stored: DataFrame, measurements: DataFrame) -> DataFrame:
    """Planned measurement-days not yet stored, with their type and number of requesting work lists."""
    counted = _requests_per_day(planned_days(plan).join(stored, ["msm_id", "day"], "left_anti"))
    types = bounded_broadcast(measurements.select("msm_id", F.col("type.name").alias("type")))
    return counted.join(types, "msm_id", "left").select("msm_id", "day", "type", "requests")


SUMMARY_COLUMNS = ["msm_id", "type", "af", "dst_name", "dst_addr", "description", "interval", "packets",
                   "query_argument", "query_type", "query_class", "start_time", "stop_time", "status"]


def _flat_summary(df: DataFrame) -> DataFrame:
    return df.select(*[F.col("type.name").alias("type") if c == "type" else
                       F.col("status.name").alias("status") if c == "status" else F.col(f"`{c}`")
                       for c in SUMMARY_COLUMNS])


def merge_summaries(cache: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert fetched summaries into the cache; the latest fetch of an id wins."""
    cols = [c for c in updates.columns if c not in ("msm_id", "fetched_at")]
    latest = (updates.groupBy("msm_id")
              .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col("fetched_at")).alias("_u"))
              .select("msm_id", "_u.*"))
    fresh = _flat_summary(latest)
    kept = _flat_summary(cache).join(fresh.select("msm_id"), "msm_id", "left_anti")
    return kept.unionByName(fresh)


ARCHIVE_COLUMNS = ["file_name", "line_no", "day", "msm_id", "prb_id", "timestamp", "type", "origin"]
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("prb_id", T.LongType()), T.StructField("timestamp", T.LongType()),
    T.StructField("type", T.StringType()), T.StructField("origin", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("msm_id", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def first_landing(lines: DataFrame) -> DataFrame:
    """One copy of each (file, line): a file that landed more than once keeps its earliest landing."""
    return (lines.groupBy("file_name", "line_no")
            .agg(F.min_by(F.col("line"), F.col("landed_at")).alias("line")))


_LINE_VALUES = ["prb_id", "timestamp", "type", "origin"]


def new_archive_rows(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows to add to the archive: parsed lines of files whose measurement-day is not stored.

    Lines are parsed where they are read and rows of stored days are dropped
    before the only shuffle, which keeps one copy of each (file, line) - the
    earliest landing when a file landed more than once.
    """
    parsed = result_rows(parse_lines(lines.select("file_name", "line_no", "line", "landed_at")), ("landed_at",))
    named = parsed.select("file_name", "line_no", "landed_at", archive_day(F.col("file_name")).alias("day"),
                          archive_msm_id(F.col("file_name")).alias("msm_id"), *_LINE_VALUES)
    fresh = named.join(stored, ["msm_id", "day"], "left_anti")
    once = fresh.groupBy("file_name", "line_no", "day", "msm_id").agg(
        F.min_by(F.struct(*_LINE_VALUES), F.col("landed_at")).alias("_v"))
    return once.select("file_name", "line_no", "day", "msm_id", *[F.col(f"_v.{c}").alias(c) for c in _LINE_VALUES])


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines that hold no JSON object, once per (file, line)."""
    bad = unreadable_lines(parse_lines(lines.select("file_name", "line_no", "line", "landed_at")), ("landed_at",))
    return first_landing(bad)


def read_archive(spark: SparkSession, path: str, schema: T.StructType = ARCHIVE_SCHEMA) -> DataFrame:
    """The archive written so far; an archive not yet created is empty."""
    written = read_if_written(spark, path, schema)
    return spark.createDataFrame([], schema) if written is None else written


def in_day_range(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """``stored`` rows whose ``day`` lies between the first and last of ``rows``, or is NULL like one of them.

    The range is two dates, whatever the size of the load, and prunes the archive's day folders.
    """
    first, last, undated = rows.agg(F.min("day"), F.max("day"), F.coalesce(F.bool_or(F.col("day").isNull()), F.lit(False))).first()
    dated = F.col("day").between(F.lit(first), F.lit(last)) if first is not None else F.lit(False)
    return stored.where(dated | F.col("day").isNull() if undated else dated)


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
               schema: T.StructType, partition_by: list[str] | None = None) -> None:
    """Append ``rows`` whose ``keys`` the table at ``path`` does not hold yet.

    Rerunning after a failure, even one that stopped after part of a day was
    committed, adds only what is missing: the check is per row key, not per
    day. Keys are compared NULL-safely. Of a table partitioned by day only
    the folders in the new rows' day range are read (anti joins get no
    dynamic partition pruning, so the pruning is explicit).
    """
    # The new rows are used twice (day range, then the write); keep them for this call only.
    rows = rows.persist()
    try:
        existing = read_archive(spark, path, schema)
        if partition_by:
            existing = in_day_range(existing, rows)
        existing = existing.select(*[F.col(k).alias(f"_old_{k}") for k in keys])
        cond = [rows[k].eqNullSafe(existing[f"_old_{k}"]) for k in keys]
        todo = rows.join(existing, cond, "left_anti")
        out = todo.select(*[f.name for f in schema.fields if f.name in todo.columns])
        if partition_by:
            # Group rows by folder before writing, so each folder gets few files; adaptive execution
            # splits a folder that holds a large share of the rows over several tasks.
            out = out.hint("rebalance", *partition_by)
            out.write.mode("append").partitionBy(*partition_by).parquet(path)
        else:
            out.write.mode("append").parquet(path)
    finally:
        rows.unpersist()


def ingest(spark: SparkSession, lines: DataFrame, stored: DataFrame, archive_path: str,
           quarantine_path: str) -> None:
    """Load landed lines into the day- and measurement-partitioned archive, idempotently."""
    append_new(spark, new_archive_rows(lines, stored), archive_path, ["day", "msm_id", "file_name", "line_no"],
               ARCHIVE_SCHEMA, ["day", "msm_id"])
    append_new(spark, quarantined_lines(lines), quarantine_path, ["file_name", "line_no"], QUARANTINE_SCHEMA)


def stored_partitions(spark: SparkSession, root: str) -> DataFrame:
    """(day, msm_id) partitions present in a results archive."""
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                           T.StructField("day", T.DateType()), T.StructField("msm_id", T.LongType())])
    return read_archive(spark, root, schema).select("day", "msm_id").distinct()


FOLDERS = ["year", "month", "day", "msm_id"]


def _copies_numbered(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``_row``, a digest of the row, and ``_copy``, which tells its exact repeats apart."""
    whole = F.to_json(F.struct(*[F.col(f"`{c}`") for c in sorted(columns)]), {"ignoreNullFields": "false"})
    copies = Window.partitionBy("day", "msm_id", "_row").orderBy("_row")
    return rows.withColumn("_row", F.md5(whole)).withColumn("_copy", F.row_number().over(copies))


def write_archive(spark: SparkSession, results: DataFrame, root: str, day: Column | None = None) -> None:
    """Store typed results under ``year=/month=/day=/msm_id=`` folders, each row once however often a load runs.

    ``day`` is the archive day of a row, by default the UTC date of its
    timestamp. A measurement-day that is stored with all its rows is left
    alone. Of one that holds fewer rows than the load has for it, as after a
    write that stopped half-way, only the missing rows are added; exact
    repeats in the load stay repeats. Results without a time or measurement
    count as a day or measurement of their own.
    """
    day = utc_date(F.col("timestamp")) if day is None else day
    rows = results.withColumn("day", day).withColumn("year", F.year("day")).withColumn("month", F.month("day"))
    stored = read_if_written(spark, root, rows.schema)
    todo = rows
    if stored is not None:
        stored = in_day_range(stored, rows)
        have = stored.groupBy("day", "msm_id").agg(F.count(F.lit(1)).alias("_have"))
        want = rows.groupBy("day", "msm_id").agg(F.count(F.lit(1)).alias("_want")).alias("want")
        same = F.col("want.day").eqNullSafe(have["day"]) & F.col("want.msm_id").eqNullSafe(have["msm_id"])
        # One row per measurement-day, read by each of the steps below.
        state = want.join(have, same, "left").select(F.col("want.day").alias("_day"), F.col("want.msm_id").alias("_msm"), "_want", "_have").persist()
        try:
            def of_days(df: DataFrame, days: DataFrame) -> DataFrame:
                return df.join(days, df["day"].eqNullSafe(days["_day"]) & df["msm_id"].eqNullSafe(days["_msm"]), "left_semi")

            todo, partly = of_days(rows, state.where("_have is null")), state.where("_have < _want")
            if not partly.isEmpty():
                numbered = _copies_numbered(of_days(rows, partly), rows.columns)
                there = _copies_numbered(of_days(stored, partly), rows.columns).select(
                    F.col("day").alias("_day"), F.col("msm_id").alias("_msm"), F.col("_row").alias("_old"), F.col("_copy").alias("_nth"))
                found = (numbered["day"].eqNullSafe(there["_day"]) & numbered["msm_id"].eqNullSafe(there["_msm"])
                         & (numbered["_row"] == there["_old"]) & (numbered["_copy"] == there["_nth"]))
                todo = todo.unionByName(numbered.join(there, found, "left_anti").drop("_row", "_copy"))
            _append(todo, root)
        finally:
            state.unpersist()
    else:
        _append(todo, root)


def _append(rows: DataFrame, root: str) -> None:
    rows.hint("rebalance", *FOLDERS).write.mode("append").partitionBy(*FOLDERS).parquet(root)


def read_days(archive: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of an archive's measurement-days that ``wanted`` lists as ``msm_id, day, requests``, with ``requests`` added.

    Only the folders of these days are opened. ``wanted`` should be a stored
    table, whose size Spark knows: while it is small enough to broadcast, its
    values choose the folders when the job runs. Beyond that its first and
    last day still bound what is read.
    """
    # Spark chooses folders by the values of each join key on its own, so day and measurement make up one key. It does
    # so only if the other side is filtered.
    listed = wanted.where(F.col("requests") > 0).select(F.col("day").alias("_day"), F.col("msm_id").alias("_msm"), "requests")
    same = F.concat_ws("/", archive["day"], archive["msm_id"]) == F.concat_ws("/", "_day", "_msm")
    return in_day_range(archive, wanted).join(listed, same).drop("_day", "_msm")


def requested_days(plan: DataFrame) -> DataFrame:
    """Each planned measurement-day with the number of distinct requests that plan it."""
    return _requests_per_day(planned_days(plan))


def day_contents(rows: DataFrame) -> DataFrame:
    """What each measurement-day read by :func:`read_days` holds: results, probes and the time they span."""
    # Counted per probe first, so a very large measurement-day is reduced where it is read.
    per_probe = rows.groupBy("msm_id", "day", "requests", "prb_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    return per_probe.groupBy("msm_id", "day", "requests").agg(
        F.sum("_n").alias("results"), F.count("prb_id").alias("probes"),
        F.min("_first").alias("first_timestamp"), F.max("_last").alias("last_timestamp"))
