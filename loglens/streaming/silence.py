"""Applications that fall silent, reported while the log stream runs.

For each application the stream keeps its last time and the time of its final
status.  A timer reports it once it has been quiet for too long; its next line
then completes the report.  Reports are rows of a table keyed by application
and beginning, written under the micro-batch's number, so that a restart
neither repeats nor loses one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loglens.functions import logs
from loglens.functions.time import ntz_literal, wall_clock_instant
from loglens.sinks.versioned import VersionedTable
from loglens.streaming.common import publish_each_batch, read_landing, run_available, upsert_replace

FINAL = "Final app status: "
ALERT_SCHEMA = "application_id string, silent_since timestamp_ntz, resumed_at timestamp_ntz"
_FOUND = "application_id string, silent_since long, resumed_at long"


def silences(lines: DataFrame, quiet_seconds: int = 600) -> DataFrame:
    """``application_id, silent_since, resumed_at`` (seconds since 1970) of a stream of log lines that arrives in order of time.

    A silence appears when it has lasted longer than ``quiet_seconds``, without
    ``resumed_at``, and again when it ends.  None begins once the final status is logged.
    """

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, ended = state.get if state.exists else (None, None)
        found = []
        if state.hasTimedOut:
            found.append((key[0], last, None))
        else:
            times: set[int] = set()
            for batch in batches:
                times.update(batch["second"].tolist())
                final = batch.loc[batch["final"], "second"]
                if len(final):
                    ended = int(final.min()) if ended is None else min(ended, int(final.min()))
            for second in sorted(times):
                if last is not None and second - last > quiet_seconds and (ended is None or last < ended):
                    found.append((key[0], last, second))
                last = second if last is None else max(last, second)
            state.update((last, ended))
            if ended is None:
                # Timers go off below the watermark, which is a second behind the latest line.
                state.setTimeoutTimestamp(max((last + quiet_seconds) * 1000 - 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(found, columns=["application_id", "silent_since", "resumed_at"]).astype(
            {"silent_since": "Int64", "resumed_at": "Int64"}
        )

    timed = (
        lines.select(logs.application_id().alias("application_id"), logs.log_time().alias("at"), F.contains("value", F.lit(FINAL)).alias("final"))
        .where("application_id != '' AND at IS NOT NULL")
        .withColumn("event_time", wall_clock_instant("at"))
        .withWatermark("event_time", "1 second")
        .select("application_id", "event_time", F.unix_seconds("event_time").alias("second"), "final")
    )
    return timed.groupBy("application_id").applyInPandasWithState(
        follow, _FOUND, "last long, ended long", "update", GroupStateTimeout.EventTimeTimeout
    )


def silent_application_alerts(
    spark: SparkSession, source: str, schema: str, work_dir: str, quiet_seconds: int = 600, state_partitions: int | None = None
) -> DataFrame:
    """Follow the lines that landed in ``source`` since the last run and return all silences so far."""
    table = VersionedTable(spark, f"{work_dir}/silences", ALERT_SCHEMA)
    start = ntz_literal("1970-01-01 00:00:00")

    def publish(found: DataFrame, version: int) -> None:
        def time(name: str):
            return (start + F.make_dt_interval(secs=F.col(name))).alias(name)

        upsert_replace(table, found.select("application_id", time("silent_since"), time("resumed_at")), ["application_id", "silent_since"], version)

    writer = silences(read_landing(spark, source, schema), quiet_seconds).writeStream.outputMode("update")
    run_available(writer.foreachBatch(publish_each_batch(publish)), f"{work_dir}/silences_checkpoint", state_partitions)
    return table.latest()


SILENCES_SQL = """
WITH t AS (
  SELECT DISTINCT regexp_extract(file_path, 'application_[0-9]+_[0-9]+', 0) AS application_id,
         try_strptime('20' || substr(value, 1, 17), '%Y/%m/%d %H:%M:%S') AS moment, contains(value, 'Final app status: ') AS final
  FROM container_log_lines WHERE regexp_matches(value, '^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
v AS (SELECT * FROM t WHERE application_id <> '' AND moment IS NOT NULL),
s AS (SELECT application_id, moment, min(CASE WHEN final THEN moment END) OVER (PARTITION BY application_id) AS ended,
             (SELECT max(moment) FROM v) AS latest FROM v),
n AS (SELECT DISTINCT application_id, moment, ended, latest FROM s),
g AS (SELECT *, lead(moment) OVER (PARTITION BY application_id ORDER BY moment) AS next FROM n)
SELECT application_id, moment AS silent_since, next AS resumed_at FROM g
WHERE coalesce(next, latest) - moment > INTERVAL 10 MINUTE AND (ended IS NULL OR moment < ended)
"""
