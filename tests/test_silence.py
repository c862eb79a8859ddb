"""Silent applications, reported while they are silent. The log lines are made up for the test."""

from __future__ import annotations

from loglens.streaming.silence import silent_application_alerts

SCHEMA = "file_path string, line_no int, value string"


def test_each_silence_once_over_restarts(spark, tmp_path):
    land, work = f"{tmp_path}/land", f"{tmp_path}/work"

    def deliver(*lines: tuple[str, str, str]) -> set[tuple]:
        rows = [(f"logs/application_1_{app}/c.log", i, f"23/03/12 {time} INFO a.B: {text}") for i, (app, time, text) in enumerate(lines)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(land)
        found = silent_application_alerts(spark, land, SCHEMA, work, quiet_seconds=600, state_partitions=2).collect()
        assert len({r[:2] for r in found}) == len(found)
        return {(r.application_id[-1], f"{r.silent_since:%H:%M:%S}", r.resumed_at and f"{r.resumed_at:%H:%M:%S}") for r in found}

    # Ten minutes are not yet too long; 02:30 does not exist in some time zones.
    assert deliver(("1", "02:30:00", "x"), ("2", "02:30:00", "x"), ("3", "02:31:00", "Final app status: FAILED"), ("2", "02:40:00", "x")) == set()
    quiet = {("1", "02:30:00", None)}
    assert deliver(("2", "02:40:01", "x")) == quiet
    assert deliver(("2", "02:40:02", "x")) == quiet  # still silent, and still one report
    ended = {("1", "02:30:00", "02:41:00")}
    assert deliver(("1", "02:41:00", "x"), ("1", "02:41:00", "x")) == ended
    # The third application has ended; whoever speaks last is not silent.
    assert deliver(("3", "09:00:00", "x")) == ended | {("1", "02:41:00", None), ("2", "02:40:02", None)}
