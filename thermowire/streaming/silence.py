"""Alerts for devices that stop sending, while the topic streams in."""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from thermowire.operators.ingest import checked_messages


def _watcher(limit_ms: int):
    def watch(device: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """State: when the device was last heard (epoch milliseconds), and whether its silence since then was reported."""
        last, reported = state.get if state.exists else (None, False)
        if state.hasTimedOut:
            state.update((last, True))
            yield pd.DataFrame({"deviceId": [device[0]], "silent_ms": [last]})
            return
        seen = sorted(ms for batch in batches for ms in batch["seen_ms"].tolist())
        silent = []
        for ms in seen:
            if last is not None and ms - last > limit_ms and not reported:
                silent.append(last)
            if last is None or ms > last:
                last, reported = ms, False
        state.update((last, reported))
        if not reported:
            # The watermark stays one millisecond behind the newest record.
            state.setTimeoutTimestamp(max(last + limit_ms - 1, state.getCurrentWatermarkMs() + 1))
        if silent:
            yield pd.DataFrame({"deviceId": device[0], "silent_ms": silent})

    return watch


def silence_stream(messages: DataFrame, limit: dt.timedelta, alerts_path: str, checkpoint: str,
                   trigger: str | None = "1 second") -> StreamingQuery:
    """Start writing one alert (``deviceId, silent_since``) for each time that a device is silent for longer than ``limit``.

    Every accepted message is a sign of life.  The time of the newest record
    of any device, accepted or not, is the clock, so an alert comes while the
    device is still silent.  Records must arrive in order of their timestamps.
    The state holds one row a device and lives in the checkpoint: a restart
    repeats no alert and forgets no silence.  ``trigger=None`` processes what
    is available and stops.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    limit_ms = limit // dt.timedelta(milliseconds=1)
    checked = checked_messages(messages).withWatermark("timestamp", "1 millisecond")
    # The condition names the timestamp, so that it stays behind the watermark: rejected records move the clock too.
    accepted = F.when(F.col("timestamp").isNotNull(), F.col("reason").isNull())
    signs = checked.where(accepted).select("deviceId", "timestamp", F.unix_millis("timestamp").alias("seen_ms"))
    found = signs.groupBy("deviceId").applyInPandasWithState(
        _watcher(limit_ms), "deviceId string, silent_ms long", "last long, reported boolean", "append", GroupStateTimeout.EventTimeTimeout)
    alerts = found.select("deviceId", F.timestamp_millis("silent_ms").alias("silent_since"))
    when: dict[str, Any] = {"availableNow": True} if trigger is None else {"processingTime": trigger}
    return alerts.writeStream.format("parquet").option("path", alerts_path).option("checkpointLocation", checkpoint).trigger(**when).start()
