"""Delivering lineage events in order, one pipeline per task, with a receipt per event.

Events are hash-partitioned by namespace and sorted by sequence number inside
each partition, so a pipeline's events go out in order while pipelines are
sent in parallel. The transport is injected: ``HttpTransport`` posts to a
lineage server's ``/api/v1/lineage`` endpoint, ``OutboxTransport`` writes
events as JSON lines to a shared folder (useful where no server is
reachable). Only status 201 counts as delivered; any other status is
recorded and the remaining events are still sent. A retried task sends its
events again with the same ids, so delivery is at-least-once and receivers
can de-duplicate on ``run.runId``.
"""

from __future__ import annotations

import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECEIPT_SCHEMA = "namespace string, job_output string, seq int, status int, delivered boolean, error string"


class HttpTransport:
    """POST each payload to ``<url>/api/v1/lineage``."""

    def __init__(self, url: str, timeout: float = 10.0):
        self.endpoint = url.rstrip("/") + "/api/v1/lineage"
        self.timeout = timeout

    def open(self, partition_key: str) -> None:
        pass

    def close(self) -> None:
        pass

    def send(self, payload: str) -> tuple[int, str | None]:
        req = urllib.request.Request(
            self.endpoint, data=payload.encode("utf-8"), headers={"Content-Type": "application/json"}, method="POST"
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, None
        except urllib.error.HTTPError as err:
            return err.code, str(err.reason)
        except OSError as err:
            return 0, str(err)


class OutboxTransport:
    """Write each payload as one line of text files under ``folder``, which may be any path that Spark can write."""

    def __init__(self, folder: str):
        self.folder = folder

    def deliver(self, ordered: DataFrame) -> DataFrame:
        ordered.select(F.translate("payload", "\n", " ").alias("value")).write.mode("overwrite").text(self.folder)
        return ordered.select(
            "namespace", "job_output", F.col("seq").cast("int").alias("seq"), F.lit(201).alias("status"),
            F.lit(True).alias("delivered"), F.lit(None).cast("string").alias("error"),
        )


def deliver_events(events: DataFrame, transport) -> DataFrame:
    """Send every event in ``seq`` order per namespace; returns one receipt per event."""
    ordered = (
        events.select("namespace", "job_output", "seq", "payload")
        .repartition("namespace")
        .sortWithinPartitions("namespace", "seq")
    )

    if isinstance(transport, OutboxTransport):
        return transport.deliver(ordered)

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport.open(uuid.uuid4().hex[:12])
        try:
            for pdf in batches:
                sent = [transport.send(payload) for payload in pdf["payload"]]
                yield pd.DataFrame(
                    {
                        "namespace": pdf["namespace"],
                        "job_output": pdf["job_output"],
                        "seq": pdf["seq"].astype("int32"),
                        "status": pd.Series([int(status) for status, _ in sent], dtype="int32"),
                        "delivered": pd.Series([status == 201 for status, _ in sent], dtype="bool"),
                        "error": pd.Series([error for _, error in sent], dtype="object"),
                    }
                )
        finally:
            transport.close()

    return ordered.mapInPandas(send_partition, RECEIPT_SCHEMA)
