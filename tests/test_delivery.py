"""Event delivery through an injected transport: order per pipeline, receipts, failures recorded."""

import json
import os
import uuid

from tidemark.sinks.delivery import OutboxTransport, deliver_events


class RecordingTransport:
    """Writes what it is sent to a folder and refuses the events whose payload asks for it."""

    def __init__(self, folder):
        self.folder = folder
        self._fh = None

    def open(self, partition_key):
        os.makedirs(self.folder, exist_ok=True)
        self._fh = open(os.path.join(self.folder, f"{uuid.uuid4().hex}.jsonl"), "w", encoding="utf-8")

    def send(self, payload):
        self._fh.write(payload + "\n")
        return (500, "refused") if json.loads(payload).get("refuse") else (201, None)

    def close(self):
        self._fh.close()


def _events(spark):
    rows = [
        (ns, f"{ns}-job{seq}", seq, json.dumps({"ns": ns, "seq": seq, "refuse": ns == "a" and seq == 2}))
        for ns in ("a", "b", "c")
        for seq in (3, 1, 2)
    ]
    return spark.createDataFrame(rows, "namespace string, job_output string, seq int, payload string").repartition(3)


def test_events_go_out_in_order_and_failures_are_recorded(spark, tmp_path):
    folder = str(tmp_path / "sent")
    receipts = {(r.namespace, r.seq): r for r in deliver_events(_events(spark), RecordingTransport(folder)).collect()}
    assert len(receipts) == 9
    assert receipts[("a", 2)].status == 500 and not receipts[("a", 2)].delivered
    assert all(r.delivered for k, r in receipts.items() if k != ("a", 2))
    sent = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            for line in fh:
                event = json.loads(line)
                sent.setdefault(event["ns"], []).append(event["seq"])
    assert sent == {"a": [1, 2, 3], "b": [1, 2, 3], "c": [1, 2, 3]}


def test_outbox_keeps_every_payload(spark, tmp_path):
    folder = f"file:{tmp_path}/outbox"
    for _ in range(2):
        receipts = deliver_events(_events(spark), OutboxTransport(folder)).collect()
        assert len(receipts) == 9 and all(r.status == 201 for r in receipts)
    assert spark.read.text(folder).count() == 9


def test_http_transport_reports_an_unreachable_server():
    from tidemark.sinks.delivery import HttpTransport

    # Nothing listens on this local port, so the post fails without any server involved.
    transport = HttpTransport("http://127.0.0.1:9", timeout=2)
    assert transport.endpoint == "http://127.0.0.1:9/api/v1/lineage"
    status, error = transport.send('{"eventType": "COMPLETE"}')
    assert status == 0 and error
