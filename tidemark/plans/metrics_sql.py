"""Reference SQL (DuckDB dialect) for the broker dashboard jobs, evaluated at the newest sample time."""

AT = "(SELECT max(ts) FROM metric_samples)"
LABELS = "metric, job, cluster, instance, topic, name"

LATEST_CTE = f"""
latest AS (
  SELECT {LABELS}, max(ts) AS ts, arg_max(value, ts) AS value
  FROM metric_samples
  WHERE value IS NOT NULL AND ts > {AT} - INTERVAL 5 MINUTE AND ts <= {AT}
  GROUP BY ALL
),
bt AS (SELECT * FROM latest WHERE metric = 'kafka_server_BrokerTopicMetrics_Count'),
offline AS (SELECT * FROM latest WHERE metric = 'kafka_server_ReplicaManager_Value' AND name = 'OfflineReplicaCount')"""


def by_topic(name: str) -> str:
    return f"""WITH {LATEST_CTE}
SELECT topic, sum(value) AS total FROM bt
WHERE name = '{name}' AND topic IS NOT NULL AND topic <> '' GROUP BY topic"""


LATEST_SAMPLES_SQL = f"WITH {LATEST_CTE} SELECT {LABELS}, ts, value FROM latest"

SERIES_SELECTION_SQL = """SELECT DISTINCT * FROM metric_samples
WHERE regexp_full_match(metric, 'kafka_server_BrokerTopicMetrics_.*')"""

ACTIVE_CLUSTERS_SQL = f"""WITH {LATEST_CTE}
SELECT count(DISTINCT coalesce(cluster, '')) AS n_clusters FROM bt HAVING count(*) > 0"""

TOPIC_COUNT_SQL = f"""WITH {LATEST_CTE}
SELECT count(DISTINCT coalesce(topic, '')) - 1 AS n_topics FROM latest
WHERE metric = 'kafka_server_brokertopicmetrics_messagesin_total' HAVING count(*) > 0"""

SERIES_PER_TOPIC_SQL = f"WITH {LATEST_CTE} SELECT topic, count(*) AS n_series FROM bt GROUP BY topic"

TOPIC_MESSAGE_TOTAL_SQL = f"""WITH {LATEST_CTE}
SELECT sum(value) AS total FROM bt WHERE name = 'MessagesInPerSec' AND topic = 'ledger.postings' HAVING count(*) > 0"""

BROKERS_ONLINE_SQL = f"""WITH {LATEST_CTE}
SELECT count(*) AS n_up FROM latest WHERE metric = 'up' AND job = 'broker-jmx' AND value = 1 HAVING count(*) > 0"""

BROKERS_WITHOUT_OFFLINE_SQL = f"""WITH {LATEST_CTE}
SELECT count(DISTINCT instance) AS n_instances FROM offline WHERE value = 0 HAVING count(*) > 0"""

OFFLINE_REPLICAS_SQL = f"WITH {LATEST_CTE} SELECT sum(value) AS total FROM offline HAVING count(*) > 0"

MESSAGES_IN_BY_TOPIC_SQL = by_topic("MessagesInPerSec")
BYTES_OUT_BY_TOPIC_SQL = by_topic("BytesOutPerSec")
BYTES_IN_BY_TOPIC_SQL = by_topic("BytesInPerSec")

PRODUCE_REQUESTS_BY_BROKER_SQL = f"""WITH {LATEST_CTE}
SELECT instance, sum(value) AS total FROM bt WHERE name = 'TotalProduceRequestsPerSec' GROUP BY instance"""

TOPICS_BY_MESSAGES_SQL = f"""WITH {LATEST_CTE},
totals AS (SELECT topic, sum(value) AS total FROM bt WHERE name = 'MessagesInPerSec' GROUP BY topic)
SELECT topic, total, CAST(row_number() OVER (ORDER BY total ASC, topic ASC NULLS FIRST) AS INTEGER) AS rank FROM totals"""


def _panel(panel: str, sql: str, label: str, value: str) -> str:
    return f"SELECT '{panel}' AS panel, {label} AS label, CAST({value} AS DOUBLE) AS value FROM ({sql})"


BROKER_DASHBOARD_SQL = "\nUNION ALL\n".join(
    [
        _panel("active_clusters", ACTIVE_CLUSTERS_SQL, "CAST(NULL AS VARCHAR)", "n_clusters"),
        _panel("topic_count", TOPIC_COUNT_SQL, "CAST(NULL AS VARCHAR)", "n_topics"),
        _panel("series_per_topic", SERIES_PER_TOPIC_SQL, "topic", "n_series"),
        _panel("topic_message_total", TOPIC_MESSAGE_TOTAL_SQL, "CAST(NULL AS VARCHAR)", "total"),
        _panel("brokers_online", BROKERS_ONLINE_SQL, "CAST(NULL AS VARCHAR)", "n_up"),
        _panel("brokers_without_offline", BROKERS_WITHOUT_OFFLINE_SQL, "CAST(NULL AS VARCHAR)", "n_instances"),
        _panel("offline_replicas", OFFLINE_REPLICAS_SQL, "CAST(NULL AS VARCHAR)", "total"),
        _panel("messages_in_by_topic", MESSAGES_IN_BY_TOPIC_SQL, "topic", "total"),
        _panel("bytes_out_by_topic", BYTES_OUT_BY_TOPIC_SQL, "topic", "total"),
        _panel("bytes_in_by_topic", BYTES_IN_BY_TOPIC_SQL, "topic", "total"),
        _panel("produce_requests_by_broker", PRODUCE_REQUESTS_BY_BROKER_SQL, "instance", "total"),
        _panel("topics_by_messages", TOPICS_BY_MESSAGES_SQL, "topic", "total"),
    ]
)

DASHBOARD_RANGE_SQL = f"""WITH steps AS (
  SELECT t FROM range({AT} - INTERVAL 1 HOUR, {AT} + INTERVAL 1 MICROSECOND, INTERVAL 60 SECOND) r(t)
),
rows AS (
  SELECT * FROM metric_samples
  WHERE metric = 'kafka_server_BrokerTopicMetrics_Count' AND name = 'MessagesInPerSec'
    AND topic IS NOT NULL AND topic <> '' AND value IS NOT NULL
),
latest AS (
  SELECT s.t, r.{LABELS.replace(', ', ', r.')}, arg_max(r.value, r.ts) AS value
  FROM steps s JOIN rows r ON r.ts > s.t - INTERVAL 5 MINUTE AND r.ts <= s.t
  GROUP BY ALL
)
SELECT t, topic, sum(value) AS total FROM latest GROUP BY t, topic"""

SERIES_CARDINALITY_ESTIMATE_SQL = f"""SELECT metric, cluster, count(*) AS n_series
FROM (SELECT DISTINCT {LABELS} FROM metric_samples) s GROUP BY metric, cluster"""

STALE_SERIES_SQL = f"""SELECT {LABELS}, max(ts) AS last_ts,
       (epoch_us({AT}) - epoch_us(max(ts))) / 1000000.0 AS age_seconds
FROM metric_samples WHERE value IS NOT NULL AND ts <= {AT}
GROUP BY ALL HAVING (epoch_us({AT}) - epoch_us(max(ts))) / 1000000.0 > 3600"""

ORACLE_SQL = {
    "stale_series": STALE_SERIES_SQL,
    "latest_samples": LATEST_SAMPLES_SQL,
    "series_selection": SERIES_SELECTION_SQL,
    "active_clusters": ACTIVE_CLUSTERS_SQL,
    "topic_count": TOPIC_COUNT_SQL,
    "series_per_topic": SERIES_PER_TOPIC_SQL,
    "topic_message_total": TOPIC_MESSAGE_TOTAL_SQL,
    "brokers_online": BROKERS_ONLINE_SQL,
    "brokers_without_offline": BROKERS_WITHOUT_OFFLINE_SQL,
    "offline_replicas": OFFLINE_REPLICAS_SQL,
    "messages_in_by_topic": MESSAGES_IN_BY_TOPIC_SQL,
    "bytes_out_by_topic": BYTES_OUT_BY_TOPIC_SQL,
    "bytes_in_by_topic": BYTES_IN_BY_TOPIC_SQL,
    "produce_requests_by_broker": PRODUCE_REQUESTS_BY_BROKER_SQL,
    "topics_by_messages": TOPICS_BY_MESSAGES_SQL,
    "broker_dashboard": BROKER_DASHBOARD_SQL,
    "dashboard_range": DASHBOARD_RANGE_SQL,
    "series_cardinality_estimate": SERIES_CARDINALITY_ESTIMATE_SQL,
}
