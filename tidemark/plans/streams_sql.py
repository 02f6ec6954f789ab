"""Reference SQL (DuckDB dialect) for the streaming jobs' final tables, over the whole input."""

from tidemark.plans.landing_sql import COMPLETE_BATCHES_SQL

METRIC_SNAPSHOTS_SQL = """SELECT to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start,
       to_timestamp(floor(epoch(ts) / 60) * 60 + 60) AS window_end,
       metric, job, cluster, instance, topic, name, arg_max(value, ts) AS value, count(DISTINCT ts) AS n_samples
FROM metric_samples WHERE value IS NOT NULL
GROUP BY ALL"""

TOPIC_REPLAY_SQL = "SELECT topic, partition, \"offset\", msg_key, payload, produced_at FROM topic_messages WHERE topic = 'ledger.postings'"

LANDING_ARRIVAL_STREAM_SQL = COMPLETE_BATCHES_SQL

CLEAN_CTE = """ordered AS (
  SELECT *, lag("offset") OVER w AS before, lag(msg_key) OVER w AS key_before, lag(payload) OVER w AS payload_before
  FROM topic_messages WHERE topic = 'ledger.postings' WINDOW w AS (PARTITION BY partition ORDER BY "offset")
),
clean AS (
  SELECT topic, partition, "offset", msg_key, payload, produced_at FROM ordered
  WHERE before IS NULL OR key_before IS DISTINCT FROM msg_key OR payload_before IS DISTINCT FROM payload
)"""

REPLAY_WITHOUT_RETRIES_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

POSTING_TOTALS_SQL = f"""WITH {CLEAN_CTE},
read AS (SELECT produced_at, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS body FROM clean)
SELECT CAST(timezone('UTC', produced_at) AS DATE) AS day, body->>'$.acct' AS acct, body->>'$.ccy' AS ccy,
       count(*) AS n_postings, sum(CAST(body->>'$.amount' AS DOUBLE)) AS amount
FROM read
WHERE json_type(body, '$.acct') = 'VARCHAR' AND json_type(body, '$.ccy') = 'VARCHAR'
  AND json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
GROUP BY ALL"""

BUSIEST_MESSAGE_KEYS_SQL = """WITH counts AS (SELECT topic, msg_key, count(*) AS n_messages FROM topic_messages GROUP BY ALL),
shares AS (SELECT *, n_messages / sum(n_messages) OVER (PARTITION BY topic) AS share FROM counts)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY n_messages DESC, msg_key) AS INTEGER) AS position, msg_key, n_messages, share
FROM shares WHERE msg_key IS NOT NULL QUALIFY position <= 10"""

ORACLE_SQL = {
    "replay_without_retries": REPLAY_WITHOUT_RETRIES_SQL,
    "posting_totals": POSTING_TOTALS_SQL,
    "busiest_message_keys": BUSIEST_MESSAGE_KEYS_SQL,
    "metric_snapshots": METRIC_SNAPSHOTS_SQL,
    "topic_replay": TOPIC_REPLAY_SQL,
    "landing_arrival_stream": LANDING_ARRIVAL_STREAM_SQL,
}
