"""Reference SQL (DuckDB dialect) for the landing pre-check jobs.

The check date defaults to the listing's own date (UTC date of the newest
object), as in the Spark jobs.
"""

AS_OF = "(SELECT strftime(timezone('UTC', max(last_modified)), '%Y%m%d') FROM landing_files)"

CHECKED_CTE = r"""
objects AS (
  SELECT DISTINCT ON (bucket, object_key) bucket, object_key, size_bytes, last_modified
  FROM landing_files WHERE NOT ends_with(object_key, '/')
),
listing AS (
  SELECT z.zone, o.object_key, substr(o.object_key, length(z.prefix) + 1) AS name, o.size_bytes, o.last_modified,
         z.rule_set, z.expected_count
  FROM objects o JOIN landing_zones z
    ON o.bucket = z.bucket AND length(z.prefix) > 0 AND starts_with(o.object_key, z.prefix)
),
matches AS (
  SELECT l.zone, l.object_key, r.priority, r.rule, r.pattern
  FROM listing l JOIN naming_rules r ON r.rule_set = l.rule_set
  WHERE regexp_full_match(l.name, '(?:' || r.pattern || ')')
),
decided AS (
  SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY zone, object_key ORDER BY priority) = 1
),
checked AS (
  SELECT l.zone, l.object_key, l.name, l.last_modified, l.expected_count, d.rule, d.priority,
         CASE WHEN d.rule IS NOT NULL THEN regexp_extract(l.name, '^(?:' || d.pattern || ')$', 2) END AS file_date
  FROM listing l LEFT JOIN decided d ON d.zone = l.zone AND d.object_key = l.object_key
)"""

BATCHES_CTE = (
    CHECKED_CTE
    + f""",
batches AS (
  SELECT zone, file_date, count(*) AS n_files, list_sort(list(name)) AS names, count(DISTINCT rule) AS n_rules,
         any_value(expected_count) AS expected_count, count(*) = any_value(expected_count) AS accepted
  FROM checked WHERE rule IS NOT NULL AND file_date <= {AS_OF}
  GROUP BY zone, file_date
)"""
)

LANDING_LISTING_SQL = f"WITH {CHECKED_CTE} SELECT zone, object_key, name, size_bytes, last_modified FROM listing"

FILE_RULE_MATCH_SQL = f"WITH {CHECKED_CTE} SELECT zone, name, rule, priority FROM checked WHERE rule IS NOT NULL"

UNMATCHED_FILES_SQL = f"""WITH {CHECKED_CTE}
SELECT zone, name, 'File ''' || name || ''' does not match any naming convention.' AS error
FROM checked WHERE rule IS NULL"""

FILE_BUSINESS_DATES_SQL = f"WITH {CHECKED_CTE} SELECT zone, name, rule, file_date FROM checked WHERE rule IS NOT NULL"

FUTURE_DATED_FILES_SQL = f"""WITH {CHECKED_CTE}
SELECT zone, name, file_date FROM checked WHERE rule IS NOT NULL AND file_date > {AS_OF}"""

FILES_BY_DATE_SQL = f"WITH {BATCHES_CTE} SELECT zone, file_date, n_files, names FROM batches"

COMPLETE_BATCHES_SQL = f"""WITH {BATCHES_CTE}
SELECT zone, file_date, n_files, expected_count, n_rules, accepted FROM batches"""

ACCEPTED_BATCHES_IN_ORDER_SQL = f"""WITH {BATCHES_CTE}
SELECT zone, file_date, CAST(row_number() OVER (PARTITION BY zone ORDER BY file_date) AS INTEGER) AS batch_no, names
FROM batches WHERE accepted"""

ZONE_FILE_COUNT_SQL = f"""WITH {CHECKED_CTE}
SELECT z.zone, count(l.object_key) AS n_files, z.expected_count, count(l.object_key) = z.expected_count AS equal
FROM landing_zones z LEFT JOIN listing l ON l.zone = z.zone
GROUP BY z.zone, z.expected_count"""

LANDING_STRICT_GATE_SQL = f"""WITH {CHECKED_CTE},
per_zone AS (
  SELECT z.zone, z.expected_count, count(c.object_key) AS n_files, min(c.name) FILTER (WHERE c.rule IS NULL AND c.object_key IS NOT NULL) AS bad
  FROM landing_zones z LEFT JOIN checked c ON c.zone = z.zone GROUP BY z.zone, z.expected_count
)
SELECT zone, n_files, expected_count, n_files = expected_count AND bad IS NULL AS passed,
       CASE WHEN n_files <> expected_count
            THEN 'File count mismatch: Expected ' || expected_count || ', Found ' || n_files
            WHEN bad IS NOT NULL THEN 'File ''' || bad || ''' does not match any naming convention.' END AS reason
FROM per_zone"""

LANDING_PRECHECK_RUN_SQL = f"""WITH {BATCHES_CTE},
per_file AS (
  SELECT zone, count(*) AS n_files, count(*) FILTER (WHERE rule IS NULL) AS n_unmatched,
         list_sort(list(name) FILTER (WHERE rule IS NULL)) AS bad,
         count(*) FILTER (WHERE rule IS NOT NULL AND file_date > {AS_OF}) AS n_future
  FROM checked GROUP BY zone
),
per_batch AS (
  SELECT zone, count(*) FILTER (WHERE accepted) AS n_accepted, count(*) FILTER (WHERE NOT accepted) AS n_skipped,
         min(file_date) FILTER (WHERE accepted) AS first_accepted
  FROM batches GROUP BY zone
)
SELECT z.zone, CASE WHEN coalesce(f.n_unmatched, 0) > 0 THEN 206 ELSE 200 END AS status,
       coalesce(f.n_files, 0) AS n_files, coalesce(f.n_unmatched, 0) AS n_unmatched,
       list_transform(coalesce(f.bad, []), lambda x: 'File ''' || x || ''' does not match any naming convention.') AS errors,
       coalesce(f.n_future, 0) AS n_future, coalesce(b.n_accepted, 0) AS n_accepted,
       coalesce(b.n_skipped, 0) AS n_skipped, b.first_accepted
FROM landing_zones z LEFT JOIN per_file f ON f.zone = z.zone LEFT JOIN per_batch b ON b.zone = z.zone"""

PRECHECK_BACKFILL_SQL = f"""WITH {CHECKED_CTE},
all_batches AS (
  SELECT zone, file_date, count(*) AS n_files, count(*) = any_value(expected_count) AS accepted
  FROM checked WHERE rule IS NOT NULL GROUP BY zone, file_date
),
days AS (
  SELECT strftime(d, '%Y%m%d') AS as_of FROM range(
    (SELECT CAST(timezone('UTC', min(last_modified)) AS DATE) FROM landing_files),
    CAST(strptime({AS_OF}, '%Y%m%d') AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
zone_status AS (
  SELECT z.zone, count(c.object_key) FILTER (WHERE c.rule IS NULL) AS n_bad
  FROM landing_zones z LEFT JOIN checked c ON c.zone = z.zone GROUP BY z.zone
)
SELECT d.as_of, s.zone, CASE WHEN s.n_bad > 0 THEN 206 ELSE 200 END AS status,
  (SELECT count(*) FROM checked c WHERE c.zone = s.zone AND c.rule IS NOT NULL AND c.file_date > d.as_of) AS n_future,
  (SELECT count(*) FROM all_batches b WHERE b.zone = s.zone AND b.file_date <= d.as_of AND b.accepted) AS n_accepted,
  (SELECT count(*) FROM all_batches b WHERE b.zone = s.zone AND b.file_date <= d.as_of AND NOT b.accepted) AS n_skipped
FROM days d, zone_status s"""

ZONE_ARRIVAL_LAG_SQL = f"""WITH {CHECKED_CTE}
SELECT zone, file_date, count(*) AS n_files, min(last_modified) AS first_arrival, max(last_modified) AS last_arrival,
       (epoch_us(max(last_modified)) - epoch_us(CAST(try_strptime(file_date, '%Y%m%d') AS TIMESTAMP) AT TIME ZONE 'UTC')) / 3600000000.0 AS lag_hours
FROM checked WHERE rule IS NOT NULL AND file_date <= {AS_OF}
GROUP BY zone, file_date"""

LATE_DELIVERY_ALERTS_SQL = f"""WITH {CHECKED_CTE},
deliveries AS (
  SELECT zone, rule, file_date, min(last_modified) AS arrived_at,
         (epoch_us(min(last_modified)) - epoch_us(try_strptime(file_date, '%Y%m%d'))) / 3600000000.0 AS lag_hours
  FROM checked WHERE rule IS NOT NULL AND regexp_full_match(file_date, '[0-9]{{8}}') AND try_strptime(file_date, '%Y%m%d') IS NOT NULL
  GROUP BY zone, rule, file_date
),
judged AS (
  SELECT a.zone, a.rule, a.file_date, a.arrived_at, a.lag_hours, median(b.lag_hours) AS usual_hours
  FROM deliveries a JOIN deliveries b ON b.zone = a.zone AND b.rule = a.rule AND b.arrived_at < a.arrived_at
  GROUP BY ALL
)
SELECT * FROM judged WHERE lag_hours > usual_hours + 24"""

BROKER_STATE_AT_ARRIVAL_SQL = f"""WITH {CHECKED_CTE},
points AS (
  SELECT metric, coalesce(job, '?') || chr(1) || coalesce(cluster, '?') || chr(1) || coalesce(instance, '?') || chr(1) || coalesce(topic, '?') AS series,
         ts, max(value) AS value
  FROM metric_samples WHERE value IS NOT NULL AND (metric = 'up' OR (metric = 'kafka_server_ReplicaManager_Value' AND name = 'OfflineReplicaCount'))
  GROUP BY ALL
),
asked AS (SELECT t.last_modified, s.metric, s.series FROM (SELECT DISTINCT last_modified FROM listing) t, (SELECT DISTINCT metric, series FROM points) s),
state AS (
  SELECT a.last_modified, a.metric, p.value FROM asked a ASOF JOIN points p ON p.metric = a.metric AND p.series = a.series AND a.last_modified >= p.ts
  WHERE p.ts > a.last_modified - INTERVAL 1 DAY
)
SELECT l.zone, l.object_key, l.last_modified, count(*) FILTER (WHERE s.metric = 'up' AND s.value = 1) AS n_up,
       count(*) FILTER (WHERE s.metric = 'up' AND s.value = 0) AS n_down,
       count(*) FILTER (WHERE s.metric <> 'up' AND s.value > 0 AND NOT isnan(s.value)) AS n_offline
FROM listing l LEFT JOIN state s ON s.last_modified = l.last_modified GROUP BY l.zone, l.object_key, l.last_modified"""

ORACLE_SQL = {
    "late_delivery_alerts": LATE_DELIVERY_ALERTS_SQL,
    "broker_state_at_arrival": BROKER_STATE_AT_ARRIVAL_SQL,
    "zone_arrival_lag": ZONE_ARRIVAL_LAG_SQL,
    "landing_listing": LANDING_LISTING_SQL,
    "file_rule_match": FILE_RULE_MATCH_SQL,
    "unmatched_files": UNMATCHED_FILES_SQL,
    "file_business_dates": FILE_BUSINESS_DATES_SQL,
    "future_dated_files": FUTURE_DATED_FILES_SQL,
    "files_by_date": FILES_BY_DATE_SQL,
    "complete_batches": COMPLETE_BATCHES_SQL,
    "accepted_batches_in_order": ACCEPTED_BATCHES_IN_ORDER_SQL,
    "zone_file_count": ZONE_FILE_COUNT_SQL,
    "landing_strict_gate": LANDING_STRICT_GATE_SQL,
    "landing_precheck_run": LANDING_PRECHECK_RUN_SQL,
    "precheck_backfill": PRECHECK_BACKFILL_SQL,
}
