"""Reference SQL (DuckDB dialect) for the JSON catalog jobs."""

DATASETS_CTE = """
docs AS (
  SELECT doc_id, namespace, version, body FROM json_catalogs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
raw AS (
  SELECT d.doc_id, d.namespace, d.version, e.key AS dataset, e.value AS v
  FROM docs d, json_each(d.body) e
),
datasets AS (
  SELECT doc_id, namespace, version, dataset,
         CASE WHEN json_type(v) = 'ARRAY' THEN json_transform(v, '[{"name":"VARCHAR","type":"VARCHAR"}]')
              WHEN json_type(v) = 'OBJECT' THEN json_transform(json_extract(v, '$.columns'), '[{"name":"VARCHAR","type":"VARCHAR"}]')
         END AS cols
  FROM raw
),
entries AS (
  SELECT doc_id, namespace, version, dataset, pos AS position, cols[pos].name AS column_name, cols[pos].type AS column_type
  FROM (SELECT *, generate_subscripts(cols, 1) AS pos FROM datasets WHERE len(cols) > 0) x
)"""

JSON_CATALOG_ENTRIES_SQL = f"""WITH {DATASETS_CTE}
SELECT doc_id, namespace, CAST(version AS INTEGER) AS version, dataset, CAST(position AS INTEGER) AS position,
       column_name, column_type FROM entries"""

MERGE_CATALOGS_SQL = f"""WITH {DATASETS_CTE},
winner AS (SELECT namespace, dataset, max(version) AS from_version FROM datasets GROUP BY namespace, dataset)
SELECT e.namespace, e.dataset, CAST(e.position AS INTEGER) AS position, e.column_name, e.column_type,
       CAST(w.from_version AS INTEGER) AS from_version
FROM entries e JOIN winner w ON w.namespace = e.namespace AND w.dataset = e.dataset AND w.from_version = e.version"""

CATALOG_VERSION_DIFF_SQL = f"""WITH {DATASETS_CTE},
pairs AS (
  SELECT namespace, dataset, lag(version) OVER (PARTITION BY namespace, dataset ORDER BY version) AS from_version,
         version AS to_version
  FROM (SELECT DISTINCT namespace, dataset, version FROM datasets) d
),
last AS (
  SELECT namespace, dataset, version, column_name, column_type FROM entries WHERE column_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY namespace, dataset, version, column_name ORDER BY position DESC) = 1
),
newer AS (
  SELECT p.namespace, p.dataset, p.from_version, p.to_version, l.column_name, l.column_type AS new_type
  FROM pairs p JOIN last l ON l.namespace = p.namespace AND l.dataset = p.dataset AND l.version = p.to_version
  WHERE p.from_version IS NOT NULL
),
older AS (
  SELECT p.namespace, p.dataset, p.from_version, p.to_version, l.column_name, l.column_type AS old_type
  FROM pairs p JOIN last l ON l.namespace = p.namespace AND l.dataset = p.dataset AND l.version = p.from_version
  WHERE p.from_version IS NOT NULL
)
SELECT coalesce(n.namespace, o.namespace) AS namespace, coalesce(n.dataset, o.dataset) AS dataset,
       CAST(coalesce(n.from_version, o.from_version) AS INTEGER) AS from_version,
       CAST(coalesce(n.to_version, o.to_version) AS INTEGER) AS to_version,
       coalesce(n.column_name, o.column_name) AS column_name,
       CASE WHEN o.column_name IS NULL THEN 'added' WHEN n.column_name IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       o.old_type, n.new_type
FROM newer n FULL OUTER JOIN older o
  ON n.namespace = o.namespace AND n.dataset = o.dataset AND n.to_version = o.to_version AND n.column_name = o.column_name
WHERE o.column_name IS NULL OR n.column_name IS NULL OR o.old_type IS DISTINCT FROM n.new_type"""

JSON_CATALOG_FLATTEN_JOB_SQL = f"""WITH {DATASETS_CTE}
SELECT doc_id, dataset AS dataset_name, CAST(position AS INTEGER) AS position, column_name, column_type FROM entries"""

ORACLE_SQL = {
}
