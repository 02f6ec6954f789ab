"""Reference SQL (DuckDB dialect) for the sheet lineage jobs, over tables registered as views.

Each constant states what one job returns, written independently of the
Spark plan, so tests can compare the two on the same tables.
"""

# White space stripped from sheet cells, as an RE2 character class.
WS = r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def type_label_sql(expr: str) -> str:
    return f"coalesce(nullif(upper({strip_sql(expr)}), ''), 'UNKNOWN (empty field)')"


CATALOG_CTE = """
catalog AS (
  SELECT namespace, dataset, tier, CAST(line_no AS INTEGER) AS ordinal, column_name, data_type,
         CAST(CASE WHEN tier = 'output' THEN rec_type ELSE sheet_rec_type END AS INTEGER) AS rec_type,
         mapping, join_condition, details AS description
  FROM (SELECT DISTINCT * FROM sheet_rows) s
  WHERE column_name IS NOT NULL AND column_name <> ''
),
lines AS (
  SELECT * FROM catalog
  QUALIFY row_number() OVER (PARTITION BY namespace, dataset, column_name ORDER BY ordinal DESC) = 1
)"""

LINEAGE_CTE = (
    CATALOG_CTE
    + f""",
routing AS (
  SELECT namespace, 'intermediate-' || CAST(rec_type AS VARCHAR) || '-extract' AS dataset,
         CAST(row_number() OVER (PARTITION BY namespace, rec_type ORDER BY ordinal, column_name) AS INTEGER) AS position,
         column_name, {type_label_sql('data_type')} AS type_label, rec_type, ordinal, dataset AS output_dataset
  FROM lines WHERE tier = 'output' AND rec_type IS NOT NULL
),
stg AS (SELECT namespace, rec_type, column_name, dataset AS s_dataset FROM lines WHERE tier = 'staging'),
tsp AS (SELECT namespace, rec_type, column_name, dataset AS t_dataset FROM lines WHERE tier = 'transposed'),
st_edges AS (
  SELECT t.namespace, t.t_dataset AS out_dataset, t.column_name AS out_column, s.s_dataset AS in_dataset,
         s.column_name AS in_column, 'IDENTITY' AS kind, CAST(NULL AS INTEGER) AS position,
         'Transferred without modification' AS description
  FROM tsp t JOIN stg s ON t.namespace = s.namespace AND t.rec_type = s.rec_type AND t.column_name = s.column_name
),
isrc_edges AS (
  SELECT r.namespace, r.dataset AS out_dataset, r.column_name AS out_column,
         coalesce(t.t_dataset, s.s_dataset) AS in_dataset, r.column_name AS in_column, 'IDENTITY' AS kind,
         CAST(NULL AS INTEGER) AS position, 'Transferred without modification' AS description
  FROM routing r
  LEFT JOIN tsp t ON t.namespace = r.namespace AND t.rec_type = r.rec_type AND t.column_name = r.column_name
  LEFT JOIN stg s ON s.namespace = r.namespace AND s.rec_type = r.rec_type AND s.column_name = r.column_name
  WHERE coalesce(t.t_dataset, s.s_dataset) IS NOT NULL
),
fanin_edges AS (
  SELECT namespace, output_dataset AS out_dataset, column_name AS out_column, dataset AS in_dataset,
         column_name AS in_column, 'IDENTITY' AS kind, CAST(NULL AS INTEGER) AS position,
         'Transferred without modification' AS description
  FROM routing
),
split_parts AS (
  SELECT namespace, dataset, tier, rec_type, column_name, join_condition,
         unnest(string_split(join_condition, ',')) AS part, generate_subscripts(string_split(join_condition, ','), 1) AS idx
  FROM lines
  WHERE tier IN ('output', 'transposed') AND mapping IS DISTINCT FROM 'Direct Mapping'
    AND join_condition IS NOT NULL AND join_condition <> ''
),
jcf AS (
  SELECT namespace, dataset, tier, rec_type, column_name,
         CAST(row_number() OVER (PARTITION BY namespace, dataset, column_name ORDER BY idx) AS INTEGER) AS position,
         field, 'Composite key derived from ' || replace(join_condition, ',', ', ') AS description
  FROM (SELECT *, {strip_sql('part')} AS field FROM split_parts) x
  WHERE field <> ''
),
stg_datasets AS (SELECT DISTINCT namespace, rec_type, dataset AS s_dataset FROM catalog WHERE tier = 'staging'),
tcomp_edges AS (
  SELECT j.namespace, j.dataset AS out_dataset, j.column_name AS out_column, d.s_dataset AS in_dataset,
         j.field AS in_column, 'COMPOSITE_KEY' AS kind, j.position, j.description
  FROM jcf j LEFT JOIN stg_datasets d ON d.namespace = j.namespace AND d.rec_type = j.rec_type
  WHERE j.tier = 'transposed'
),
ocomp_edges AS (
  SELECT j.namespace, j.dataset AS out_dataset, j.column_name AS out_column, r.dataset AS in_dataset,
         j.field AS in_column, 'COMPOSITE_KEY' AS kind, j.position, j.description
  FROM jcf j LEFT JOIN routing r ON r.namespace = j.namespace AND r.column_name = j.field
  WHERE j.tier = 'output'
),
comp_edges AS (SELECT * FROM tcomp_edges UNION ALL SELECT * FROM ocomp_edges),
ident_edges AS (SELECT * FROM st_edges UNION ALL SELECT * FROM isrc_edges UNION ALL SELECT * FROM fanin_edges),
edges AS (
  SELECT i.* FROM ident_edges i
  WHERE NOT EXISTS (SELECT 1 FROM comp_edges c WHERE c.namespace = i.namespace AND c.out_dataset = i.out_dataset
                    AND c.out_column = i.out_column)
  UNION ALL SELECT * FROM comp_edges
),
datasets AS (
  SELECT DISTINCT namespace, dataset, tier FROM catalog
  UNION SELECT DISTINCT namespace, dataset, 'intermediate' FROM routing
)"""
)

TRACE_CTE = (
    LINEAGE_CTE
    + """,
arcs AS (
  SELECT DISTINCT namespace, out_dataset AS dataset, out_column AS column_name, in_dataset AS src_dataset,
         in_column AS src_column
  FROM edges WHERE in_dataset IS NOT NULL
),
reach(namespace, dataset, column_name, src_dataset, src_column, depth) AS (
  SELECT namespace, dataset, column_name, src_dataset, src_column, 1 FROM arcs
  UNION ALL
  SELECT r.namespace, r.dataset, r.column_name, a.src_dataset, a.src_column, r.depth + 1
  FROM reach r JOIN arcs a ON a.namespace = r.namespace AND a.dataset = r.src_dataset AND a.column_name = r.src_column
  WHERE r.depth < 64
),
upstream AS (
  SELECT namespace, dataset, column_name, src_dataset, src_column, CAST(min(depth) AS INTEGER) AS depth
  FROM reach GROUP BY ALL
)"""
)

IDENT_COLS = "namespace, out_dataset, out_column, in_dataset, in_column, kind, description"

LONG_SHEET_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

TYPE_LABELS_SQL = f"""WITH {CATALOG_CTE}
SELECT namespace, dataset, ordinal, column_name, {type_label_sql('data_type')} AS type_label FROM catalog"""

COLUMN_DESCRIPTIONS_SQL = f"""WITH {CATALOG_CTE}
SELECT namespace, dataset, column_name, coalesce(nullif(description, ''), 'No description available') AS description
FROM lines"""

MAPPING_KINDS_SQL = f"""WITH {CATALOG_CTE}
SELECT namespace, dataset, ordinal, column_name,
       CASE WHEN mapping IS NOT DISTINCT FROM 'Direct Mapping' THEN 'direct' ELSE 'composite' END AS kind,
       coalesce(regexp_matches(join_condition, '[^,{WS[1:-1]}]'), false) AS has_condition
FROM catalog WHERE tier IN ('output', 'transposed')"""

JOIN_CONDITION_FIELDS_SQL = f"""WITH {LINEAGE_CTE}
SELECT namespace, dataset, column_name, position, field, description FROM jcf"""

INTERMEDIATE_ROUTING_SQL = f"""WITH {LINEAGE_CTE}
SELECT namespace, dataset, position, column_name, type_label FROM routing"""

STAGING_TRANSPOSED_EDGES_SQL = f"WITH {LINEAGE_CTE} SELECT {IDENT_COLS} FROM st_edges"

INTERMEDIATE_SOURCE_EDGES_SQL = f"WITH {LINEAGE_CTE} SELECT {IDENT_COLS} FROM isrc_edges"

OUTPUT_FAN_IN_EDGES_SQL = f"WITH {LINEAGE_CTE} SELECT {IDENT_COLS} FROM fanin_edges"

OUTPUT_FAN_OUT_EDGES_SQL = f"""WITH {LINEAGE_CTE}
SELECT o.namespace, o.dataset AS out_dataset, o.column_name AS out_column, i.dataset AS in_dataset,
       o.column_name AS in_column, 'IDENTITY' AS kind, 'Transferred without modification' AS description
FROM lines o JOIN (SELECT DISTINCT namespace, dataset FROM routing) i ON i.namespace = o.namespace
WHERE o.tier = 'output'"""

COMPOSITE_KEY_EDGES_SQL = f"""WITH {LINEAGE_CTE}
SELECT namespace, out_dataset, out_column, in_dataset, in_column, position, kind, description FROM tcomp_edges"""

COMPOSITE_KEY_EDGES_MULTI_SQL = f"""WITH {LINEAGE_CTE}
SELECT namespace, out_dataset, out_column, position, in_dataset, in_column, kind, description FROM ocomp_edges"""

SHEET_COLUMN_LINEAGE_SQL = f"WITH {LINEAGE_CTE} SELECT * FROM edges"

UNBACKED_COLUMNS_SQL = f"""WITH {LINEAGE_CTE}
SELECT r.namespace, r.dataset, r.column_name,
       EXISTS (SELECT 1 FROM isrc_edges e WHERE e.namespace = r.namespace AND e.out_dataset = r.dataset
               AND e.out_column = r.column_name) AS has_source
FROM routing r"""

DERIVED_OUTPUT_COLUMNS_SQL = f"""WITH {CATALOG_CTE}
SELECT namespace, dataset, column_name, rec_type, ordinal FROM lines
WHERE tier = 'output' AND (rec_type IS NULL OR rec_type NOT IN (9000, 9004, 9005, 9019))"""

COLUMN_DIFF_SQL = f"""WITH {LINEAGE_CTE},
s AS (SELECT DISTINCT namespace, rec_type, column_name FROM catalog WHERE tier = 'staging'),
i AS (SELECT DISTINCT namespace, rec_type, column_name FROM routing)
SELECT coalesce(s.namespace, i.namespace) AS namespace, CAST(coalesce(s.rec_type, i.rec_type) AS INTEGER) AS rec_type,
       coalesce(s.column_name, i.column_name) AS column_name,
       CASE WHEN s.column_name IS NOT NULL AND i.column_name IS NOT NULL THEN 'common'
            WHEN s.column_name IS NOT NULL THEN 'input_only' ELSE 'output_only' END AS side
FROM s FULL OUTER JOIN i ON s.namespace = i.namespace AND s.rec_type IS NOT DISTINCT FROM i.rec_type
                         AND s.column_name = i.column_name"""

UPSTREAM_TRACE_SQL = f"WITH RECURSIVE {TRACE_CTE} SELECT * FROM upstream"

DOWNSTREAM_IMPACT_SQL = f"""WITH RECURSIVE {TRACE_CTE}
SELECT namespace, src_dataset AS dataset, src_column AS column_name, dataset AS dep_dataset,
       column_name AS dep_column, depth
FROM upstream"""

MAPPED_OUTPUT_COLUMNS_SQL = f"""WITH RECURSIVE {TRACE_CTE}
SELECT DISTINCT u.namespace, u.column_name FROM upstream u
JOIN datasets o ON o.namespace = u.namespace AND o.dataset = u.dataset AND o.tier = 'output'
JOIN datasets s ON s.namespace = u.namespace AND s.dataset = u.src_dataset AND s.tier IN ('staging', 'transposed')"""

ORPHAN_STAGING_COLUMNS_SQL = f"""WITH RECURSIVE {TRACE_CTE}
SELECT DISTINCT c.namespace, c.dataset, c.column_name FROM catalog c
WHERE c.tier = 'staging' AND NOT EXISTS (
  SELECT 1 FROM upstream u JOIN datasets o ON o.namespace = u.namespace AND o.dataset = u.dataset AND o.tier = 'output'
  WHERE u.namespace = c.namespace AND u.src_dataset = c.dataset AND u.src_column = c.column_name)"""

SHEET_SANITY_WARNINGS_SQL = f"""WITH {LINEAGE_CTE},
ns AS (
  SELECT namespace, count(*) FILTER (WHERE tier = 'transposed') AS n_t,
         count(*) FILTER (WHERE regexp_matches(join_condition, '[^,{WS[1:-1]}]')) AS n_jc
  FROM catalog GROUP BY namespace
),
ni AS (SELECT namespace, count(*) AS n_i FROM routing GROUP BY namespace)
SELECT namespace, 'no_transposed' AS warning FROM ns WHERE n_t = 0
UNION ALL SELECT ns.namespace, 'no_intermediate' FROM ns LEFT JOIN ni USING (namespace) WHERE coalesce(n_i, 0) = 0
UNION ALL SELECT namespace, 'no_join_condition' FROM ns WHERE n_jc = 0"""

LINEAGE_COVERAGE_SQL = f"""WITH {LINEAGE_CTE},
outs AS (SELECT * FROM lines WHERE tier = 'output'),
unb AS (
  SELECT r.namespace, count(*) AS n FROM routing r
  WHERE NOT EXISTS (SELECT 1 FROM isrc_edges e WHERE e.namespace = r.namespace AND e.out_dataset = r.dataset
                    AND e.out_column = r.column_name)
  GROUP BY r.namespace
)
SELECT n.namespace,
  (SELECT count(*) FROM outs o WHERE o.namespace = n.namespace) AS n_output,
  (SELECT count(*) FROM outs o WHERE o.namespace = n.namespace AND o.rec_type IS NOT NULL) AS n_routed,
  (SELECT count(DISTINCT (e.out_dataset, e.out_column)) FROM edges e
     WHERE e.namespace = n.namespace AND e.kind = 'COMPOSITE_KEY'
       AND e.out_dataset IN (SELECT dataset FROM outs o WHERE o.namespace = n.namespace)) AS n_composite,
  (SELECT count(*) FROM outs o WHERE o.namespace = n.namespace AND o.rec_type IS NULL) AS n_unrouted,
  coalesce((SELECT n FROM unb WHERE unb.namespace = n.namespace), 0) AS n_unbacked,
  (SELECT count(*) FROM edges e WHERE e.namespace = n.namespace) AS n_edges,
  (SELECT count(*) FROM edges e WHERE e.namespace = n.namespace AND e.in_dataset IS NULL) AS n_unresolved
FROM (SELECT DISTINCT namespace FROM catalog) n"""

TYPE_DRIFT_SQL = f"""WITH {LINEAGE_CTE},
types AS (
  SELECT namespace, dataset, column_name, {type_label_sql('data_type')} AS type_label FROM lines
  UNION ALL SELECT namespace, dataset, column_name, type_label FROM routing
)
SELECT e.namespace, e.in_dataset, e.in_column, e.out_dataset, e.out_column, s.type_label AS in_type, d.type_label AS out_type
FROM edges e
JOIN types s ON s.namespace = e.namespace AND s.dataset = e.in_dataset AND s.column_name = e.in_column
JOIN types d ON d.namespace = e.namespace AND d.dataset = e.out_dataset AND d.column_name = e.out_column
WHERE e.kind = 'IDENTITY' AND s.type_label <> d.type_label"""

JOB_PREFIX_SQL = """CASE tier WHEN 'staging' THEN 'load-' WHEN 'transposed' THEN 'transpose-'
  WHEN 'intermediate' THEN 'extract-' ELSE 'publish-' END"""

DATASET_JOB_GRAPH_SQL = f"""WITH {LINEAGE_CTE},
jobs AS (
  SELECT DISTINCT namespace, dataset AS job_output, tier, CASE WHEN tier <> 'output' THEN rec_type END AS rec_type FROM catalog
  UNION SELECT DISTINCT namespace, dataset, 'intermediate', rec_type FROM routing
),
from_edges AS (
  SELECT DISTINCT namespace, out_dataset AS job_output, in_dataset AS dataset FROM edges WHERE in_dataset IS NOT NULL
),
fallback AS (
  SELECT j.namespace, j.job_output, s.job_output AS dataset FROM jobs j
  JOIN jobs s ON s.namespace = j.namespace AND s.rec_type = j.rec_type AND s.tier = 'staging'
  WHERE j.tier = 'transposed'
  UNION ALL
  SELECT j.namespace, j.job_output, u.job_output FROM jobs j
  JOIN jobs u ON u.namespace = j.namespace AND u.rec_type = j.rec_type
   AND u.tier = CASE WHEN EXISTS (SELECT 1 FROM jobs t WHERE t.namespace = j.namespace AND t.rec_type = j.rec_type
                                  AND t.tier = 'transposed') THEN 'transposed' ELSE 'staging' END
  WHERE j.tier = 'intermediate'
  UNION ALL
  SELECT j.namespace, j.job_output, i.job_output FROM jobs j
  JOIN jobs i ON i.namespace = j.namespace AND i.tier = 'intermediate'
  WHERE j.tier = 'output'
),
inputs AS (
  SELECT * FROM from_edges
  UNION ALL
  SELECT * FROM fallback f
  WHERE NOT EXISTS (SELECT 1 FROM from_edges e WHERE e.namespace = f.namespace AND e.job_output = f.job_output)
)
SELECT j.namespace, {JOB_PREFIX_SQL} || j.job_output AS job, j.job_output, 'input' AS direction, i.dataset
FROM jobs j JOIN inputs i ON i.namespace = j.namespace AND i.job_output = j.job_output
WHERE j.tier <> 'staging'
UNION ALL
SELECT namespace, {JOB_PREFIX_SQL} || job_output, job_output, 'output', job_output FROM jobs"""

SCHEMA_FACETS_SQL = f"""WITH {LINEAGE_CTE},
descr AS (
  SELECT namespace, dataset, column_name, coalesce(nullif(description, ''), 'No description available') AS description
  FROM lines
),
fields AS (
  SELECT c.namespace, c.dataset, c.ordinal AS ord,
         {{'name': c.column_name, 'type': {type_label_sql('c.data_type')}, 'description': d.description}} AS field
  FROM catalog c JOIN descr d ON d.namespace = c.namespace AND d.dataset = c.dataset AND d.column_name = c.column_name
  UNION ALL
  SELECT namespace, dataset, position, {{'name': column_name, 'type': type_label, 'description': CAST(NULL AS VARCHAR)}}
  FROM routing
)
SELECT namespace, dataset, 'urn:tidemark:sheet-lineage' AS producer, 'http://example.com/schema_' || dataset AS schema_url,
       list(field ORDER BY ord) AS fields
FROM fields GROUP BY namespace, dataset"""

COLUMN_LINEAGE_FACETS_SQL = f"""WITH {LINEAGE_CTE}
SELECT namespace, out_dataset AS dataset, out_column AS column_name,
       list({{'namespace': namespace, 'name': in_dataset, 'field': in_column}}
            ORDER BY position NULLS FIRST, in_dataset NULLS FIRST, in_column) AS input_fields,
       min(description) AS transformation_description, min(kind) AS transformation_type
FROM edges GROUP BY namespace, out_dataset, out_column"""

LINEAGE_NEAR_MISSES_SQL = f"""WITH {LINEAGE_CTE},
lookups AS (
  SELECT r.namespace, r.dataset, r.column_name, r.column_name AS missing_name, l.dataset AS found_dataset, l.column_name AS found_column
  FROM routing r JOIN lines l ON l.namespace = r.namespace AND l.rec_type = r.rec_type AND l.tier IN ('staging', 'transposed')
  UNION ALL
  SELECT t.namespace, t.dataset, t.column_name, coalesce(j.field, t.column_name), l.dataset, l.column_name
  FROM lines t
  LEFT JOIN jcf j ON j.namespace = t.namespace AND j.dataset = t.dataset AND j.column_name = t.column_name
  JOIN lines l ON l.namespace = t.namespace AND l.rec_type = t.rec_type AND l.tier = 'staging'
  WHERE t.tier = 'transposed'
  UNION ALL
  SELECT j.namespace, j.dataset, j.column_name, j.field, r.dataset, r.column_name
  FROM jcf j JOIN routing r ON r.namespace = j.namespace WHERE j.tier = 'output'
),
missing AS (
  SELECT *, bool_or(found_column = missing_name) OVER (PARTITION BY namespace, dataset, column_name, missing_name) AS present FROM lookups
)
SELECT DISTINCT namespace, dataset, column_name, missing_name, found_dataset, found_column FROM missing
WHERE NOT present AND lower({strip_sql('found_column')}) = lower({strip_sql('missing_name')})"""

# Results with nested lists of structs: compared by the test suite only.
NESTED_SQL = {
    "schema_facets": SCHEMA_FACETS_SQL,
    "column_lineage_facets": COLUMN_LINEAGE_FACETS_SQL,
}

ORACLE_SQL = {
    "dataset_job_graph": DATASET_JOB_GRAPH_SQL,
    "long_sheet_catalog": LONG_SHEET_CATALOG_SQL,
    "type_labels": TYPE_LABELS_SQL,
    "column_descriptions": COLUMN_DESCRIPTIONS_SQL,
    "mapping_kinds": MAPPING_KINDS_SQL,
    "join_condition_fields": JOIN_CONDITION_FIELDS_SQL,
    "intermediate_routing": INTERMEDIATE_ROUTING_SQL,
    "staging_transposed_edges": STAGING_TRANSPOSED_EDGES_SQL,
    "intermediate_source_edges": INTERMEDIATE_SOURCE_EDGES_SQL,
    "output_fan_in_edges": OUTPUT_FAN_IN_EDGES_SQL,
    "output_fan_out_edges": OUTPUT_FAN_OUT_EDGES_SQL,
    "composite_key_edges": COMPOSITE_KEY_EDGES_SQL,
    "composite_key_edges_multi": COMPOSITE_KEY_EDGES_MULTI_SQL,
    "sheet_column_lineage": SHEET_COLUMN_LINEAGE_SQL,
    "unbacked_columns": UNBACKED_COLUMNS_SQL,
    "lineage_near_misses": LINEAGE_NEAR_MISSES_SQL,
    "derived_output_columns": DERIVED_OUTPUT_COLUMNS_SQL,
    "column_diff": COLUMN_DIFF_SQL,
    "upstream_trace": UPSTREAM_TRACE_SQL,
    "downstream_impact": DOWNSTREAM_IMPACT_SQL,
    "mapped_output_columns": MAPPED_OUTPUT_COLUMNS_SQL,
    "orphan_staging_columns": ORPHAN_STAGING_COLUMNS_SQL,
    "sheet_sanity_warnings": SHEET_SANITY_WARNINGS_SQL,
    "lineage_coverage": LINEAGE_COVERAGE_SQL,
    "type_drift": TYPE_DRIFT_SQL,
}
