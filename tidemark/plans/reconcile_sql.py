"""Reference SQL (DuckDB dialect) for the account-extract load jobs."""

COMMON_COLUMNS_SQL = "SELECT record_id, acct_id, branch, value, currency FROM account_records"

VALUE_FILTER_SQL = "SELECT record_id, acct_id, branch, value, currency FROM account_records WHERE value > 10"

RECORD_RECONCILE_LOAD_SQL = VALUE_FILTER_SQL

# Text columns of the account extract, in table order, and their positions.
TEXT_COLUMNS = [(3, "acct_id"), (4, "branch"), (5, "opened"), (6, "rate"), (8, "currency"), (9, "status"), (10, "note")]
STORED_COLUMNS = [(1, "record_id", "bigint"), (2, "rec_type", "int"), (7, "value", "double")]


def _infer(position: int, column: str) -> str:
    v = f'"{column}"'
    considered = f"{v} IS NOT NULL AND {v} <> ''"
    def every(cond: str) -> str:
        return f"coalesce(bool_and({cond}) FILTER (WHERE {considered}), true)"
    is_int = f"regexp_full_match({v}, '[+-]?[0-9]+')"
    return f"""SELECT {position} AS position, '{column}' AS column_name, CASE
  WHEN count(*) FILTER (WHERE {considered}) = 0 THEN 'string'
  WHEN {every(f"{is_int} AND try_cast({v} AS INTEGER) IS NOT NULL")} THEN 'int'
  WHEN {every(is_int)} THEN 'bigint'
  WHEN {every(f"regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')")} THEN 'double'
  WHEN {every(f"regexp_full_match({v}, '(?i)(true|false)')")} THEN 'boolean'
  WHEN {every(f"regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL")} THEN 'date'
  ELSE 'string' END AS data_type FROM account_records"""


INFER_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    [f"SELECT {p} AS position, '{c}' AS column_name, '{t}' AS data_type" for p, c, t in STORED_COLUMNS]
    + [_infer(p, c) for p, c in TEXT_COLUMNS]
)


SPACE = r"\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def _stripped(column: str) -> str:
    return f"regexp_replace({column}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


TYPED_ACCOUNT_LOAD_SQL = f"""WITH cells AS (
  SELECT *, CASE WHEN lower({_stripped('opened')}) NOT IN ('', 'n/a') THEN {_stripped('opened')} END AS day,
         CASE WHEN lower({_stripped('rate')}) NOT IN ('', 'n/a') THEN {_stripped('rate')} END AS number
  FROM (SELECT DISTINCT * FROM account_records) r
),
read AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(day, '%Y-%m-%d')
                 WHEN regexp_full_match(day, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(day, '%d/%m/%Y') END AS DATE) AS day_read,
         CASE WHEN regexp_full_match(number, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(number AS DOUBLE) END AS number_read
  FROM cells
)
SELECT record_id, rec_type, acct_id, branch, day_read AS opened, number_read AS rate, value, upper({_stripped('currency')}) AS currency, status, note
FROM read WHERE (day IS NULL OR day_read IS NOT NULL) AND (number IS NULL OR number_read IS NOT NULL)"""


def _profile(column: str, is_number: bool) -> str:
    blank = "0" if is_number else f"count(*) FILTER (WHERE {_stripped(column)} = '')"
    bound = lambda f: f"{f}(CAST({column} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({column} AS DOUBLE)))" if is_number else "CAST(NULL AS DOUBLE)"
    return f"""SELECT rec_type, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null, {blank} AS n_blank,
  count(DISTINCT {column}) AS n_distinct, {bound('min')} AS least, {bound('max')} AS greatest FROM account_records GROUP BY rec_type"""


EXTRACT_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _profile(column, column in ("record_id", "value"))
    for column in ("record_id", "acct_id", "branch", "opened", "rate", "value", "currency", "status", "note")
)

ORACLE_SQL = {
    "typed_account_load": TYPED_ACCOUNT_LOAD_SQL,
    "extract_quality_profile": EXTRACT_QUALITY_PROFILE_SQL,
    "common_columns": COMMON_COLUMNS_SQL,
    "value_filter": VALUE_FILTER_SQL,
    "record_reconcile_load": RECORD_RECONCILE_LOAD_SQL,
    "infer_column_types": INFER_COLUMN_TYPES_SQL,
}
