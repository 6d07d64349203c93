"""Shared SQL fragments for the plans' DuckDB reference queries."""

from tillhouse.schemas import SOURCE_COLUMNS

SOURCE_COLUMNS_SQL = ", ".join(SOURCE_COLUMNS)

VALID_ROW_PREDICATE = """(price_paid_kop >= 0 AND product_id IS NOT NULL
    AND store_id IN (SELECT store_id FROM stores))"""
ACTIVE_SALE_PREDICATE = "(operation_type = 'SALE' AND NOT is_cancelled)"
REVENUE_SIGN = f"(CASE WHEN {ACTIVE_SALE_PREDICATE} THEN 1 WHEN operation_type = 'RETURN' THEN -1 ELSE 0 END)"

CORRECTED_FEED = """(
    SELECT * FROM till_operations WHERE file_hour NOT IN (SELECT file_hour FROM till_corrections)
    UNION ALL SELECT * FROM till_corrections)"""

FEED_BEFORE_LAST_DAY = (
    "(SELECT * FROM till_operations WHERE file_hour < TIMESTAMP '2026-09-06')"
)

DEDUPLICATION_CTE = """first_copies AS (
    SELECT * FROM till_operations
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_hour) = 1)"""


def to_rub(kopecks_expr: str) -> str:
    """Build SQL that converts integer kopecks to exact decimal roubles."""
    return f"CAST(CAST({kopecks_expr} AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2))"


def mean_rub(kopecks_expr: str, count_expr: str) -> str:
    """Build SQL for a rouble mean, rounded half up to the kopeck. Requires a non-negative total."""
    return to_rub(f"(2 * {kopecks_expr} + {count_expr}) // (2 * {count_expr})")


def build_cleaning_ctes(feed: str = "till_operations", prefix: str = "") -> str:
    """Build the ``<prefix>clean`` and ``<prefix>silver`` CTEs for a feed."""
    return f"""
{prefix}clean AS (
    SELECT * FROM {feed} WHERE {VALID_ROW_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_hour) = 1),
{prefix}silver AS (
    SELECT {SOURCE_COLUMNS_SQL},
           EXISTS (SELECT 1 FROM {prefix}clean AS c
                   WHERE c.operation_type = 'CANCEL' AND c.ref_event_id = o.event_id)
               AS is_cancelled,
           CAST(event_ts AS DATE) AS event_date
    FROM {prefix}clean AS o WHERE operation_type <> 'CANCEL')"""


SILVER_CTE = build_cleaning_ctes()
ACTIVE_SALES_CTE = f"""{SILVER_CTE},
live_sales AS (SELECT * FROM silver JOIN stores USING (store_id) WHERE {ACTIVE_SALE_PREDICATE})"""

NET_RUB = to_rub(f"sum({REVENUE_SIGN} * price_paid_kop)")


def cast_integer(expr: str, type_name: str = "BIGINT") -> str:
    """Build SQL that casts a CSV field to an integer, or null if invalid."""
    return _cast_if_matches(expr, "[+-]?[0-9]+", type_name)


def cast_boolean(expr: str) -> str:
    """Build SQL that casts a CSV field to a boolean, or null if invalid."""
    return _cast_if_matches(expr, "[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]", "BOOLEAN")


def day(expr: str) -> str:
    """Build SQL that casts a CSV field to a date, or null if invalid."""
    return _cast_if_matches(expr, r"\d{4}-\d\d-\d\d", "DATE")


def cast_timestamp(expr: str) -> str:
    """Build SQL that casts a CSV field to a timestamp, or null if invalid."""
    return _cast_if_matches(
        expr, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}", "TIMESTAMP"
    )


def _cast_if_matches(expr: str, pattern: str, type_name: str) -> str:
    predicate = f"regexp_full_match({expr}, '{pattern}')"
    return f"(CASE WHEN {predicate} THEN try_cast({expr} AS {type_name}) END)"


TILL_FIELDS_CTE = f"""till_fields AS (
    SELECT *, string_split(line_text, ',') AS f FROM till_export_lines
    WHERE line_text <> '{",".join(SOURCE_COLUMNS)}' AND trim(line_text, ' ') <> '')"""

TILL_ROWS_CTE = rf"""{TILL_FIELDS_CTE},
till_files AS (
    SELECT source_file, min(delivery) AS first_delivery, max(delivery) AS last_delivery,
           try_strptime(source_file[7:19], '%Y-%m-%dT%H') AS file_hour
    FROM till_export_lines
    WHERE regexp_full_match(source_file, 'sales_\d{{4}}-\d\d-\d\dT\d\d\.csv')
    GROUP BY source_file HAVING file_hour IS NOT NULL),
till_rows AS (
    SELECT {cast_integer("f[1]")} AS event_id, {cast_timestamp("f[2]")} AS event_ts,
           {cast_integer("f[3]")} AS receipt_id, {cast_integer("f[4]", "INTEGER")} AS line_no,
           {cast_integer("f[5]")} AS store_id, {cast_integer("f[6]")} AS product_id,
           {cast_integer("f[7]")} AS category_id, {cast_integer("f[8]")} AS customer_id,
           {cast_boolean("f[9]")} AS is_loyalty, nullif(f[10], '') AS operation_type,
           {cast_integer("f[11]", "INTEGER")} AS quantity, {cast_integer("f[12]")} AS price_regular_kop,
           {cast_integer("f[13]")} AS price_paid_kop, nullif(f[14], '') AS payment_method,
           {cast_integer("f[15]")} AS ref_event_id, file_hour, source_file, line_id,
           delivery = first_delivery AS is_first, delivery = last_delivery AS is_last
    FROM till_fields JOIN till_files USING (source_file))"""

DIMENSION_FIELDS_CTE = """dimension_fields AS (
    SELECT line_id, source_file,
           [nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM dim_export_lines
    WHERE trim(line_text, ' ') <> '' AND (source_file, line_text) NOT IN (
        ('stores.csv', 'store_id,store_name,city,region,format,open_date'),
        ('categories.csv', 'category_id,category_name,group_name'),
        ('products.csv', 'product_id,product_name,category_id,base_price_kop')))"""
