"""Data quality plans that profile the raw feed and reconcile it with the cleaned data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators import (
    csv_audit,
    links,
    profiles,
    quality,
    reconciliation,
    source_rules,
)
from tillhouse.operators.cleaning import filter_valid_rows
from tillhouse.plans.inputs import open_inputs
from tillhouse.plans.shared_sql import (
    DEDUPLICATION_CTE,
    SILVER_CTE,
    TILL_FIELDS_CTE,
    VALID_ROW_PREDICATE,
    cast_boolean,
    cast_integer,
    to_rub,
    cast_timestamp,
)


def bronze_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in each hourly file."""
    return profiles.rows_per_file(open_inputs(spark, data_dir).raw)


BRONZE_ROWS_PER_FILE_SQL = """
SELECT file_hour, strftime(file_hour, 'sales_%Y-%m-%dT%H.csv') AS source_file,
       count(*) AS row_count
FROM till_operations GROUP BY file_hour
"""


def operation_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows for each operation type and each payment method."""
    raw_df = open_inputs(spark, data_dir).raw
    return profiles.code_counts(raw_df, "operation_type", "payment_method")


OPERATION_TYPE_COUNTS_SQL = """
SELECT 'operation_type' AS column_name, operation_type AS code, count(*) AS row_count
FROM till_operations GROUP BY operation_type
UNION ALL
SELECT 'payment_method', payment_method, count(*) FROM till_operations GROUP BY payment_method
"""


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw rows and operations that appear in multiple files."""
    return profiles.profile_duplicates(open_inputs(spark, data_dir).raw)


DUPLICATE_PROFILE_SQL = """
SELECT count(*) AS row_count, count(DISTINCT event_id) AS unique_events,
       count(*) - count(DISTINCT event_id) AS duplicates,
       (SELECT count(*) FROM (SELECT event_id FROM till_operations
                              GROUP BY event_id HAVING count(DISTINCT file_hour) > 1))
           AS events_in_several_files
FROM till_operations
"""


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations that are duplicated across hourly files."""
    return profiles.find_cross_file_duplicates(open_inputs(spark, data_dir).raw)


CROSS_FILE_DUPLICATES_SQL = """
SELECT event_id, count(DISTINCT file_hour) AS file_count, count(*) AS copies,
       min(file_hour) AS first_file_hour, max(file_hour) AS last_file_hour
FROM till_operations GROUP BY event_id HAVING file_count > 1
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by the delay in hours between event time and arrival."""
    return profiles.profile_late_arrivals(open_inputs(spark, data_dir).raw)


LATE_ARRIVAL_PROFILE_SQL = """
SELECT date_diff('hour', date_trunc('hour', event_ts), date_trunc('hour', file_hour)) AS late_hours,
       count(*) AS row_count
FROM till_operations GROUP BY ALL
"""


def broken_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with a negative price, a missing product or an unknown store."""
    inputs = open_inputs(spark, data_dir)
    return profiles.profile_defects(inputs.raw, inputs.stores)


BROKEN_ROW_PROFILE_SQL = f"""
SELECT count(*) AS row_count, count(*) FILTER (price_paid_kop < 0) AS negative_price,
       count(*) FILTER (product_id IS NULL) AS no_product,
       count(*) FILTER (store_id NOT IN (SELECT store_id FROM stores)) AS unknown_store,
       count(*) FILTER (NOT {VALID_ROW_PREDICATE}) AS broken_rows
FROM till_operations
"""


def unknown_store_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw operations with no match in the store dimension."""
    inputs = open_inputs(spark, data_dir)
    return quality.get_unknown_store_rows(inputs.raw, inputs.stores).select(
        "event_id",
        "event_ts",
        "receipt_id",
        "store_id",
        "operation_type",
        "price_paid_kop",
        "file_hour",
    )


UNKNOWN_STORE_OPERATIONS_SQL = """
SELECT event_id, event_ts, receipt_id, store_id, operation_type, price_paid_kop, file_hour
FROM till_operations WHERE store_id NOT IN (SELECT store_id FROM stores)
"""


def missing_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing customer IDs by loyalty membership."""
    return profiles.profile_anonymous_buyers(open_inputs(spark, data_dir).raw)


MISSING_CUSTOMER_PROFILE_SQL = """
SELECT is_loyalty, count(*) AS row_count, count(*) - count(customer_id) AS no_customer,
       100 * no_customer / row_count AS no_customer_pct, count(DISTINCT customer_id) AS customers
FROM till_operations GROUP BY is_loyalty
"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected raw rows with all rejection reasons, for reporting to the source system."""
    inputs = open_inputs(spark, data_dir)
    return quality.get_rejected_rows(inputs.raw, inputs.stores)


REJECTED_ROWS_SQL = f"""
SELECT *, price_paid_kop < 0 AS negative_price, product_id IS NULL AS no_product,
       store_id NOT IN (SELECT store_id FROM stores) AS unknown_store
FROM till_operations WHERE NOT {VALID_ROW_PREDICATE}
"""


def price_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price validation results per file and whether the strict check would fail a job."""
    raw_df = open_inputs(spark, data_dir).raw
    try:
        quality.check_prices(raw_df)
        strict_failed = False
    except quality.DataQualityError:
        strict_failed = True
    return quality.price_report(raw_df).withColumn("strict_failed", lit(strict_failed))


PRICE_QUALITY_GATE_SQL = """
SELECT file_hour, count(*) AS row_count, count(*) FILTER (price_paid_kop < 0) AS violations,
       min(event_id) FILTER (price_paid_kop < 0) AS first_bad_event_id, violations = 0 AS passed,
       EXISTS (SELECT 1 FROM till_operations WHERE price_paid_kop < 0) AS strict_failed
FROM till_operations GROUP BY file_hour
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's raw row count with its rejected, duplicate, cancel and silver rows."""
    inputs = open_inputs(spark, data_dir)
    return reconciliation.reconcile_row_counts(inputs.raw, inputs.stores)


LAYER_RECONCILIATION_SQL = f"""
WITH judged AS (SELECT *, {VALID_ROW_PREDICATE} AS valid FROM till_operations),
copies AS (
    SELECT *, row_number() OVER (PARTITION BY event_id, valid ORDER BY file_hour) AS copy
    FROM judged)
SELECT file_hour, count(*) AS raw_rows, count(*) FILTER (NOT valid) AS rejected_rows,
       count(*) FILTER (valid AND copy > 1) AS duplicate_rows,
       count(*) FILTER (valid AND copy = 1 AND operation_type = 'CANCEL') AS cancel_rows,
       count(*) FILTER (valid AND copy = 1 AND operation_type <> 'CANCEL') AS silver_rows
FROM copies GROUP BY file_hour
"""


def revenue_overstatement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily difference between raw sales and net revenue."""
    inputs = open_inputs(spark, data_dir)
    return reconciliation.revenue_bridge(inputs.raw, inputs.stores)


REVENUE_OVERSTATEMENT_BRIDGE_SQL = f"""
WITH {SILVER_CTE},
judged AS (
    SELECT *, {VALID_ROW_PREDICATE} AS valid, operation_type = 'SALE' AS sale,
           event_id IN (SELECT event_id FROM silver WHERE is_cancelled) AS cancelled
    FROM till_operations),
copies AS (
    SELECT *, valid AND row_number() OVER (PARTITION BY event_id, valid ORDER BY file_hour) = 1
               AS kept
    FROM judged),
steps AS (
    SELECT CAST(event_ts AS DATE) AS event_date,
           sum(if(sale, price_paid_kop, 0)) AS raw,
           sum(if(sale AND NOT valid, price_paid_kop, 0)) AS broken,
           sum(if(sale AND valid AND NOT kept, price_paid_kop, 0)) AS repeated,
           sum(if(sale AND kept AND cancelled, price_paid_kop, 0)) AS withdrawn,
           sum(if(operation_type = 'RETURN' AND kept, price_paid_kop, 0)) AS returned
    FROM copies GROUP BY ALL)
SELECT event_date, {to_rub("raw")} AS raw_sales_rub, {to_rub("broken")} AS broken_rub,
       {to_rub("repeated")} AS duplicate_rub, {to_rub("withdrawn")} AS cancelled_rub,
       {to_rub("returned")} AS returned_rub,
       {to_rub("raw - broken - repeated - withdrawn - returned")} AS net_rub
FROM steps
"""


def cancel_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cancellations to their sales, keeping invalid rows and unmatched cancellations."""
    return links.join_cancels_to_sales(open_inputs(spark, data_dir).raw)


CANCEL_SALE_PAIRS_SQL = f"""
WITH {DEDUPLICATION_CTE}
SELECT c.event_id AS cancel_event_id, c.event_ts AS cancel_ts, c.ref_event_id,
       s.event_id IS NOT NULL AS sale_found, s.event_ts AS sale_ts,
       s.price_paid_kop AS sale_paid_kop,
       c.receipt_id = s.receipt_id AND c.line_no = s.line_no AS same_line,
       (epoch_us(c.event_ts) - epoch_us(s.event_ts)) // 1000 AS delay_ms,
       (epoch_us(c.file_hour) - epoch_us(s.file_hour)) // 3600000000 AS file_lag_hours
FROM first_copies AS c
LEFT JOIN first_copies AS s ON s.event_id = c.ref_event_id AND s.operation_type = 'SALE'
WHERE c.operation_type = 'CANCEL'
"""


def return_sale_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid return to its original sale, with the sale date and the return delay."""
    inputs = open_inputs(spark, data_dir)
    return links.join_returns_to_sales(filter_valid_rows(inputs.raw, inputs.stores))


RETURN_SALE_LINKS_SQL = f"""
WITH {SILVER_CTE}
SELECT r.event_id AS return_event_id, r.event_date AS return_date, r.price_paid_kop AS refund_kop,
       r.ref_event_id, s.receipt_id AS sale_receipt_id, s.event_date AS sale_date,
       s.price_paid_kop AS sale_paid_kop, s.is_cancelled AS sale_cancelled,
       (epoch_us(r.event_ts) - epoch_us(s.event_ts)) / 3600e6 AS delay_hours
FROM silver AS r
LEFT JOIN silver AS s ON s.event_id = r.ref_event_id AND s.operation_type = 'SALE'
WHERE r.operation_type = 'RETURN'
"""


def source_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the source's documented cancel, return, payment and product rules."""
    inputs = open_inputs(spark, data_dir)
    return source_rules.find_violations(inputs.raw, inputs.table("products"))


SOURCE_RULE_VIOLATIONS_SQL = f"""
WITH {DEDUPLICATION_CTE},
sales AS (SELECT * FROM first_copies WHERE operation_type = 'SALE'),
mixed AS (SELECT receipt_id FROM sales GROUP BY ALL HAVING count(DISTINCT payment_method) > 1),
verdicts AS (
    SELECT o.event_id,
           o.operation_type = 'CANCEL' AND s.event_id IS NULL AS cancel_without_sale,
           o.operation_type = 'RETURN' AND s.event_id IS NULL AS return_without_sale,
           o.operation_type = 'CANCEL'
               AND (o.receipt_id <> s.receipt_id OR o.line_no <> s.line_no) AS cancel_other_line,
           o.operation_type = 'CANCEL'
               AND epoch_us(o.event_ts) - epoch_us(s.event_ts) NOT BETWEEN 20000000 AND 300000000
               AS cancel_delay,
           o.payment_method = 'BONUS' AND NOT o.is_loyalty AS bonus_without_loyalty,
           o.operation_type = 'SALE' AND o.receipt_id IN (FROM mixed) AS mixed_payment,
           o.product_id IS NOT NULL AND p.product_id IS NULL AS unlisted_product,
           p.category_id <> o.category_id AS category_mismatch
    FROM first_copies AS o
    LEFT JOIN sales AS s ON s.event_id = o.ref_event_id
    LEFT JOIN products AS p ON p.product_id = o.product_id)
SELECT event_id, rule_name
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE event_id) INTO NAME rule_name VALUE broken)
WHERE broken
"""

_DECLARED = """declared(position, column_name, declared_type) AS (VALUES
    (1, 'event_id', 'bigint'), (2, 'event_ts', 'timestamp'), (3, 'receipt_id', 'bigint'),
    (4, 'line_no', 'int'), (5, 'store_id', 'bigint'), (6, 'product_id', 'bigint'),
    (7, 'category_id', 'bigint'), (8, 'customer_id', 'bigint'), (9, 'is_loyalty', 'boolean'),
    (10, 'operation_type', 'string'), (11, 'quantity', 'int'), (12, 'price_regular_kop', 'bigint'),
    (13, 'price_paid_kop', 'bigint'), (14, 'payment_method', 'string'),
    (15, 'ref_event_id', 'bigint'))"""

_FIELD_TYPES = rf"""{TILL_FIELDS_CTE}, {_DECLARED},
field_types AS (
    SELECT line_id, position, list_filter([
               if({cast_integer("text", "INTEGER")} IS NOT NULL, 'int', ''),
               if({cast_integer("text")} IS NOT NULL, 'bigint', ''),
               if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)'), 'double', ''),
               if({cast_timestamp("text")} IS NOT NULL, 'timestamp', ''),
               if({cast_boolean("text")} IS NOT NULL, 'boolean', ''),
               'string'], lambda name: name <> '') AS fits
    FROM (SELECT line_id, unnest(f) AS text, generate_subscripts(f, 1) AS position
          FROM till_fields)
    WHERE text <> '')"""


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that violate the declared schema and would silently load with nulls."""
    return csv_audit.find_malformed_lines(
        open_inputs(spark, data_dir).table("till_export_lines")
    )


CSV_MALFORMED_LINES_SQL = f"""
WITH {_FIELD_TYPES},
misfits AS (
    SELECT line_id, arg_min(column_name, position) AS column_name
    FROM field_types JOIN declared USING (position)
    WHERE NOT list_contains(fits, declared_type) GROUP BY line_id)
SELECT line_id, source_file, delivery, line_text, CAST(len(f) AS INTEGER) AS field_count,
       if(len(f) <> 15, 'field_count', column_name) AS reason
FROM till_fields LEFT JOIN misfits USING (line_id) WHERE reason IS NOT NULL
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the CSV data and compare them with the declared schema."""
    return csv_audit.infer_schema(
        open_inputs(spark, data_dir).table("till_export_lines")
    )


CSV_SCHEMA_INFERENCE_SQL = f"""
WITH {_FIELD_TYPES}
SELECT position, column_name, declared_type,
       CASE WHEN bool_and(list_contains(fits, 'int')) THEN 'int'
            WHEN bool_and(list_contains(fits, 'bigint')) THEN 'bigint'
            WHEN bool_and(list_contains(fits, 'double')) THEN 'double'
            WHEN bool_and(list_contains(fits, 'timestamp')) THEN 'timestamp'
            WHEN bool_and(list_contains(fits, 'boolean')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(fits) AS value_count,
       count(*) FILTER (NOT list_contains(fits, declared_type)) AS misfits,
       inferred_type = declared_type AS same_type
FROM declared LEFT JOIN field_types USING (position)
GROUP BY position, column_name, declared_type
"""
