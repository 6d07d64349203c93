"""Plans that publish the data marts, read them back and build downstream reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.dimensions import replace_dimensions
from tillhouse.jobs.marts import (
    AVERAGE_CHECK,
    DAILY_REVENUE,
    PAYMENT_MIX,
    TOP_PRODUCTS,
    publish_and_reconcile,
)
from tillhouse.jobs.silver import merge
from tillhouse.operators import assortment, dashboards, estimates, marts
from tillhouse.plans.inputs import LAST_DAY, Inputs, open_inputs
from tillhouse.plans.shared_sql import (
    FEED_BEFORE_LAST_DAY,
    ACTIVE_SALE_PREDICATE,
    ACTIVE_SALES_CTE,
    NET_RUB,
    REVENUE_SIGN,
    SILVER_CTE,
    build_cleaning_ctes,
    mean_rub,
    to_rub,
)
from tillhouse.plans.workspace import Workspace
from tillhouse.schemas import DIMENSIONS
from tillhouse.session import checkpoint


def mart_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return net revenue and receipt counts by day and region."""
    return Workspace(spark).published(
        DAILY_REVENUE, _daily_revenue(open_inputs(spark, data_dir))
    )


MART_DAILY_REVENUE_SQL = f"""
WITH {SILVER_CTE}
SELECT event_date, region, {NET_RUB} AS revenue_rub,
       count(DISTINCT receipt_id) FILTER ({ACTIVE_SALE_PREDICATE}) AS receipts
FROM silver JOIN stores USING (store_id) GROUP BY event_date, region
"""


def mart_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the average receipt amount by region, store format and loyalty status."""
    return Workspace(spark).published(
        AVERAGE_CHECK, _average_check(open_inputs(spark, data_dir))
    )


MART_AVG_CHECK_SQL = f"""
WITH {ACTIVE_SALES_CTE},
receipt_amounts AS (
    SELECT region, format, is_loyalty, receipt_id, sum(price_paid_kop) AS kop
    FROM live_sales GROUP BY ALL)
SELECT region, format, is_loyalty, count(*) AS receipts,
       {mean_rub("sum(kop)", "count(*)")} AS avg_check_rub
FROM receipt_amounts GROUP BY region, format, is_loyalty
"""


def mart_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top five products by net revenue in each category."""
    inputs = open_inputs(spark, data_dir)
    silver_df = inputs.silver("category_id", "product_id", "quantity")
    mart_df = marts.top_products(
        silver_df, inputs.table("products"), inputs.table("categories")
    )
    return Workspace(spark).published(TOP_PRODUCTS, mart_df)


MART_TOP_PRODUCTS_SQL = f"""
WITH {SILVER_CTE},
totals AS (
    SELECT category_id, product_id, CAST(sum(if({ACTIVE_SALE_PREDICATE}, quantity, 0)) AS BIGINT) AS quantity,
           {NET_RUB} AS revenue_rub
    FROM silver WHERE {REVENUE_SIGN} <> 0 GROUP BY category_id, product_id)
SELECT t.category_id, group_name, category_name,
       CAST(row_number() OVER (PARTITION BY t.category_id ORDER BY revenue_rub DESC, t.product_id)
            AS INTEGER) AS rank,
       t.product_id, product_name, quantity, revenue_rub
FROM totals AS t
JOIN categories AS c ON c.category_id = t.category_id
JOIN products AS p ON p.product_id = t.product_id
QUALIFY rank <= 5
"""


def mart_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each payment method's share of sales by region."""
    inputs = open_inputs(spark, data_dir)
    mart_df = marts.payment_mix(inputs.silver("payment_method"), inputs.stores)
    return Workspace(spark).published(PAYMENT_MIX, mart_df)


MART_PAYMENT_MIX_SQL = f"""
WITH {ACTIVE_SALES_CTE}
SELECT region, payment_method, {to_rub("sum(price_paid_kop)")} AS revenue_rub,
       100 * sum(price_paid_kop) / nullif(sum(sum(price_paid_kop)) OVER (PARTITION BY region), 0)
           AS share_pct
FROM live_sales GROUP BY region, payment_method
"""


def marts_refresh_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all marts together and return the revenue reconciliation by region."""
    inputs = open_inputs(spark, data_dir)
    workspace = Workspace(spark)
    replace_dimensions(workspace, **{name: inputs.table(name) for name in DIMENSIONS})
    merge(workspace.silver, inputs.raw, inputs.stores)
    return publish_and_reconcile(workspace)[1]


MARTS_REFRESH_RECONCILIATION_SQL = f"""
WITH figures AS (
    SELECT region, revenue_rub AS net FROM ({MART_DAILY_REVENUE_SQL})
    UNION ALL BY NAME SELECT region, revenue_rub AS sales FROM ({MART_PAYMENT_MIX_SQL})
    UNION ALL BY NAME
    SELECT region, receipts, receipts * avg_check_rub AS implied FROM ({MART_AVG_CHECK_SQL})
    UNION ALL BY NAME (
        WITH {SILVER_CTE}
        SELECT region, price_paid_kop AS returned FROM clean JOIN stores USING (store_id)
        WHERE operation_type = 'RETURN'))
SELECT region, CAST(sum(net) AS DECIMAL(18, 2)) AS net_rub,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(18, 2)) AS sales_rub,
       {to_rub("coalesce(sum(returned), 0)")} AS returns_rub,
       CAST(coalesce(sum(receipts), 0) AS BIGINT) AS check_receipts,
       CAST(coalesce(sum(implied), 0) AS DECIMAL(18, 2)) AS check_sales_rub,
       net_rub = sales_rub - returns_rub AS net_agrees,
       abs(check_sales_rub - sales_rub) <= 0.005 * check_receipts AS check_agrees
FROM figures GROUP BY region HAVING net_rub IS NOT NULL
"""


def mart_refresh_restatement(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Report how late rows and cancellations arriving from ``day`` onward restate daily revenue."""
    inputs = open_inputs(spark, data_dir)
    workspace = Workspace(spark)
    before_df = checkpoint(
        workspace.published(DAILY_REVENUE, _daily_revenue(inputs.before(day)))
    )
    after_df = workspace.published(DAILY_REVENUE, _daily_revenue(inputs))
    return dashboards.restatement(before_df, after_df)


MART_REFRESH_RESTATEMENT_SQL = f"""
WITH {SILVER_CTE}, {build_cleaning_ctes(FEED_BEFORE_LAST_DAY, "early_")},
earlier AS (
    SELECT event_date, region, {NET_RUB} AS revenue_rub
    FROM early_silver JOIN stores USING (store_id) GROUP BY event_date, region),
later AS (
    SELECT event_date, region, {NET_RUB} AS revenue_rub
    FROM silver JOIN stores USING (store_id) GROUP BY event_date, region)
SELECT l.event_date, l.region, e.revenue_rub AS revenue_before_rub,
       l.revenue_rub AS revenue_after_rub,
       CAST(l.revenue_rub - coalesce(e.revenue_rub, 0) AS DECIMAL(18, 2)) AS change_rub
FROM later AS l
LEFT JOIN earlier AS e ON e.event_date = l.event_date AND e.region IS NOT DISTINCT FROM l.region
"""


def dashboard_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published daily revenue mart with the revenue chart's sort order."""
    return dashboards.revenue_chart(mart_daily_revenue(spark, data_dir))


DASHBOARD_DAILY_REVENUE_SQL = f"""
SELECT event_date, region, revenue_rub,
       CAST(row_number() OVER (ORDER BY event_date, revenue_rub DESC, region NULLS LAST) AS INTEGER)
           AS sort_no
FROM ({MART_DAILY_REVENUE_SQL})
"""


def avg_check_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt-weighted average check and the mean of means by region and loyalty."""
    return dashboards.check_by_region(_average_check(open_inputs(spark, data_dir)))


AVG_CHECK_ROLLUP_SQL = f"""
SELECT region, is_loyalty, CAST(sum(receipts) AS BIGINT) AS receipts,
       avg(avg_check_rub) AS mean_of_means_rub,
       CAST(sum(avg_check_rub * receipts) AS DOUBLE) / sum(receipts) AS weighted_avg_rub
FROM ({MART_AVG_CHECK_SQL}) GROUP BY region, is_loyalty
"""


def revenue_before_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue at regular prices, net revenue and the discount amount by day and region."""
    inputs = open_inputs(spark, data_dir)
    return marts.discounts(inputs.silver("price_regular_kop"), inputs.stores)


REVENUE_BEFORE_DISCOUNT_SQL = f"""
WITH {SILVER_CTE}
SELECT event_date, region, {to_rub(f"sum({REVENUE_SIGN} * price_regular_kop)")} AS regular_rub,
       {NET_RUB} AS revenue_rub, CAST(regular_rub - revenue_rub AS DECIMAL(18, 2)) AS discount_rub
FROM silver JOIN stores USING (store_id) GROUP BY event_date, region
"""


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of net revenue for each region."""
    return dashboards.running_revenue(_daily_revenue(open_inputs(spark, data_dir)))


CUMULATIVE_REVENUE_SQL = f"""
SELECT region, event_date, revenue_rub,
       CAST(sum(revenue_rub) OVER (PARTITION BY region ORDER BY event_date) AS DECIMAL(18, 2))
           AS cumulative_rub
FROM ({MART_DAILY_REVENUE_SQL})
"""


def store_plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's net revenue with its target, including stores missing either value."""
    inputs = open_inputs(spark, data_dir)
    return marts.plan_attainment(
        inputs.silver(), inputs.stores, inputs.table("store_targets")
    )


STORE_PLAN_VS_ACTUAL_SQL = f"""
WITH {SILVER_CTE},
plans AS (SELECT store_id, sum(plan_rub) AS plan_rub FROM store_targets GROUP BY store_id),
actuals AS (
    SELECT store_id, {NET_RUB} AS revenue_rub FROM silver WHERE {REVENUE_SIGN} <> 0 GROUP BY store_id)
SELECT store_id, store_name, plan_rub, revenue_rub,
       100 * CAST(revenue_rub AS DOUBLE) / nullif(plan_rub, 0) AS attainment_pct,
       CASE WHEN plans.store_id IS NULL THEN 'sales_only'
            WHEN actuals.store_id IS NULL THEN 'plan_only' ELSE 'both' END AS found_in
FROM plans FULL JOIN actuals USING (store_id) LEFT JOIN stores USING (store_id)
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative share of sales within their category."""
    inputs = open_inputs(spark, data_dir)
    return assortment.abc_classes(inputs.silver("product_id"), inputs.table("products"))


PRODUCT_ABC_CLASSES_SQL = f"""
WITH {ACTIVE_SALES_CTE},
totals AS (SELECT product_id, sum(price_paid_kop) AS kop FROM live_sales GROUP BY product_id),
placed AS (
    SELECT *, sum(kop) OVER (PARTITION BY category_id) AS whole,
           sum(kop) OVER (PARTITION BY category_id ORDER BY kop DESC, product_id) - kop AS ahead
    FROM totals JOIN products USING (product_id))
SELECT category_id, product_id, product_name, {to_rub("kop")} AS sales_rub,
       100 * kop / nullif(whole, 0) AS share_pct,
       100 * (ahead + kop) / nullif(whole, 0) AS cumulative_pct,
       CASE WHEN 5 * ahead < 4 * whole THEN 'A' WHEN 20 * ahead < 19 * whole THEN 'B' ELSE 'C' END
           AS abc_class
FROM placed
"""


def product_promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promoted product's lift in average units sold on promotion vs. other days."""
    inputs = open_inputs(spark, data_dir)
    silver_df = inputs.silver("product_id", "quantity", "price_regular_kop")
    return assortment.promotion_lift(silver_df, inputs.table("products"))


PRODUCT_PROMOTION_LIFT_SQL = f"""
WITH {ACTIVE_SALES_CTE},
days AS (
    SELECT product_id, event_date, sum(quantity) AS units,
           sum(price_regular_kop) > 0 AND 10 * sum(price_paid_kop) <= 9 * sum(price_regular_kop)
               AS promoted
    FROM live_sales GROUP BY product_id, event_date)
SELECT product_id, count(*) FILTER (promoted) AS promotion_days,
       count(*) FILTER (NOT promoted) AS other_days,
       avg(units) FILTER (promoted) AS promotion_units,
       avg(units) FILTER (NOT promoted) AS other_units,
       promotion_units / nullif(other_units, 0) AS lift, product_name
FROM days JOIN products USING (product_id)
GROUP BY product_id, product_name HAVING promotion_days > 0
"""


def approx_daily_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct receipts and identified customers by region, per day and overall."""
    inputs = open_inputs(spark, data_dir)
    silver_df = inputs.silver("receipt_id", "customer_id")
    return estimates.distinct_receipts_and_buyers(silver_df, inputs.stores)


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of receipt amounts by region and store format."""
    inputs = open_inputs(spark, data_dir)
    return estimates.check_quantiles(inputs.silver("receipt_id"), inputs.stores)


def _daily_revenue(inputs: Inputs) -> DataFrame:
    return marts.daily_revenue(inputs.silver("receipt_id"), inputs.stores)


def _average_check(inputs: Inputs) -> DataFrame:
    return marts.average_check(inputs.silver("receipt_id", "is_loyalty"), inputs.stores)
