"""Independent SQL statements of what the reports return.

Each constant states one report in plain SQL over the raw tables, registered
as views under their table names. The SQL is written for DuckDB and is used
by the test-suite as a second, independent implementation: a report and its
statement must return the same rows. Reports whose result has no fixed
statement (approximate counts, generated ids, stored output) have none.
"""

# Clean, typed sales-file lines shared by the sales-file statements.
_CLEAN = r"""
WITH clean AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+')
         THEN TRY_CAST(quantity AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(price, '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(price AS DECIMAL(18,2)) END AS p
  FROM shop_sale_file
  WHERE date IS NOT NULL AND date <> 'date'
), sales AS (
  SELECT *, CAST(q AS DECIMAL(38,0)) * p AS rev FROM clean
)
"""

CATEGORY_SUMMARY_SQL = _CLEAN + """
SELECT category, COUNT(*) AS total_orders, SUM(q) AS total_quantity,
       CAST(SUM(p) AS DOUBLE) / COUNT(p) AS avg_price
FROM sales GROUP BY category"""

TOP_PRODUCTS_SQL = _CLEAN + """
SELECT product, SUM(q) AS total_sold FROM sales GROUP BY product
ORDER BY total_sold DESC NULLS LAST, product ASC NULLS LAST LIMIT 5"""

REGIONAL_SUMMARY_SQL = _CLEAN + """
SELECT region, COUNT(*) AS orders_count, SUM(rev) AS total_revenue
FROM sales GROUP BY region"""

HIGH_VALUE_SALES_SQL = _CLEAN + """
SELECT file_name, line_no, date, product, category, q AS quantity, p AS price,
       customer_id, region
FROM sales WHERE rev > 1000"""

MONTHLY_SUMMARY_SQL = _CLEAN + """
SELECT substr(date, 1, 7) AS month, COUNT(*) AS total_transactions,
       SUM(rev) AS monthly_revenue,
       CAST(SUM(rev) AS DOUBLE) / COUNT(rev) AS avg_transaction_value
FROM sales GROUP BY month"""

CUSTOMER_SUMMARY_SQL = _CLEAN + """
SELECT customer_id, COUNT(*) AS purchase_frequency,
       SUM(rev) AS customer_lifetime_value
FROM sales GROUP BY customer_id"""

VALUABLE_CUSTOMERS_SQL = CUSTOMER_SUMMARY_SQL + """
HAVING SUM(rev) > 1500"""

VALUABLE_CUSTOMER_PROFILES_SQL = _CLEAN + """
, v AS (SELECT customer_id, COUNT(*) AS purchase_frequency,
               SUM(rev) AS customer_lifetime_value
        FROM sales WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING SUM(rev) > 1500)
SELECT v.*, c.name, c.email, c.age, c.city
FROM v LEFT JOIN customer_docs c ON c._id = v.customer_id"""

CATEGORY_PRICE_SUMMARY_SQL = _CLEAN + """
SELECT category, COUNT(*) AS total_orders, SUM(q) AS total_quantity,
       CAST(SUM(p) AS DOUBLE) / COUNT(p) AS avg_price, MAX(p) AS max_price
FROM sales GROUP BY category
ORDER BY total_orders DESC, category ASC NULLS LAST"""

REGION_REVENUE_SQL_CHECK_SQL = _CLEAN + """
SELECT region, COUNT(*) AS order_count, SUM(rev) AS total_revenue
FROM sales GROUP BY region
ORDER BY total_revenue DESC NULLS LAST, region ASC NULLS LAST"""

CATEGORY_SHARE_SQL = _CLEAN + """
, g AS (SELECT category, COALESCE(SUM(rev), 0) AS revenue FROM sales GROUP BY category)
SELECT category, revenue,
       CASE WHEN (SELECT SUM(revenue) FROM g) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST((SELECT SUM(revenue) FROM g) AS DOUBLE)
       END AS revenue_share
FROM g"""

REGION_SHARE_SQL = _CLEAN + """
, g AS (SELECT region, COALESCE(SUM(rev), 0) AS revenue FROM sales GROUP BY region)
SELECT region, revenue,
       CASE WHEN (SELECT SUM(revenue) FROM g) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST((SELECT SUM(revenue) FROM g) AS DOUBLE)
       END AS revenue_share
FROM g"""

REVENUE_TREND_SQL = _CLEAN + """
SELECT TRY_CAST(date AS DATE) AS period, SUM(rev) AS revenue
FROM sales
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(date AS DATE) IS NOT NULL
GROUP BY period ORDER BY period"""

SALE_FILE_QUARANTINE_SQL = r"""
SELECT * FROM (
  SELECT file_name, line_no,
    CASE
      WHEN date = 'date' THEN 'header'
      WHEN date IS NULL THEN 'missing_date'
      WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR TRY_CAST(date AS DATE) IS NULL THEN 'bad_date'
      WHEN quantity IS NOT NULL AND (NOT regexp_full_match(quantity, '-?[0-9]+')
           OR TRY_CAST(quantity AS INTEGER) IS NULL) THEN 'bad_quantity'
      WHEN price IS NOT NULL AND (NOT regexp_full_match(price, '[0-9]+(\.[0-9]{1,2})?')
           OR TRY_CAST(price AS DECIMAL(18,2)) IS NULL) THEN 'bad_price'
    END AS reason,
    date, quantity, price
  FROM shop_sale_file) WHERE reason IS NOT NULL"""

SALE_FILE_INGEST_SQL = r"""
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(date AS DATE) END AS date,
  date AS date_text, product, category,
  CASE WHEN regexp_full_match(quantity, '-?[0-9]+')
       THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match(price, '[0-9]+(\.[0-9]{1,2})?')
       THEN TRY_CAST(price AS DECIMAL(18,2)) END AS price,
  customer_id, region
FROM shop_sale_file WHERE date IS NOT NULL AND date <> 'date'"""

DUPLICATE_SALE_LINES_SQL = """
SELECT file_name, MIN(line_no) AS first_line, COUNT(*) AS copies,
       date, product, category, quantity, price, customer_id, region
FROM shop_sale_file WHERE date IS DISTINCT FROM 'date'
GROUP BY file_name, date, product, category, quantity, price, customer_id, region
HAVING COUNT(*) >= 2"""

CATEGORY_REVENUE_SQL = """
SELECT category, COUNT(*) AS total_orders, SUM(quantity) AS total_quantity,
       SUM(total_value) AS total_revenue, AVG(price) AS avg_price
FROM sale_docs GROUP BY category"""

REGIONAL_ORDER_VALUE_SQL = """
SELECT region, COUNT(*) AS orders_count, SUM(total_value) AS total_revenue,
       AVG(total_value) AS avg_order_value
FROM sale_docs GROUP BY region"""

DOC_CATEGORY_TOTALS_SQL = """
SELECT category, COUNT(*) AS mongo_orders, SUM(total_value) AS mongo_revenue
FROM sale_docs GROUP BY category"""

SALES_WITH_CUSTOMERS_SQL = """
SELECT s._id AS sale_id, s.date, s.product, s.quantity, s.price,
       c.name, c.email, c.city
FROM sale_docs s JOIN customer_docs c ON s.customer_id = c._id"""

CITY_REVENUE_SQL = """
SELECT c.city, COUNT(*) AS total_orders, SUM(s.total_value) AS city_revenue
FROM sale_docs s JOIN customer_docs c ON s.customer_id = c._id
GROUP BY c.city ORDER BY city_revenue DESC NULLS LAST, c.city ASC NULLS LAST"""

UNMATCHED_SALE_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(*) AS sale_count, SUM(total_value) AS revenue
FROM sale_docs s
WHERE NOT EXISTS (SELECT 1 FROM customer_docs c WHERE c._id = s.customer_id)
GROUP BY customer_id"""

CUSTOMERS_OLDER_THAN_SQL = """
SELECT _id AS customer_id, name, age FROM customer_docs WHERE age > 25"""

AVERAGE_CUSTOMER_AGE_SQL = """
SELECT AVG(age) AS average_age FROM customer_docs"""

NORMALIZE_SALE_DOCS_SQL = """
SELECT _id AS sale_id,
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(date AS DATE) END AS date,
  product, category, TRY_CAST(quantity AS INTEGER) AS quantity,
  TRY_CAST(ROUND(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS price,
  customer_id, region,
  TRY_CAST(ROUND(CAST(CAST(total_value AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))
    AS total_value
FROM sale_docs"""

STORED_TOTAL_MISMATCH_SQL = """
SELECT _id AS sale_id, quantity, price, total_value,
       quantity * price AS computed_value,
       total_value - quantity * price AS difference
FROM sale_docs
WHERE quantity IS NOT NULL AND price IS NOT NULL AND total_value IS NOT NULL
  AND abs(total_value - quantity * price) > 0.005"""

DUPLICATE_SALE_DOCS_SQL = """
SELECT MIN(_id) AS first_id, COUNT(*) AS copies, date, product, category,
       quantity, price, customer_id, region, total_value
FROM sale_docs
GROUP BY date, product, category, quantity, price, customer_id, region, total_value
HAVING COUNT(*) >= 2"""

COMBINED_REVENUE_SQL = _CLEAN + """
, d AS (SELECT category, COUNT(*) AS mongo_orders, SUM(total_value) AS mongo_revenue
        FROM sale_docs GROUP BY category),
  f AS (SELECT category, CAST(SUM(rev) AS DOUBLE) AS hdfs_revenue
        FROM sales GROUP BY category)
SELECT COALESCE(d.category, f.category) AS category,
       COALESCE(d.mongo_orders, 0) AS mongo_orders,
       COALESCE(d.mongo_revenue, 0.0) AS mongo_revenue,
       COALESCE(f.hdfs_revenue, 0.0) AS hdfs_revenue,
       COALESCE(d.mongo_revenue, 0.0) + COALESCE(f.hdfs_revenue, 0.0)
         AS total_combined_revenue
FROM d FULL OUTER JOIN f ON d.category = f.category"""

FILE_DOC_OVERLAP_SQL = _CLEAN + """
SELECT category, COUNT(*) AS matched_lines, SUM(rev) AS matched_revenue
FROM sales l
WHERE EXISTS (
  SELECT 1 FROM sale_docs d
  WHERE d.date = l.date AND d.product = l.product AND d.category = l.category
    AND d.customer_id = l.customer_id AND d.region = l.region
    AND CAST(d.quantity AS DOUBLE) = CAST(l.q AS DOUBLE)
    AND d.price = CAST(l.p AS DOUBLE))
GROUP BY category"""

MEASUREMENT_CATEGORY_STATS_SQL = """
SELECT category, COUNT(*) AS count, SUM(value) AS sum_value, AVG(value) AS avg_value,
       STDDEV_SAMP(value) AS stddev_value, MIN(value) AS min_value,
       MAX(value) AS max_value
FROM bench_measures GROUP BY category"""

MEASUREMENT_CATEGORY_PAIRS_SQL = """
SELECT a.id, a.category, b.value
FROM bench_measures a JOIN bench_measures b ON a.category = b.category"""

MEASUREMENT_PAIR_COUNT_SQL = """
SELECT COUNT(*) AS join_count
FROM bench_measures a JOIN bench_measures b ON a.category = b.category"""

_TXNS = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM txn_events)
"""

TXN_DEDUP_SQL = _TXNS + "SELECT txn_id, ts, ingest_ts, customer_id, product, quantity, price FROM t"

DAILY_TXN_SUMMARY_SQL = _TXNS + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS timestamp, COUNT(*) AS transactions_count,
       SUM(quantity * price) AS daily_revenue, AVG(quantity * price) AS avg_transaction
FROM t GROUP BY 1 ORDER BY 1"""

PRODUCT_TXN_REVENUE_SQL = _TXNS + """
SELECT product, SUM(quantity) AS total_sold, SUM(quantity * price) AS product_revenue
FROM t GROUP BY product ORDER BY product_revenue DESC NULLS LAST, product"""

HOURLY_SALES_SQL = _TXNS + """
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour,
       COUNT(*) AS transactions_count, SUM(quantity * price) AS revenue
FROM t GROUP BY 1 ORDER BY 1"""

KPI_SNAPSHOT_SQL = _TXNS + """
SELECT COUNT(*) AS total_sales, SUM(quantity * price) AS total_revenue,
       COUNT(*) FILTER (WHERE ts > TIMESTAMPTZ '2024-03-31 12:00:00+00' - INTERVAL 24 HOUR)
         AS realtime_sales,
       COUNT(DISTINCT customer_id) AS unique_customers,
       TIMESTAMPTZ '2024-03-31 12:00:00+00' AS timestamp
FROM t WHERE ts <= TIMESTAMPTZ '2024-03-31 12:00:00+00'"""

DASHBOARD_INCREMENTAL_REFRESH_SQL = _TXNS + """,
refreshes AS (
  SELECT DISTINCT timezone('UTC', date_trunc('day', timezone('UTC', ingest_ts)) + INTERVAL 1 DAY) AS refresh
  FROM t)
SELECT COUNT(*) AS total_sales, SUM(quantity * price) AS total_revenue,
       COUNT(*) FILTER (WHERE ts > refresh - INTERVAL 24 HOUR) AS realtime_sales,
       COUNT(DISTINCT customer_id) AS unique_customers, refresh AS timestamp
FROM refreshes JOIN t ON ingest_ts < refresh AND ts <= refresh GROUP BY refresh"""

RECENT_TRANSACTIONS_SQL = _TXNS + """
SELECT txn_id, ts, ingest_ts, customer_id, product, quantity, price
FROM t ORDER BY ts DESC, txn_id DESC LIMIT 10"""

STREAM_PRODUCT_REVENUE_SQL = PRODUCT_TXN_REVENUE_SQL

TXN_STREAM_INGEST_SQL = TXN_DEDUP_SQL

# The hourly-arrival watermark: for each ingest hour, one hour before the
# largest event time of all earlier ingest hours.
_WATERMARKED = """
WITH e AS (
  SELECT *, timezone('UTC', ts) AS ts_u,
         date_trunc('hour', timezone('UTC', ingest_ts)) AS ih
  FROM txn_events),
h AS (SELECT ih, MAX(ts_u) AS mx FROM e GROUP BY ih),
w AS (SELECT ih, MAX(mx) OVER (ORDER BY ih ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 1 HOUR AS wm
      FROM h),
r AS (SELECT DISTINCT ON (txn_id) e.*, w.wm FROM e JOIN w USING (ih))
"""

STREAM_HOURLY_SALES_SQL = _WATERMARKED + """
SELECT date_trunc('hour', ts_u) AS window_start,
       date_trunc('hour', ts_u) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS transactions_count, SUM(quantity * price) AS revenue
FROM r
WHERE wm IS NULL OR date_trunc('hour', ts_u) + INTERVAL 1 HOUR > wm
GROUP BY 1, 2 ORDER BY 1"""

STREAM_DAILY_SUMMARY_SQL = _WATERMARKED + """
SELECT date_trunc('day', ts_u) AS window_start,
       date_trunc('day', ts_u) + INTERVAL 1 DAY AS window_end,
       COUNT(*) AS transactions_count, SUM(quantity * price) AS daily_revenue,
       AVG(quantity * price) AS avg_transaction
FROM r
WHERE wm IS NULL OR date_trunc('day', ts_u) + INTERVAL 1 DAY > wm
GROUP BY 1, 2 ORDER BY 1"""

STREAM_LATE_ROWS_SQL = _WATERMARKED + """
SELECT txn_id, ts, ingest_ts, wm AS watermark
FROM r WHERE date_trunc('hour', ts_u) + INTERVAL 1 HOUR <= wm"""

REGION_SPELLING_VARIANTS_SQL = _CLEAN + """
, s AS (SELECT region, COUNT(*) AS n FROM sales WHERE region IS NOT NULL GROUP BY region)
SELECT lower(trim(region)) AS canonical_region, COUNT(*) AS spellings, SUM(n) AS lines,
       list_sort(list(region)) AS variants
FROM s GROUP BY 1 HAVING COUNT(*) >= 2"""

# One row per field: the first type every non-null value satisfies.
INFER_SALE_FILE_SCHEMA_SQL = r"""
SELECT 1 AS position, 'date' AS column_name,
  CASE WHEN COUNT(date) = 0 THEN 'STRING'
       WHEN bool_and(regexp_full_match(date, '[+-]?[0-9]+') AND TRY_CAST(date AS INTEGER) IS NOT NULL) FILTER (WHERE date IS NOT NULL) THEN 'INT'
       WHEN bool_and(regexp_full_match(date, '[+-]?[0-9]+') AND TRY_CAST(date AS BIGINT) IS NOT NULL) FILTER (WHERE date IS NOT NULL) THEN 'BIGINT'
       WHEN bool_and(regexp_full_match(date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(date AS DOUBLE) IS NOT NULL) FILTER (WHERE date IS NOT NULL) THEN 'DOUBLE'
       WHEN bool_and(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL) FILTER (WHERE date IS NOT NULL) THEN 'DATE'
       ELSE 'STRING' END AS inferred_type
FROM shop_sale_file WHERE line_no <> 1
UNION ALL
SELECT 2 AS position, 'product' AS column_name,
  CASE WHEN COUNT(product) = 0 THEN 'STRING'
       WHEN bool_and(regexp_full_match(product, '[+-]?[0-9]+') AND TRY_CAST(product AS INTEGER) IS NOT NULL) FILTER (WHERE product IS NOT NULL) THEN 'INT'
       WHEN bool_and(regexp_full_match(product, '[+-]?[0-9]+') AND TRY_CAST(product AS BIGINT) IS NOT NULL) FILTER (WHERE product IS NOT NULL) THEN 'BIGINT'
       WHEN bool_and(regexp_full_match(product, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(product AS DOUBLE) IS NOT NULL) FILTER (WHERE product IS NOT NULL) THEN 'DOUBLE'
       WHEN bool_and(regexp_full_match(product, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(product AS DATE) IS NOT NULL) FILTER (WHERE product IS NOT NULL) THEN 'DATE'
       ELSE 'STRING' END AS inferred_type
FROM shop_sale_file WHERE line_no <> 1
UNION ALL
SELECT 3 AS position, 'category' AS column_name,
  CASE WHEN COUNT(category) = 0 THEN 'STRING'
       WHEN bool_and(regexp_full_match(category, '[+-]?[0-9]+') AND TRY_CAST(category AS INTEGER) IS NOT NULL) FILTER (WHERE category IS NOT NULL) THEN 'INT'
       WHEN bool_and(regexp_full_match(category, '[+-]?[0-9]+') AND TRY_CAST(category AS BIGINT) IS NOT NULL) FILTER (WHERE category IS NOT NULL) THEN 'BIGINT'
       WHEN bool_and(regexp_full_match(category, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(category AS DOUBLE) IS NOT NULL) FILTER (WHERE category IS NOT NULL) THEN 'DOUBLE'
       WHEN bool_and(regexp_full_match(category, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(category AS DATE) IS NOT NULL) FILTER (WHERE category IS NOT NULL) THEN 'DATE'
       ELSE 'STRING' END AS inferred_type
FROM shop_sale_file WHERE line_no <> 1
UNION ALL
SELECT 4 AS position, 'quantity' AS column_name,
  CASE WHEN COUNT(quantity) = 0 THEN 'STRING'
       WHEN bool_and(regexp_full_match(quantity, '[+-]?[0-9]+') AND TRY_CAST(quantity AS INTEGER) IS NOT NULL) FILTER (WHERE quantity IS NOT NULL) THEN 'INT'
       WHEN bool_and(regexp_full_match(quantity, '[+-]?[0-9]+') AND TRY_CAST(quantity AS BIGINT) IS NOT NULL) FILTER (WHERE quantity IS NOT NULL) THEN 'BIGINT'
       WHEN bool_and(regexp_full_match(quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(quantity AS DOUBLE) IS NOT NULL) FILTER (WHERE quantity IS NOT NULL) THEN 'DOUBLE'
       WHEN bool_and(regexp_full_match(quantity, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(quantity AS DATE) IS NOT NULL) FILTER (WHERE quantity IS NOT NULL) THEN 'DATE'
       ELSE 'STRING' END AS inferred_type
FROM shop_sale_file WHERE line_no <> 1
UNION ALL
SELECT 5 AS position, 'price' AS column_name,
  CASE WHEN COUNT(price) = 0 THEN 'STRING'
       WHEN bool_and(regexp_full_match(price, '[+-]?[0-9]+') AND TRY_CAST(price AS INTEGER) IS NOT NULL) FILTER (WHERE price IS NOT NULL) THEN 'INT'
       WHEN bool_and(regexp_full_match(price, '[+-]?[0-9]+') AND TRY_CAST(price AS BIGINT) IS NOT NULL) FILTER (WHERE price IS NOT NULL) THEN 'BIGINT'
       WHEN bool_and(regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(price AS DOUBLE) IS NOT NULL) FILTER (WHERE price IS NOT NULL) THEN 'DOUBLE'
       WHEN bool_and(regexp_full_match(price, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(price AS DATE) IS NOT NULL) FILTER (WHERE price IS NOT NULL) THEN 'DATE'
       ELSE 'STRING' END AS inferred_type
FROM shop_sale_file WHERE line_no <> 1
UNION ALL
SELECT 6 AS position, 'customer_id' AS column_name,
  CASE WHEN COUNT(customer_id) = 0 THEN 'STRING'
       WHEN bool_and(regexp_full_match(customer_id, '[+-]?[0-9]+') AND TRY_CAST(customer_id AS INTEGER) IS NOT NULL) FILTER (WHERE customer_id IS NOT NULL) THEN 'INT'
       WHEN bool_and(regexp_full_match(customer_id, '[+-]?[0-9]+') AND TRY_CAST(customer_id AS BIGINT) IS NOT NULL) FILTER (WHERE customer_id IS NOT NULL) THEN 'BIGINT'
       WHEN bool_and(regexp_full_match(customer_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(customer_id AS DOUBLE) IS NOT NULL) FILTER (WHERE customer_id IS NOT NULL) THEN 'DOUBLE'
       WHEN bool_and(regexp_full_match(customer_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(customer_id AS DATE) IS NOT NULL) FILTER (WHERE customer_id IS NOT NULL) THEN 'DATE'
       ELSE 'STRING' END AS inferred_type
FROM shop_sale_file WHERE line_no <> 1
UNION ALL
SELECT 7 AS position, 'region' AS column_name,
  CASE WHEN COUNT(region) = 0 THEN 'STRING'
       WHEN bool_and(regexp_full_match(region, '[+-]?[0-9]+') AND TRY_CAST(region AS INTEGER) IS NOT NULL) FILTER (WHERE region IS NOT NULL) THEN 'INT'
       WHEN bool_and(regexp_full_match(region, '[+-]?[0-9]+') AND TRY_CAST(region AS BIGINT) IS NOT NULL) FILTER (WHERE region IS NOT NULL) THEN 'BIGINT'
       WHEN bool_and(regexp_full_match(region, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(region AS DOUBLE) IS NOT NULL) FILTER (WHERE region IS NOT NULL) THEN 'DOUBLE'
       WHEN bool_and(regexp_full_match(region, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(region AS DATE) IS NOT NULL) FILTER (WHERE region IS NOT NULL) THEN 'DATE'
       ELSE 'STRING' END AS inferred_type
FROM shop_sale_file WHERE line_no <> 1"""

CITY_SPELLING_VARIANTS_SQL = """
WITH s AS (SELECT city, COUNT(*) AS n FROM customer_docs WHERE city IS NOT NULL GROUP BY city)
SELECT lower(trim(nfc_normalize(city))) AS canonical_city, COUNT(*) AS spellings,
       SUM(n) AS customers, list_sort(list(city)) AS variants
FROM s GROUP BY 1 HAVING COUNT(*) >= 2"""


def _counts(column: str, parts: list[tuple[str, str]]) -> str:
    """One row per stored report or dataset: its name and its row count."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {column}, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({statement})"
        for name, statement in parts)


FILE_REPORT_BATCH_SQL = _counts("report", [
    ("category_analysis", CATEGORY_SUMMARY_SQL),
    ("top_products", TOP_PRODUCTS_SQL),
    ("regional_analysis", REGIONAL_SUMMARY_SQL),
    ("high_value_sales", HIGH_VALUE_SALES_SQL),
    ("monthly_analysis", MONTHLY_SUMMARY_SQL),
    ("valuable_customers", VALUABLE_CUSTOMERS_SQL)])

DOC_REPORT_BATCH_SQL = _counts("report", [
    ("category_analysis", CATEGORY_REVENUE_SQL),
    ("regional_analysis", REGIONAL_ORDER_VALUE_SQL),
    ("sales_with_customers", SALES_WITH_CUSTOMERS_SQL),
    ("city_revenue", CITY_REVENUE_SQL)])

# The document reports are only delivered when the collection has rows.
COMBINED_REPORT_BATCH_SQL = _counts("report", [
    ("sales_summary", CATEGORY_PRICE_SUMMARY_SQL),
    ("region_revenue_sql", REGION_REVENUE_SQL_CHECK_SQL)]) + """
UNION ALL
SELECT * FROM (""" + _counts("report", [
    ("doc_category_totals", DOC_CATEGORY_TOTALS_SQL),
    ("combined_revenue", COMBINED_REVENUE_SQL)]) + """)
WHERE EXISTS (SELECT 1 FROM sale_docs)"""

DASHBOARD_REFRESH_SQL = _counts("dataset", [
    ("kpi_snapshot", KPI_SNAPSHOT_SQL),
    ("category_share", CATEGORY_SHARE_SQL),
    ("revenue_trend", REVENUE_TREND_SQL),
    ("region_share", REGION_SHARE_SQL),
    ("hourly_sales", HOURLY_SALES_SQL),
    ("recent_transactions", RECENT_TRANSACTIONS_SQL)])

MONTHLY_CATEGORY_REVENUE_SQL = _CLEAN + """
SELECT date_trunc('month', TRY_CAST(date AS DATE))::DATE AS month, category,
       COUNT(*) AS sales, SUM(rev) AS revenue
FROM sales
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(date AS DATE) IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST"""

SALES_CUBE_SQL = _CLEAN + """,
dated AS (
  SELECT *, date_trunc('month', TRY_CAST(date AS DATE))::DATE AS month FROM sales
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL)
SELECT CASE GROUPING(month, category, region)
         WHEN 7 THEN 'all' WHEN 3 THEN 'month' WHEN 5 THEN 'category' WHEN 6 THEN 'region'
         WHEN 1 THEN 'month,category' WHEN 2 THEN 'month,region' WHEN 4 THEN 'category,region'
         ELSE 'month,category,region' END AS level,
       month, category, region, COUNT(*) AS sales, SUM(rev) AS revenue,
       COUNT(DISTINCT customer_id) AS customers
FROM dated GROUP BY CUBE (month, category, region)
HAVING COUNT(*) > 0"""

# Exact counts, which the estimates of the rolling report have to come near to.
ACTIVE_CUSTOMERS_SQL = """
WITH t AS (SELECT DISTINCT timezone('UTC', ts)::DATE AS day, customer_id AS c FROM txn_events),
d AS (SELECT DISTINCT day AS last FROM t),
found AS (
  SELECT last, c, MAX(day) > last - 7 AS now, MIN(day) <= last - 7 AS earlier
  FROM d JOIN t ON day <= last AND day > last - 14 WHERE c IS NOT NULL GROUP BY last, c)
SELECT last AS day, COUNT(c) FILTER (WHERE now) AS active_customers,
       COUNT(c) FILTER (WHERE now AND earlier) AS returning_customers, COUNT(c) AS either
FROM d LEFT JOIN found USING (last) GROUP BY last ORDER BY last"""

BIG_SALES_OF_TOP_PRODUCTS_SQL = _CLEAN + """,
top AS (
  SELECT product, SUM(q) AS total_sold FROM sales GROUP BY product
  ORDER BY total_sold DESC NULLS LAST, product ASC NULLS LAST LIMIT 20)
SELECT top.product, ANY_VALUE(total_sold) AS total_sold, COUNT(line_no) AS big_sales,
       COALESCE(SUM(q), 0) AS big_units
FROM top LEFT JOIN sales ON sales.product IS NOT DISTINCT FROM top.product AND rev > 1000
GROUP BY top.product"""

CUSTOMER_RFM_SCORES_SQL = _CLEAN + """,
customers AS (
  SELECT customer_id, MAX(TRY_CAST(date AS DATE)) AS last_purchase, COUNT(*) AS purchases,
         CAST(COALESCE(SUM(rev), 0) AS DECIMAL(38,2)) AS revenue
  FROM sales
  WHERE customer_id IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY customer_id)
SELECT *,
  CAST(1 + 5 * (RANK() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY purchases) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INTEGER) AS revenue_score
FROM customers"""

LIVE_SALES_VS_HISTORY_SQL = _CLEAN + """,
past AS (
  SELECT TRY_CAST(date AS DATE) AS past_day, product AS past_product, SUM(rev) AS rev FROM sales
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY ALL),
live AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, product, SUM(quantity * price) AS revenue
  FROM (SELECT DISTINCT txn_id, ts, product, quantity, price FROM txn_events)
  WHERE ts IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT day, product, ANY_VALUE(revenue) AS revenue,
         COALESCE(CAST(SUM(rev) AS DOUBLE), 0) / 28 AS usual_revenue
  FROM live LEFT JOIN past ON product IS NOT DISTINCT FROM past_product
    AND past_day BETWEEN day - 28 AND day - 1
  GROUP BY day, product)
SELECT *, CASE WHEN usual_revenue > 0 THEN revenue / usual_revenue END AS ratio FROM compared"""

# What a sync appends, but for the new ids.
SALE_DOCS_SYNC_SQL = _CLEAN + """,
wanted AS (
  SELECT date, product, category, CAST(q AS BIGINT) AS quantity, CAST(p AS DOUBLE) AS price,
         customer_id, region, CAST(rev AS DOUBLE) AS total_value
  FROM sales
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
    AND q IS NOT NULL AND p IS NOT NULL),
counted AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date, product, category, quantity, price,
                               customer_id, region) AS nth FROM wanted),
stored AS (
  SELECT date, product, category, quantity, price, customer_id, region, COUNT(*) AS n
  FROM sale_docs GROUP BY ALL)
SELECT w.* EXCLUDE (nth) FROM counted w LEFT JOIN stored s
  ON w.date = s.date AND w.quantity = s.quantity AND w.price = s.price
  AND w.product IS NOT DISTINCT FROM s.product AND w.category IS NOT DISTINCT FROM s.category
  AND w.customer_id IS NOT DISTINCT FROM s.customer_id AND w.region IS NOT DISTINCT FROM s.region
WHERE nth > COALESCE(n, 0)"""
