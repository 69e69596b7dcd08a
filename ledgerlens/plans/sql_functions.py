"""The sales-file reports as SQL table functions.

After ``register_reports`` any statement of the session can call a report by name, with named
parameters, and filter or join it like a table::

    SELECT * FROM top_products(k => 10) JOIN category_share() ...

Spark puts the report's plan in place of the call, so only the columns and rows that the
statement needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import sales_with_rev
from ledgerlens.plans import sale_file
from ledgerlens.sources.tables import SALE_FILE_FIELDS

VIEW = "ledgerlens_{}"
PLAIN = (sale_file.category_summary, sale_file.regional_summary, sale_file.monthly_summary,
         sale_file.customer_summary, sale_file.category_price_summary, sale_file.region_revenue_sql,
         sale_file.category_share, sale_file.region_share)

# Reports with parameters: name, parameters, columns, and the rows as a query over the views.
WITH_PARAMETERS = (
    ("top_products", f"k INT DEFAULT {sale_file.DEFAULT_TOP_K}", "product STRING, total_sold BIGINT", """
SELECT product, total_sold FROM (
  SELECT *, row_number() OVER (ORDER BY total_sold DESC NULLS LAST, product ASC NULLS LAST) AS place
  FROM ledgerlens_product_units)
WHERE place <= top_products.k"""),
    ("high_value_sales", f"threshold DECIMAL(38,6) DEFAULT {sale_file.DEFAULT_HIGH_VALUE}",
     "file_name STRING, line_no BIGINT, date STRING, product STRING, category STRING, quantity INT, "
     "price DECIMAL(18,2), customer_id STRING, region STRING", """
SELECT file_name, line_no, date, product, category, quantity, price, customer_id, region
FROM ledgerlens_sale_lines WHERE rev > high_value_sales.threshold"""),
    ("valuable_customers", f"threshold DECIMAL(38,6) DEFAULT {sale_file.DEFAULT_VALUABLE}",
     "customer_id STRING, purchase_frequency BIGINT, customer_lifetime_value DECIMAL(38,2)", """
SELECT * FROM ledgerlens_customer_summary
WHERE customer_lifetime_value > valuable_customers.threshold"""),
    ("revenue_trend", "grain STRING DEFAULT 'day'", "period DATE, revenue DECIMAL(38,2)", """
SELECT CASE revenue_trend.grain WHEN 'day' THEN period WHEN 'month' THEN trunc(period, 'month')
       ELSE raise_error('grain must be day or month') END AS period, sum(revenue) AS revenue
FROM ledgerlens_revenue_trend GROUP BY 1"""),
)

# Best sellers, with their sales of high value.
BIG_SALES_OF_TOP_PRODUCTS = """
WITH big AS (SELECT product, count(*) AS n, sum(quantity) AS units FROM high_value_sales() GROUP BY product)
SELECT top.product, total_sold, coalesce(n, 0) AS big_sales, coalesce(units, 0) AS big_units
FROM top_products(k => 20) AS top LEFT JOIN big ON top.product <=> big.product
"""


def register_reports(spark: SparkSession, raw: DataFrame) -> None:
    """Make the reports on the sales lines ``raw`` callable in this session's SQL."""
    lines = sales_with_rev(raw, "file_name", "line_no", *(
        c for c in SALE_FILE_FIELDS if c not in ("quantity", "price")))
    units = sales_with_rev(raw, "product").groupBy("product").agg(F.sum("quantity").alias("total_sold"))
    views = {"sale_lines": lines, "product_units": units, "revenue_trend": sale_file.revenue_trend(raw)}
    for report in PLAIN:
        views[report.__name__] = report(raw)
    for name, df in views.items():
        df.createOrReplaceTempView(VIEW.format(name))
    plain = [(r.__name__, "", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in
                                        views[r.__name__].schema), f"SELECT * FROM {VIEW.format(r.__name__)}")
             for r in PLAIN]
    for name, parameters, columns, rows in (*plain, *WITH_PARAMETERS):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) "
                  f"RETURNS TABLE({columns}) RETURN {rows}")


def run_statement(spark: SparkSession, raw: DataFrame,
                  statement: str = BIG_SALES_OF_TOP_PRODUCTS) -> DataFrame:
    """The rows of a SQL statement that may call the reports on ``raw``."""
    register_reports(spark, raw)
    return spark.sql(statement)
