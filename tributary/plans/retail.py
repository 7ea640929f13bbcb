"""Order and usage reports over the retail star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.quality import expect_drop, expect_warn
from tributary.operators.catalog import CatalogTable
from tributary.session import materialize, work_dir
from tributary.sources.documents import load_documents, read_documents
from tributary.sources.tables import table

# Highest-spending customers after a date, as plain SQL over the two tables.
TOP_CUSTOMER_SQL = """
WITH spend AS (
  SELECT o_custkey, SUM(o_totalprice) AS total
  FROM orders
  WHERE o_orderdate > TIMESTAMP '2000-01-01 00:00:00'
  GROUP BY o_custkey
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.total DESC NULLS LAST, c.c_custkey) AS INTEGER) AS rank,
       c.c_custkey, c.c_name, s.total
FROM spend s JOIN customer c ON s.o_custkey = c.c_custkey
ORDER BY rank
LIMIT 10
"""


def top_customers(
    orders: DataFrame, customers: DataFrame, since: dt.datetime, k: int = 10
) -> DataFrame:
    """Top ``k`` customers by total order value of orders strictly after ``since``.

    Plan: a pushed-down date filter on the order scan, a partial/final hash
    aggregate per customer (map-side combine, so a hot customer costs one row per
    task), a join to the customer dimension, then ``TakeOrderedAndProject``.
    """
    spend = (
        orders.where(F.col("o_orderdate") > F.lit(since))
        .groupBy("o_custkey")
        .agg(F.sum("o_totalprice").alias("total"))
    )
    joined = spend.join(
        customers.select("c_custkey", "c_name"), spend.o_custkey == customers.c_custkey, "inner"
    )
    top = joined.orderBy(F.col("total").desc_nulls_last(), F.col("c_custkey").asc()).limit(k)
    # k rows at most reach the window, so the single-partition ranking is bounded.
    w = Window.orderBy(F.col("total").desc_nulls_last(), F.col("c_custkey").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("c_custkey").cast("bigint").alias("c_custkey"),
        "c_name",
        F.col("total").cast("double").alias("total"),
    )


def top_customer(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-spending customers on orders placed after 2000-01-01."""
    return top_customers(
        table(spark, root, "orders"),
        table(spark, root, "customer"),
        dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc),
        10,
    )


def daily_usage(usage: DataFrame, sku_prefix: str, today: dt.date) -> DataFrame:
    """Quantity per SKU and day from January 1st of ``today``'s year up to ``today``.

    ``usage`` has ``sku_name``, ``usage_date`` and ``usage_quantity``. Both
    predicates are plain comparisons, so they push into the scan.
    """
    start = dt.date(today.year, 1, 1)
    return (
        usage.where(
            F.col("sku_name").startswith(sku_prefix)
            & (F.col("usage_date") >= F.lit(start))
            & (F.col("usage_date") <= F.lit(today))
        )
        .groupBy("sku_name", "usage_date")
        .agg(F.sum("usage_quantity").cast("double").alias("quantity"))
    )


def clean_clickstream(raw: DataFrame) -> tuple[DataFrame, list]:
    """Clickstream silver: cast and rename raw pair counts, then two expectations.

    ``raw`` holds ``prev_title``, ``curr_title`` and the pair count ``n`` as text.
    ``valid_current_page`` only counts failures; ``valid_count`` drops failing rows.
    Text that is no number reads NULL; a count beyond INT stops the job rather than vanish.
    Returns the silver rows and the observations holding each expectation's failure
    count, filled by the first action on the silver rows (write them once).
    """
    typed = raw.select(
        "prev_title", "curr_title", F.expr("CAST(try_cast(n AS BIGINT) AS INT)").alias("click_count")
    )
    warned, warn_counts = expect_warn(typed, {"valid_current_page": "curr_title IS NOT NULL"})
    silver, drop_counts = expect_drop(warned, {"valid_count": "click_count > 0"})
    return silver, [warn_counts, drop_counts]


def top_referrers(silver: DataFrame, page: str, k: int = 10) -> DataFrame:
    """Gold: the top ``k`` referrers of ``page`` by click count (ties by title, NULL last)."""
    order = [F.col("click_count").desc_nulls_last(), F.col("prev_title").asc_nulls_last()]
    top = silver.where(F.col("curr_title") == page).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "prev_title",
        "click_count",
    )


# ---------------------------------------------------------------- sales mart

RETAIL_SALES_MART_SQL = """
SELECT CAST(date_trunc('month', o_orderdate AT TIME ZONE 'UTC') AS DATE) AS month, n_name AS nation, p_type AS product_type,
       CAST(sum(l_quantity) AS DOUBLE) AS quantity, CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN part ON l_partkey = p_partkey
GROUP BY ALL
"""
MART_SCHEMA = "month DATE, nation STRING, product_type STRING, quantity DOUBLE, revenue DOUBLE"


def sales(lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame, parts: DataFrame) -> DataFrame:
    """Quantity and revenue per month of order, customer's nation and product type; every line counts, with NULL for what it lacks.

    Lines are summed per part before parts are joined, so that lines without a part, or of a popular one, don't meet in one task.
    """
    homes = customers.join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left").select("c_custkey", F.col("n_name").alias("nation"))
    placed = orders.join(homes, F.col("o_custkey") == F.col("c_custkey"), "left")
    placed = placed.select("o_orderkey", F.trunc("o_orderdate", "month").alias("month"), "nation")
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    per_part = (
        lines.join(placed, F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .groupBy("month", "nation", "l_partkey")
        .agg(F.sum("l_quantity").cast("double").alias("quantity"), F.sum(revenue).cast("double").alias("revenue"))
    )
    typed = per_part.join(parts.select("p_partkey", F.col("p_type").alias("product_type")), F.col("l_partkey") == F.col("p_partkey"), "left")
    return typed.groupBy("month", "nation", "product_type").agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))


def create_mart(spark: SparkSession, name: str, path: str, rows: DataFrame) -> None:
    """Create the table ``name``, stored by month under ``path``, from a query."""
    spark.sql(
        f"CREATE TABLE {name} USING parquet PARTITIONED BY (month) LOCATION '{path}' AS SELECT nation, product_type, quantity, revenue, month FROM {{rows}}",
        rows=rows.hint("rebalance", "month"),
    )


def reload_month(spark: SparkSession, name: str, rows: DataFrame, month: dt.date) -> None:
    """Replace one month of the table by what ``rows`` hold of it; the filter reaches the scan of the orders, other months stay as they are."""
    spark.sql(
        f"INSERT OVERWRITE {name} PARTITION (month = DATE'{month}') SELECT nation, product_type, quantity, revenue FROM {{rows}}",
        rows=rows.where(F.col("month") == F.lit(month)),
    )


def retail_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the sales mart and load its latest month a second time, as after a correction."""
    rows = sales(*[table(spark, root, t) for t in ("lineitem", "orders", "customer", "nation", "part")])
    path = work_dir(spark, "sales_mart")
    name = "sales_mart_" + path.rsplit("-", 1)[1]
    create_mart(spark, name, path, rows)
    latest = spark.table(name).agg(F.max("month")).first()[0]
    if latest is not None:
        reload_month(spark, name, rows, latest)
    spark.sql(f"DROP TABLE {name}")  # from the catalog alone: the files belong to the path
    return spark.read.schema(MART_SCHEMA).parquet(path).select("month", "nation", "product_type", "quantity", "revenue")


# ---------------------------------------------------------------- archive

#: Orders dated before these days are archived, one run after the other.
ARCHIVE_CUTOFFS = ("1997-01-01", "1998-01-01")

RETAIL_ORDER_ARCHIVE_SQL = """
SELECT o_orderkey, CASE WHEN o_orderdate < DATE '1997-01-01' THEN DATE '1997-01-01' WHEN o_orderdate < DATE '1998-01-01' THEN DATE '1998-01-01' END AS archived_by,
       o_totalprice, (SELECT count(*) FROM lineitem WHERE l_orderkey = o_orderkey) AS lines
FROM orders
"""


def archive_orders(spark: SparkSession, orders: CatalogTable, lines: CatalogTable, old_orders: CatalogTable, old_lines: CatalogTable, cutoff: str) -> None:
    """Move orders dated before ``cutoff``, with their lines, from the live tables to the archives.

    Rows are first added to the archives, unless they are there from a run that stopped half way, and then left out of the live tables. So a run
    can be started again at any time, and a cutoff that was applied before changes nothing.
    """
    moving = materialize(spark, orders.read().where(F.col("o_orderdate") < F.lit(cutoff).cast("date")), "moving_orders")
    their = lambda rows, how: rows.join(moving.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", how)
    old_orders.append(moving.join(old_orders.read().select("o_orderkey"), "o_orderkey", "left_anti").withColumn("archived_by", F.lit(cutoff).cast("date")))
    old_lines.append(their(lines.read(), "left_semi").join(old_lines.read().select("l_orderkey"), "l_orderkey", "left_anti"))
    lines.overwrite(their(lines.read(), "left_anti"))
    orders.overwrite(orders.read().join(moving.select("o_orderkey"), "o_orderkey", "left_anti"))


def retail_order_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every order with the run that archived it, if one did, and its number of lines where it now lies."""
    stored = {name: table(spark, root, name) for name in ("orders", "lineitem")}
    orders, lines = (CatalogTable.create(spark, name, rows) for name, rows in stored.items())
    old_orders = CatalogTable.create(spark, "old_orders", stored["orders"].limit(0).withColumn("archived_by", F.lit(None).cast("date")))
    old_lines = CatalogTable.create(spark, "old_lines", stored["lineitem"].limit(0))
    for cutoff in ARCHIVE_CUTOFFS:
        archive_orders(spark, orders, lines, old_orders, old_lines, cutoff)
    found = []
    for some_orders, some_lines in ((orders.read().withColumn("archived_by", F.lit(None).cast("date")), lines.read()), (old_orders.read(), old_lines.read())):
        counts = some_lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count(F.lit(1)).alias("lines"))
        found.append(some_orders.join(counts, "o_orderkey", "left").select("o_orderkey", "archived_by", "o_totalprice", F.coalesce("lines", F.lit(0).cast("long")).alias("lines")))
    return found[0].unionByName(found[1])


# ---------------------------------------------------------------- order documents


def order_lines(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per line of each order document, with its order's fields; an order without lines gives one row without line values. Fields a document lacks are NULL.

    The order's fields are taken out before its lines are opened: once per document, not again for each line.
    """
    return spark.sql(
        """
        SELECT o_orderkey, o_custkey, o_orderstatus, try_variant_get(line.value, '$.l_partkey', 'bigint') AS l_partkey,
               try_variant_get(line.value, '$.l_quantity', 'double') AS l_quantity, try_variant_get(line.value, '$.l_extendedprice', 'double') AS l_extendedprice
        FROM (
          SELECT try_variant_get(document, '$.o_orderkey', 'bigint') AS o_orderkey, try_variant_get(document, '$.o_custkey', 'bigint') AS o_custkey,
                 try_variant_get(document, '$.o_orderstatus', 'string') AS o_orderstatus, try_variant_get(document, '$.lines', 'variant') AS lines
          FROM {documents}
        ), LATERAL variant_explode_outer(lines) AS line
        """,
        documents=documents,
    )


def load_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Load the JSON order documents of files under ``source`` whole, then write the table of their lines."""
    base = work_dir(spark, "order_documents")
    load_documents(spark, source, f"{base}/documents", f"{base}/_checkpoint")
    return materialize(spark, order_lines(spark, read_documents(spark, f"{base}/documents")), "order_lines")


# ---------------------------------------------------------------- retention

RETAIL_CUSTOMER_COHORTS_SQL = """
WITH m AS (SELECT o_custkey, date_trunc('month', o_orderdate) AS month, o_totalprice FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY o_custkey) AS cohort FROM m),
s AS (SELECT cohort, count(DISTINCT o_custkey) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, cohort_size, count(DISTINCT o_custkey) AS customers, sum(o_totalprice) AS revenue
FROM c JOIN s USING (cohort) GROUP BY ALL
"""


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month, and for how much.

    Orders are summed per customer and month first, so even a customer with most orders is a few rows.
    """
    placed = orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
    month = (F.year("o_orderdate") * 12 + F.month("o_orderdate") - 1).alias("month")
    monthly = placed.groupBy("o_custkey", month).agg(F.sum("o_totalprice").alias("revenue"))
    joined = monthly.withColumn("first", F.min("month").over(Window.partitionBy("o_custkey")))
    cells = joined.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    cohort = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return cells.select(cohort.alias("cohort"), "months_since", size.alias("cohort_size"), "customers", "revenue")


def retail_customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohorts(table(spark, root, "orders"))
