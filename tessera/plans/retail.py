"""Reports on a chain of shops: sales by month, slow items, drill-down, customers and baskets.

Amounts are integers (cents), and comparisons with averages stay in integers too.
Sales are summed up before anything else happens to them, so that an item or a
store that sells most of all costs no task more than the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SERIES = ["category", "brand", "store_name"]
GROUPS = {
    "category": "i_category", "class": "i_class", "brand": "i_brand", "product_name": "i_product_name",
    "year": "d_year", "quarter": "d_qoy", "month": "d_moy", "store_id": "s_store_id",
}


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def _sold(sales: DataFrame, dates: DataFrame, days: Column) -> DataFrame:
    """The sales of the ``days`` that meet a condition, with their date."""
    return sales.join(dates.where(days), F.col("ss_sold_date_sk") == F.col("d_date_sk"))


# ---------------------------------------------------------------- months out of line
def monthly_deviation(sales: DataFrame, dates: DataFrame, items: DataFrame, stores: DataFrame, year: int = 2000) -> DataFrame:
    """Months of ``year`` in which a brand's sales in the stores of one name were over 10 % off its average month.

    Neighbours are the nearest months with sales, from December before the year to
    January after it; a month without one on either side is left out.
    """
    month = F.col("d_year") * 12 + F.col("d_moy")
    sold = _sold(sales.where("ss_sales_price IS NOT NULL"), dates, month.between(year * 12, year * 12 + 13))
    by_item = sold.groupBy("ss_item_sk", "ss_store_sk", month.alias("at")).agg(F.sum("ss_sales_price").alias("sales"))
    named = by_item.join(items, F.col("ss_item_sk") == F.col("i_item_sk")).join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
    months = named.where("i_category IS NOT NULL AND i_brand IS NOT NULL").groupBy(
        F.col("i_category").alias("category"), F.col("i_brand").alias("brand"), F.col("s_store_name").alias("store_name"), "at"
    ).agg(F.sum("sales").alias("sales"))
    series = Window.partitionBy(*SERIES)
    inside = F.col("at").between(year * 12 + 1, year * 12 + 12)
    beside = months.withColumns({
        "total": F.sum(F.when(inside, F.col("sales"))).over(series), "n": F.count_if(inside).over(series),
        "previous_sales": F.lag("sales").over(series.orderBy("at")), "next_sales": F.lead("sales").over(series.orderBy("at")),
    })
    off = (F.col("total") > 0) & (F.abs(F.col("sales") * F.col("n") - F.col("total")) * 10 > F.col("total"))
    return beside.where(inside & off & F.col("previous_sales").isNotNull() & F.col("next_sales").isNotNull()).select(
        *SERIES, (F.col("at") - year * 12).alias("month"), "sales", (F.col("total") / F.col("n")).alias("average"), "previous_sales", "next_sales"
    )


def retail_monthly_deviation_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_deviation(*_tables(spark, folder, "store_sales", "date_dim", "item", "store"))


RETAIL_MONTHLY_DEVIATION_SQL = """
WITH m AS (SELECT i_category AS category, i_brand AS brand, s_store_name AS store_name, d_year, d_moy, sum(ss_sales_price)::BIGINT AS sales
           FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN item ON ss_item_sk = i_item_sk JOIN store ON ss_store_sk = s_store_sk
           WHERE ss_sales_price IS NOT NULL AND i_category IS NOT NULL AND i_brand IS NOT NULL
             AND (d_year = 2000 OR (d_year = 1999 AND d_moy = 12) OR (d_year = 2001 AND d_moy = 1)) GROUP BY ALL),
a AS (SELECT category, brand, store_name, avg(sales) AS average FROM m WHERE d_year = 2000 GROUP BY ALL),
n AS (SELECT *, lag(sales) OVER w AS previous_sales, lead(sales) OVER w AS next_sales FROM m
      WINDOW w AS (PARTITION BY category, brand, store_name ORDER BY d_year, d_moy))
SELECT n.category, n.brand, n.store_name, d_moy AS month, sales, average, previous_sales, next_sales
FROM n JOIN a ON n.category = a.category AND n.brand = a.brand AND n.store_name IS NOT DISTINCT FROM a.store_name
WHERE d_year = 2000 AND average > 0 AND abs(sales - average) > average / 10 AND previous_sales IS NOT NULL AND next_sales IS NOT NULL
"""


# ---------------------------------------------------------------- items that hardly sell
def slow_items(sales: DataFrame, dates: DataFrame, items: DataFrame, stores: DataFrame, first_month: int = 1212) -> DataFrame:
    """Items whose revenue in a store over twelve months is at most a tenth of the store's average item."""
    sold = _sold(sales.where("ss_sales_price IS NOT NULL AND ss_store_sk IS NOT NULL"), dates, F.col("d_month_seq").between(first_month, first_month + 11))
    revenue = sold.groupBy(F.col("ss_store_sk").alias("store"), F.col("ss_item_sk").alias("item")).agg(F.sum("ss_sales_price").alias("revenue"))
    usual = revenue.groupBy("store").agg(F.sum("revenue").alias("total"), F.count("*").alias("n"))
    slow = revenue.join(usual, "store").where(F.col("revenue") * F.col("n") * 10 <= F.col("total"))
    return slow.join(stores, F.col("store") == F.col("s_store_sk")).join(items, F.col("item") == F.col("i_item_sk")).select(
        "store", F.col("s_store_name").alias("store_name"), "item", F.col("i_item_desc").alias("item_desc"), "revenue", (F.col("total") / F.col("n")).alias("store_average")
    )


def retail_slow_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return slow_items(*_tables(spark, folder, "store_sales", "date_dim", "item", "store"))


RETAIL_SLOW_ITEMS_SQL = """
WITH r AS (SELECT ss_store_sk AS store, ss_item_sk AS item, sum(ss_sales_price)::BIGINT AS revenue FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk
           WHERE d_month_seq BETWEEN 1212 AND 1223 AND ss_sales_price IS NOT NULL AND ss_store_sk IS NOT NULL GROUP BY ALL),
a AS (SELECT store, avg(revenue) AS store_average, sum(revenue) AS total, count(*) AS n FROM r GROUP BY store)
SELECT store, s_store_name AS store_name, item, i_item_desc AS item_desc, revenue, store_average
FROM r JOIN a USING (store) JOIN store s ON store = s_store_sk JOIN item i ON item = i_item_sk WHERE revenue * n * 10 <= total
"""


# ---------------------------------------------------------------- best sellers at every level
def sales_drilldown(sales: DataFrame, dates: DataFrame, items: DataFrame, stores: DataFrame, first_month: int = 1212, best: int = 100) -> DataFrame:
    """The ``best`` groups of each category, over all levels from one product in one store and month up to the whole category.

    ``level`` says how many of the columns were dropped, from the right.  Unknown
    categories and the grand total are ranked together.
    """
    sold = _sold(sales, dates, F.col("d_month_seq").between(first_month, first_month + 11))
    amount = F.coalesce(F.col("ss_sales_price") * F.col("ss_quantity"), F.lit(0))
    by_item = sold.groupBy("ss_item_sk", "ss_store_sk", "d_year", "d_qoy", "d_moy").agg(F.sum(amount).alias("amount"))
    named = by_item.join(items, F.col("ss_item_sk") == F.col("i_item_sk")).join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
    finest = named.groupBy(*(F.col(c).alias(name) for name, c in GROUPS.items())).agg(F.sum("amount").alias("amount"))
    level = sum((F.grouping(name).cast("int") for name in GROUPS), F.lit(0))
    totals = finest.rollup(*GROUPS).agg(level.alias("level"), F.sum("amount").alias("sales"))
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc("sales"))).cast("long")
    return totals.withColumn("rank", rank).where(F.col("rank") <= best).select(*GROUPS, "level", "sales", "rank")


def retail_sales_drilldown_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_drilldown(*_tables(spark, folder, "store_sales", "date_dim", "item", "store"))


RETAIL_SALES_DRILLDOWN_SQL = """
WITH t AS (SELECT i_category AS category, i_class AS class, i_brand AS brand, i_product_name AS product_name, d_year AS year, d_qoy AS quarter, d_moy AS month, s_store_id AS store_id,
             (GROUPING(i_category) + GROUPING(i_class) + GROUPING(i_brand) + GROUPING(i_product_name) + GROUPING(d_year) + GROUPING(d_qoy) + GROUPING(d_moy) + GROUPING(s_store_id))::INTEGER AS level,
             sum(coalesce(ss_sales_price * ss_quantity, 0))::BIGINT AS sales
           FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN item ON ss_item_sk = i_item_sk JOIN store ON ss_store_sk = s_store_sk
           WHERE d_month_seq BETWEEN 1212 AND 1223 GROUP BY ROLLUP (i_category, i_class, i_brand, i_product_name, d_year, d_qoy, d_moy, s_store_id))
SELECT *, rank() OVER (PARTITION BY category ORDER BY sales DESC) AS rank FROM t QUALIFY rank <= 100
"""


# ---------------------------------------------------------------- customers from year to year
def customer_growth(sales: DataFrame, dates: DataFrame, people: DataFrame, year: int = 2001) -> DataFrame:
    """Customers who spent money in ``year`` and in the year after, and by how much their spending grew."""
    sold = _sold(sales, dates, F.col("d_year").isin(year, year + 1))
    in_year = lambda y: F.sum(F.when(F.col("d_year") == y, F.col("ss_net_paid")))
    spent = sold.groupBy(F.col("ss_customer_sk").alias("customer")).agg(in_year(year).alias("spending"), in_year(year + 1).alias("next_spending"))
    return spent.where("spending > 0 AND next_spending > 0").join(people.select(F.col("id").alias("customer"), "name"), "customer").select(
        "customer", "name", "spending", "next_spending", (F.col("next_spending") / F.col("spending")).alias("growth")
    )


def retail_customer_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_growth(*_tables(spark, folder, "store_sales", "date_dim", "people"))


RETAIL_CUSTOMER_GROWTH_SQL = """
WITH s AS (SELECT ss_customer_sk AS customer, sum(ss_net_paid) FILTER (d_year = 2001)::BIGINT AS spending, sum(ss_net_paid) FILTER (d_year = 2002)::BIGINT AS next_spending
           FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk GROUP BY 1)
SELECT customer, name, spending, next_spending, next_spending / spending AS growth FROM s JOIN people ON customer = id WHERE spending > 0 AND next_spending > 0
"""


# ---------------------------------------------------------------- baskets
def items_bought_together(sales: DataFrame) -> DataFrame:
    """Each pair of items that share a ticket: tickets with both, with either, and how far that is from chance (``lift``)."""
    baskets = sales.groupBy("ss_ticket_number").agg(F.sort_array(F.collect_set("ss_item_sk")).alias("items"))
    pairs = F.flatten(F.transform("items", lambda a, k: F.transform(F.slice("items", k + 2, F.size("items")), lambda b: F.struct(a.alias("item"), b.alias("other_item")))))
    both = baskets.select(F.inline(pairs)).groupBy("item", "other_item").agg(F.count("*").alias("tickets"))
    each = sales.select("ss_ticket_number", "ss_item_sk").distinct().groupBy("ss_item_sk").agg(F.count("*").alias("n"))
    count = lambda key, name: each.select(F.col("ss_item_sk").alias(key), F.col("n").alias(name))
    everything = sales.agg(F.count_distinct("ss_ticket_number")).scalar()
    lift = F.col("tickets") * everything / (F.col("item_tickets").cast("double") * F.col("other_tickets"))
    return both.join(count("item", "item_tickets"), "item").join(count("other_item", "other_tickets"), "other_item").select(
        "item", "other_item", "tickets", "item_tickets", "other_tickets", lift.alias("lift")
    )


def retail_items_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return items_bought_together(read_table(spark, folder, "store_sales"))


RETAIL_ITEMS_BOUGHT_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT ss_ticket_number AS t, ss_item_sk AS i FROM store_sales), n AS (SELECT i, count(*) AS n FROM s GROUP BY i),
p AS (SELECT a.i AS item, b.i AS other_item, count(*) AS tickets FROM s a JOIN s b ON a.t = b.t AND a.i < b.i GROUP BY ALL)
SELECT item, other_item, tickets, x.n AS item_tickets, y.n AS other_tickets, tickets * (SELECT count(DISTINCT t) FROM s) / (x.n * y.n) AS lift
FROM p JOIN n x ON item = x.i JOIN n y ON other_item = y.i
"""
