"""How likely customers are to buy again, learnt from how they went on half a year earlier.

A logistic regression learns from the newest half-year that is over: the sales before it describe
each customer, and the sales in it show who bought again. It is then applied to the customers as
they are on the day in question. Older half-years are left out, since the share of customers who
come back changes over time.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions import guarded_date
from dimforge.session import discard, stored

MONTHS_AHEAD = 6
# Sales are counted over so many months back, and over all time.
WINDOWS = [3, 6, 12, 24]
FEATURES = ["all_sales", *[f"sales_{w}" for w in WINDOWS], "rate", "since_last", "since_first"]


def customer_days(staged: DataFrame, day: Column) -> DataFrame:
    """Sales per customer and date before ``day``; later ones are never looked at."""
    sales = staged.where("sale_customer_id is not null").select("sale_customer_id", guarded_date("sale_date").alias("date"))
    return sales.where(F.col("date") < day).groupBy("sale_customer_id", "date").agg(F.count(F.lit(1)).alias("sales"))


def described_customers(days: DataFrame, at: Column) -> DataFrame:
    """Customers with a sale before the day ``at``: features of these sales, and ``bought``, 1 if another followed within half a year."""
    past = F.col("date") < at
    age = F.when(past, F.date_diff(at, F.col("date")))

    def sales(counted: Column) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col("sales"))), F.lit(0))

    grouped = days.groupBy("sale_customer_id").agg(
        sales(past).alias("all_sales"),
        *[sales(past & (F.col("date") >= F.add_months(at, -w))).alias(f"sales_{w}") for w in WINDOWS],
        F.min(age).alias("since_last"),
        F.max(age).alias("since_first"),
        F.max((~past & (F.col("date") < F.add_months(at, MONTHS_AHEAD))).cast("int")).alias("bought"),
    )
    # Sales a quarter; a customer's first quarter counts in full.
    rated = grouped.where("all_sales > 0").withColumn("rate", F.col("all_sales") * 90 / (F.col("since_first") + 90))
    return rated.select("sale_customer_id", "bought", *[F.log1p(f).alias(f) for f in FEATURES])


def buy_probabilities(staged: DataFrame, day: str) -> DataFrame:
    """sale_customer_id and buy_probability, from 0 to 1, for every customer with a sale before ``day``.

    Where nobody had bought more than half a year before, there is nothing to learn from, and everybody gets 0.5.
    """
    today = F.lit(day).cast("date")
    days = stored(customer_days(staged, today), "customer-days")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    earlier = stored(described_customers(days, F.add_months(today, -MONTHS_AHEAD)), "earlier-customers")
    now = described_customers(days, today)
    if earlier.isEmpty():
        return now.select("sale_customer_id", F.lit(0.5).alias("buy_probability"))
    model = LogisticRegression(labelCol="bought", regParam=0.01).fit(vectors.transform(earlier))
    discard(earlier)
    scored = model.transform(vectors.transform(now))
    return scored.select("sale_customer_id", vector_to_array("probability")[1].alias("buy_probability"))
