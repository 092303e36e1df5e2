"""Recommend products to users, learned from all users' views, carts and purchases."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.session import new_work_dir

# How much one event says about a user's interest.
INTEREST = {"page_view": 1.0, "add_to_cart": 3.0, "purchase": 5.0}


def interest(fact: DataFrame) -> DataFrame:
    """(user_key, product_key, weight): summed interest, growing ever slower with repeated events."""
    events = fact.where("user_key is not null and product_key is not null").where(F.col("event_type").isin(*INTEREST))
    weight = F.sum(F.coalesce(*[F.when(F.col("event_type") == t, w) for t, w in INTEREST.items()]))
    return events.groupBy("user_key", "product_key").agg(F.log1p(weight).cast("float").alias("weight"))


def recommend(fact: DataFrame, k: int = 10, rank: int = 4, rounds: int = 10, seed: int = 3) -> DataFrame:
    """(user_key, rank, product_key, score): up to ``k`` products that each user hasn't bought, best first.

    Users and products get ``rank`` factors each whose product predicts interest. A user gets
    fewer than ``k`` only if there are no more products they haven't bought. Without events the
    result is empty.
    """
    spark = fact.sparkSession
    folder = new_work_dir(spark, "recommendations")
    interest(fact).write.parquet(f"{folder}/interest")
    known = spark.read.parquet(f"{folder}/interest")
    bought = fact.where("event_type = 'purchase' and user_key is not null and product_key is not null")
    bought.select("user_key", "product_key").distinct().write.parquet(f"{folder}/bought")
    bought = spark.read.parquet(f"{folder}/bought")
    found = spark.createDataFrame([], "user_key int, rank int, product_key int, score float")
    products = known.select("product_key").distinct().count()
    if not products:
        return found
    model = ALS(rank=rank, maxIter=rounds, seed=seed, implicitPrefs=True, alpha=0.3, regParam=1.0,
                userCol="user_key", itemCol="product_key", ratingCol="weight").fit(known)

    # Enough for a user who has bought up to ``spare`` products; the few others come next.
    purchases = known.select("user_key").distinct().join(bought.groupBy("user_key").agg(F.count(F.lit(1)).alias("n")), "user_key", "left").fillna(0, ["n"])
    purchases.write.parquet(f"{folder}/purchases")
    purchases = spark.read.parquet(f"{folder}/purchases")
    most, done, spare = purchases.agg(F.max("n")).first()[0], -1, k
    while done < most:
        users = purchases.where((F.col("n") > done) & (F.col("n") <= spare)).select("user_key")
        best = model.recommendForUserSubset(users, min(k + spare, products)).select("user_key", F.inline("recommendations"))
        best = best.withColumnRenamed("rating", "score").join(bought, ["user_key", "product_key"], "left_anti")
        order = Window.partitionBy("user_key").orderBy(F.desc("score"), "product_key")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = found.unionByName(best)
        done, spare = spare, 4 * spare
    return found
