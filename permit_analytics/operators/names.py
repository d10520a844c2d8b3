"""Company names that mean the same company, found by the trigrams they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Names match if they share this part of their different trigrams.
SAME_NAME = 0.8


def plain_name(name: str) -> Column:
    """Lower case, with one space for everything between letters and digits."""
    return F.trim(F.regexp_replace(F.lower(F.col(name)), r"[^\p{L}\p{Nd}]+", " "))


def trigrams(plain: str) -> Column:
    padded = F.concat(F.lit(" "), F.col(plain), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, 3)))


def _rarest(names: DataFrame, frequency: DataFrame) -> DataFrame:
    """The trigrams of each name of which a matching name must have one: its rarest few."""
    rare = Window.partitionBy("plain").orderBy("names", "gram")
    needed = F.col("size") - F.ceil(F.col("size") * SAME_NAME - 1e-9) + 1
    return (names.select("plain", F.size("grams").alias("size"), F.explode("grams").alias("gram")).join(frequency, "gram")
            .withColumn("place", F.row_number().over(rare)).where(F.col("place") <= needed).select("gram", "plain", "size"))


def match_names(listings: DataFrame, licenses: DataFrame) -> DataFrame:
    """The licence whose business name is most like each listing's name, the smallest of several, if any is alike.

    Different names are compared once, however often they occur, and only those that share one of their rarest trigrams.
    """
    wanted = listings.withColumn("plain", plain_name("name"))
    offered = licenses.select("license_no", plain_name("business_name").alias("plain")).where("plain != ''")
    sides = [rows.where("plain != ''").select("plain").distinct().withColumn("grams", trigrams("plain"))
             for rows in (wanted, offered)]
    frequency = (sides[0].unionByName(sides[1]).select(F.explode("grams").alias("gram"))
                 .groupBy("gram").agg(F.count(F.lit(1)).alias("names")))
    left, right = (_rarest(side, frequency) for side in sides)
    pairs = left.join(right.select("gram", F.col("plain").alias("other"), F.col("size").alias("other_size")), "gram").where(
        F.least("size", "other_size") >= F.greatest("size", "other_size") * SAME_NAME - 1e-9).select(
        "plain", "other").distinct()
    compared = pairs.join(sides[0], "plain").join(
        sides[1].select(F.col("plain").alias("other"), F.col("grams").alias("other_grams")), "other")
    shared = F.size(F.array_intersect("grams", "other_grams"))
    alike = compared.select("plain", "other", (shared / (F.size("grams") + F.size("other_grams") - shared)).alias(
        "similarity")).where(F.col("similarity") >= SAME_NAME)
    found = (alike.join(offered.select("license_no", F.col("plain").alias("other")).distinct(), "other")
             .groupBy("plain", "similarity").agg(F.min("license_no").alias("license_no"),
                                                 F.count_distinct("license_no").alias("candidates"))
             .groupBy("plain").agg(F.max(F.struct("similarity", "license_no", "candidates")).alias("best")))
    return wanted.join(found, "plain", "left").select(
        "listing_no", "name", "link", "best.license_no", "best.similarity",
        F.coalesce("best.candidates", F.lit(0).cast("bigint")).alias("candidates"))
