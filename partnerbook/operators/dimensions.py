"""Cleanups of dirty dimension values: state codes and the gold-tier flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerbook.functions import clean_code, gold_answer


def state_code_cleanup(states: DataFrame) -> DataFrame:
    """Trimmed, upper-cased state codes, whether each is two letters, and how many share it."""
    return (
        states.select("state_id", clean_code("state_code").alias("state_code"))
        .withColumn("is_valid", F.col("state_code").rlike("^[A-Z]{2}$"))
        .withColumn("same_code_ids", F.count(F.lit(1)).over(Window.partitionBy("state_code")))
    )


def customer_gold_status(customers: DataFrame) -> DataFrame:
    """One gold status per customer id from its rows' mixed flag encodings.

    Gold when any row says yes; not gold when none says yes and one says no; NULL when
    every row is unknown. ``conflicting`` marks customers whose rows say both.
    """
    answer = gold_answer("gold_flag")
    return (
        customers.select("customer_id", answer.alias("answer"))
        .groupBy("customer_id")
        .agg(
            F.bool_or(F.col("answer")).alias("any_yes"),
            F.bool_or(~F.col("answer")).alias("any_no"),
            F.count(F.lit(1)).alias("registrations"),
        )
        .select(
            "customer_id",
            F.when(F.col("any_yes"), F.lit(True)).when(F.col("any_no"), F.lit(False)).alias("gold"),
            "registrations",
            (F.coalesce("any_yes", F.lit(False)) & F.coalesce("any_no", F.lit(False))).alias("conflicting"),
        )
    )
