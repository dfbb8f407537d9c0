"""Groups of keys that share a place, directly or through other keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.components import connected_components


def rings(seen: DataFrame, key: str, place: Sequence[str]) -> DataFrame:
    """``key`` and ``ring``, the smallest key that it is connected with, for each key that shares a place with another.

    ``seen`` names the places of each key; rows with a null in any column match
    nothing.  Each key of a place is linked to the smallest one there, so a
    place with n keys adds n links however many pairs they form.
    """
    places = seen.select(F.col(key).alias("a"), *place).dropna().distinct()
    smallest = places.groupBy(*place).agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("keys")).where("keys > 1")
    links = places.join(smallest, list(place)).select("a", "b")
    return connected_components(links).select(F.col("node").alias(key), F.col("component").alias("ring"))


def fraud_rings(transactions: DataFrame, devices: DataFrame, id_col: str = "TransactionID") -> DataFrame:
    """Cards whose frauds came from the same device and billing region, with the size and the losses of their ring.

    ``transactions`` holds each transaction once, ``devices`` one row per
    transaction and identity record.  A missing amount adds nothing.
    """
    frauds = transactions.where((F.col("isFraud") == 1) & F.col("card1").isNotNull())
    seen = frauds.select(id_col, "card1", "addr1").join(devices.select(id_col, "DeviceInfo"), id_col)
    members = rings(seen, "card1", ["DeviceInfo", "addr1"])
    losses = frauds.groupBy("card1").agg(F.count(F.lit(1)).alias("frauds"), F.sum("TransactionAmt").alias("amount"))
    totals = members.join(losses, "card1").groupBy("ring").agg(
        F.count(F.lit(1)).alias("ring_cards"), F.sum("frauds").alias("ring_frauds"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("ring_amount"))
    return members.join(totals, "ring").select("card1", "ring", "ring_cards", "ring_frauds", "ring_amount")
