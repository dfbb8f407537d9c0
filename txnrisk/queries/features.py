"""Jobs that build and inspect features: identity joins, group ratios, domains, encodings, pruning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import (ID_COL, LABEL_COL, TIME_COL, V0_COUNT_KEYS, V0_RATIO_KEYS, V0_RATIO_VALUES,
                             V1_CATEGORICAL_COLS, V1_DOMAIN_COLS)
from txnrisk.operators import groups, redundancy, rings
from txnrisk.operators.drift import population_stability
from txnrisk.operators.encoding import expand_domains, ordinal_encode, ordinal_fit, unseen_values
from txnrisk.operators.history import label_history
from txnrisk.operators.joins import enrich
from txnrisk.operators.profile import profile_columns, screen_columns
from txnrisk.operators.velocity import recent_activity
from txnrisk.plans import features as plans
from txnrisk.session import job_dir, materialize
from txnrisk.sources.tables import SPLITS, identity, read_raw, transactions

LABEL_DELAY = 30 * 86400  # seconds until a transaction is known to be fraud or not


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train transactions left-joined to their identity records."""
    joined = enrich(transactions(spark, data_dir, "train", TIME_COL, "TransactionAmt", "card1"),
                    identity(spark, data_dir, "train"),
                    flag_col="has_identity")
    return joined.select(ID_COL, TIME_COL, "TransactionAmt", "card1", "id_02", "DeviceType", "DeviceInfo",
                         "has_identity")


def v0_group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 group ratios and 3 group counts of feature set v0 on the joined train rows."""
    feats = groups.add_group_features(plans.joined_split(spark, data_dir, "train"), V0_RATIO_VALUES, V0_RATIO_KEYS,
                                      V0_COUNT_KEYS)
    names = [f"{v}_to_{kind}_{k}" for v in V0_RATIO_VALUES for kind in ("mean", "std") for k in V0_RATIO_KEYS]
    return feats.select(ID_COL, *names, *[f"{k}_count" for k in V0_COUNT_KEYS])


def amount_unusualness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train amount relative to its card's and its card network's mean and deviation."""
    return groups.amount_unusualness(transactions(spark, data_dir, "train", "TransactionAmt", "card1", "card4"))


def card_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card train activity: size, amount mean and deviation, frauds, fraud rate, time span."""
    return groups.card_activity(transactions(spark, data_dir, "train", "card1", "TransactionAmt", "isFraud", TIME_COL))


def top_amount_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 train transactions with the largest amount relative to their card's mean."""
    return groups.top_ratio_to_group_mean(transactions(spark, data_dir, "train", "card1", "TransactionAmt"), 100)


def email_domain_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer and recipient mail domains split at the first dot, per split and transaction."""
    return _union(expand_domains(transactions(spark, data_dir, s, *V1_DOMAIN_COLS))
                  .select(F.lit(s).alias("split"), ID_COL, "P_emaildomain_first", "P_emaildomain_rest",
                          "R_emaildomain_first", "R_emaildomain_rest") for s in SPLITS)


_V1_SOURCES = (TIME_COL, "ProductCD", "card4", "card6", *V1_DOMAIN_COLS)


def _v1_split(spark, data_dir, split):
    return expand_domains(transactions(spark, data_dir, split, *_V1_SOURCES), V1_DOMAIN_COLS)


def _v1_deliveries(spark, data_dir, split):
    """The same columns with repeated deliveries, for what these do not change."""
    return expand_domains(read_raw(spark, data_dir, f"{split}_transaction").select(ID_COL, *_V1_SOURCES), V1_DOMAIN_COLS)


def ordinal_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-appearance codes of the seven v1 categorical columns, fitted on train."""
    return ordinal_fit(_v1_deliveries(spark, data_dir, "train"), V1_CATEGORICAL_COLS)


def encode_test_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test transactions' seven v1 categorical columns coded with the train dictionary."""
    dictionary = ordinal_fit(_v1_deliveries(spark, data_dir, "train"), V1_CATEGORICAL_COLS)
    test = _v1_split(spark, data_dir, "test").select(ID_COL, *V1_CATEGORICAL_COLS)
    return ordinal_encode(test, dictionary, V1_CATEGORICAL_COLS)


def unseen_test_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical values found in test but never in train, with their test transaction counts."""
    return unseen_values(_v1_deliveries(spark, data_dir, "train"), _v1_split(spark, data_dir, "test"),
                         V1_CATEGORICAL_COLS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share, top-value share and distinct count of every joined column, per split."""
    return _union(profile_columns(plans.joined_split(spark, data_dir, s))
                  .select(F.lit(s).alias("split"), "column_name", "row_count", "null_fraction", "top_share",
                          "distinct_count") for s in SPLITS)


def uninformative_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mostly-null, near-constant and single-valued columns of the joined train table."""
    return screen_columns(plans.joined_split(spark, data_dir, "train"))


def v0_prune_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns removed from feature set v0 and why."""
    plan = plans.prune_plan({s: plans.v0_inputs(spark, data_dir, s) for s in SPLITS})
    return plan.select("column_name", "flagged_train", "flagged_test", "listed")


def train_test_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined columns with at most one distinct value in train or in test."""
    prof = {s: screen_columns(plans.joined_split(spark, data_dir, s))
            .select("column_name", F.col("one_value").alias(f"one_value_{s}")) for s in SPLITS}
    both = prof["train"].join(prof["test"], "column_name", "inner")
    return both.where(F.col("one_value_train") | F.col("one_value_test"))


def build_features_v0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feature set v0 for both splits; returns the written columns and their positions."""
    fs = plans.build_features_v0(spark, data_dir, job_dir(spark, "features_v0", data_dir))
    rows = [(s, c, i) for s, df in fs.tables.items() for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, "split string, column_name string, position int")


def build_features_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feature set v1 and its category dictionary; returns both splits' rows."""
    fs = plans.build_features_v1(spark, data_dir, job_dir(spark, "features_v1", data_dir))
    return _union(df.select(F.lit(s).alias("split"), *plans.V1_OUTPUT_COLS) for s, df in fs.tables.items())


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's card activity over the preceding 1, 7 and 30 days, per split."""
    return _union(recent_activity(transactions(spark, data_dir, s, TIME_COL, "TransactionAmt", "card1"))
                  .select(F.lit(s).alias("split"), "*") for s in SPLITS)


def drift_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of the joined tables shifts between train and test."""
    return population_stability(*(plans.joined_split(spark, data_dir, s) for s in SPLITS))


def fraud_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past fraud rate of each transaction's card and payer mail domain, from labels known by then, per split."""
    labelled = transactions(spark, data_dir, "train", TIME_COL, "card1", "P_emaildomain", LABEL_COL)
    rows = _union(transactions(spark, data_dir, s, TIME_COL, "card1", "P_emaildomain").select(F.lit(s).alias("split"), "*")
                  for s in SPLITS)
    for key in ("card1", "P_emaildomain"):
        rows = label_history(rows, labelled, key, LABEL_DELAY)
    return rows.drop(TIME_COL, "card1", "P_emaildomain")


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards connected by frauds from the same device and billing region, with the size and losses of their ring."""
    return rings.fraud_rings(transactions(spark, data_dir, "train", "card1", "addr1", "TransactionAmt", LABEL_COL),
                             identity(spark, data_dir, "train"))


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of the joined train table that another column makes unnecessary."""
    return redundancy.redundant_columns(materialize(plans.joined_split(spark, data_dir, "train")))
