"""Feature-set jobs: v0 (group ratios and counts, pruned) and v1 (base columns, encoded categories).

Both keep the key, time and label, run per split on distinct transactions,
write each split as a new table version and log a content fingerprint beside
it.  Fitted state (the drop list, the category dictionary) is returned and
written explicitly, so a scoring job can reuse it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import (ID_COL, LABEL_COL, PROTECTED_COLS, TIME_COL, V0_COUNT_KEYS, V0_LISTED_CATEGORICALS,
                             V0_RATIO_KEYS, V0_RATIO_VALUES, V1_BASE_COLS, V1_CATEGORICAL_COLS, V1_DOMAIN_COLS)
from txnrisk.operators.encoding import expand_domains, ordinal_encode, ordinal_fit
from txnrisk.operators.groups import add_group_features
from txnrisk.operators.joins import enrich
from txnrisk.operators.profile import screen_columns
from txnrisk.operators.quality import table_fingerprint
from txnrisk.session import materialize
from txnrisk.sources.sinks import write_table
from txnrisk.sources.tables import SPLITS, identity, transactions


def joined_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Distinct transactions left-joined to the split's distinct identity records."""
    return enrich(transactions(spark, data_dir, split), identity(spark, data_dir, split))


def v0_inputs(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """The joined split with the 20 group ratios and 3 group counts appended (statistics within the split)."""
    return add_group_features(joined_split(spark, data_dir, split), V0_RATIO_VALUES, V0_RATIO_KEYS, V0_COUNT_KEYS)


def prune_plan(inputs: dict[str, DataFrame], listed=V0_LISTED_CATEGORICALS,
               protect=PROTECTED_COLS) -> DataFrame:
    """Columns removed from every split: listed, or flagged uninformative in any split.

    One row per removed column present in some split: flagged_<split> (false
    where absent) and listed.  Protected columns are never removed.
    """
    spark = next(iter(inputs.values())).sparkSession
    flagged = None
    for split, df in inputs.items():
        f = (screen_columns(df, protect=())
             .select("column_name", F.col("dropped").alias(f"flagged_{split}")))
        flagged = f if flagged is None else flagged.join(f, "column_name", "full_outer")
    listed_df = spark.createDataFrame([(c, True) for c in listed], "column_name string, listed boolean")
    present = [c for df in inputs.values() for c in df.columns]
    out = flagged.join(listed_df, "column_name", "full_outer").where(F.col("column_name").isin(present))
    out = out.select("column_name", *[F.coalesce(F.col(f"flagged_{s}"), F.lit(False)).alias(f"flagged_{s}")
                                      for s in inputs],
                     F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))
    any_flag = F.lit(False)
    for s in inputs:
        any_flag = any_flag | F.col(f"flagged_{s}")
    return out.where((F.col("listed") | any_flag) & ~F.col("column_name").isin(list(protect)))


@dataclass
class FeatureSet:
    """Written feature tables and what was fitted to make them."""
    tables: dict[str, DataFrame]
    paths: dict[str, str] = field(default_factory=dict)
    fingerprints: dict[str, str] = field(default_factory=dict)
    dropped: list[str] = field(default_factory=list)
    dictionary: DataFrame | None = None
    dictionary_path: str | None = None


def _write_with_fingerprint(df: DataFrame, out_dir: str, name: str) -> tuple[str, str]:
    path = write_table(df, f"{out_dir}/{name}")
    written = df.sparkSession.read.parquet(path)
    fp = table_fingerprint(written, name).first()["fingerprint"]
    write_table(written.sparkSession.createDataFrame([(name, path, fp)], "table string, path string, fingerprint string"),
                f"{out_dir}/{name}_fingerprint")
    return path, fp


def build_features_v0(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> FeatureSet:
    """Feature set v0 for train and test.

    Per split: join identity, append the group features, then drop from both
    splits the listed categoricals and every column flagged in either split.
    The drop list (column names only) is the one thing collected to the driver.
    The wide rows are stored once, for the screening of columns and for the tables.
    """
    inputs = {s: materialize(v0_inputs(spark, data_dir, s)) for s in SPLITS}
    plan = prune_plan(inputs)
    dropped = sorted(r["column_name"] for r in plan.select("column_name").collect())
    tables = {s: df.drop(*dropped) for s, df in inputs.items()}
    fs = FeatureSet(tables=tables, dropped=dropped)
    if out_dir:
        for s, df in tables.items():
            fs.paths[s], fs.fingerprints[s] = _write_with_fingerprint(df, out_dir, f"{s}_features_v0")
        fs.tables = {s: spark.read.parquet(p) for s, p in fs.paths.items()}
    return fs


def v1_base(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Feature set v1 columns before encoding (domains split), per split."""
    frames = {}
    for s in SPLITS:
        tx = transactions(spark, data_dir, s, TIME_COL, *V1_BASE_COLS, *([LABEL_COL] if s == "train" else []))
        label = F.col(LABEL_COL) if s == "train" else F.lit(None).cast("int").alias(LABEL_COL)
        frames[s] = expand_domains(tx.select(ID_COL, TIME_COL, *V1_BASE_COLS, label), V1_DOMAIN_COLS)
    return frames


def v1_frames(spark: SparkSession, data_dir: str, dictionary: DataFrame | None = None):
    """Feature set v1 frames for train and test, plus the dictionary (fitted on train unless given).

    A given dictionary is taken as stored (read from files); a fitted one is
    checkpointed once and shared by both splits, and so are the rows of train,
    which are de-duplicated once for the dictionary and the encoding.
    """
    frames = v1_base(spark, data_dir)
    if dictionary is None:
        frames["train"] = materialize(frames["train"])
        dictionary = materialize(ordinal_fit(frames["train"], V1_CATEGORICAL_COLS))
    encoded = {s: ordinal_encode(df, dictionary, V1_CATEGORICAL_COLS, stored=True) for s, df in frames.items()}
    return encoded, dictionary


V1_OUTPUT_COLS = [ID_COL, TIME_COL, "TransactionAmt", "ProductCD", "card1", "card2", "card3", "card4", "card5",
                  "card6", "addr1", "addr2", "dist1", "dist2", LABEL_COL, "P_emaildomain_first",
                  "P_emaildomain_rest", "R_emaildomain_first", "R_emaildomain_rest"]


def build_features_v1(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> FeatureSet:
    """Feature set v1: base columns, split domains, seven categoricals coded by first appearance in train."""
    if not out_dir:
        encoded, dictionary = v1_frames(spark, data_dir)
        return FeatureSet(tables={s: df.select(*V1_OUTPUT_COLS) for s, df in encoded.items()},
                          dictionary=dictionary)
    encoded, dictionary = v1_frames(spark, data_dir)
    fs = FeatureSet(tables={})
    fs.dictionary_path = write_table(dictionary, f"{out_dir}/v1_dictionary")
    fs.dictionary = spark.read.parquet(fs.dictionary_path)
    for s, df in encoded.items():
        fs.paths[s], fs.fingerprints[s] = _write_with_fingerprint(df.select(*V1_OUTPUT_COLS), out_dir,
                                                                  f"{s}_features_v1")
    fs.tables = {s: spark.read.parquet(p) for s, p in fs.paths.items()}
    return fs
