"""Helpers that the text operators share."""

import pytest

from txnrisk.llm.text import join_uneven


@pytest.mark.parametrize("how", ["inner", "left"])
def test_frequent_keys_join_like_others(spark, how):
    values = ["a"] * 50 + ["b"] * 20 + ["c", "d", "e", None]
    rows = spark.createDataFrame(list(enumerate(values)), "at int, key string")
    keys = spark.createDataFrame([(k, values.count(k), k * 2) for k in "abcd"] + [("z", 0, "zz")],
                                 "key string, times long, found string")
    plain = rows.join(keys.drop("times"), "key", how)
    joined = join_uneven(rows, keys, ["key"], "times", len(values), how, most=5)
    assert joined.columns == plain.columns
    assert sorted(joined.collect(), key=str) == sorted(plain.collect(), key=str)
    assert join_uneven(rows.limit(0), keys.limit(0), ["key"], "times", 0, how).count() == 0
