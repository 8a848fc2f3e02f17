"""Lasting ids: both dimensions against reference SQL, and ids over several runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotelake.operators import rekey
from quotelake.plans.rekey import REKEYED_ROWS_SQL, rekey_warehouse
from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_one_lasting_id_per_key(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    first = rekey_warehouse(spark, folder, scratch)
    assert_matches_sql(first.drop("id"), folder, REKEYED_ROWS_SQL, "rekey_warehouse")
    ids = {(r.casa, r.moneda, r.id) for r in first.collect()}
    assert len(ids) == len({i[:2] for i in ids}) == len({i[2] for i in ids})
    assert_same_rows(rows_of_spark(rekey_warehouse(spark, folder, scratch)), rows_of_spark(first))


def test_new_keys_get_new_ids_and_old_ones_stay(spark):
    def named(*rows):
        return spark.createDataFrame(rows, "id bigint, casa string, moneda string")
    nothing = spark.createDataFrame([], rekey.ID_MAP)
    before = rekey.extend_id_map(nothing, named((1, "Card", "USD"), (2, None, None)), named((7, " card ", "USD")))
    after = rekey.extend_id_map(before, named((1, "wholesale", "USD"), (3, "CARD", "USD")), named((2, None, "USD")))
    old, new = ({(r.old_id, r.old_casa, r.moneda): r.id for r in m.collect()} for m in (before, after))
    assert sorted(set(old.values())) == [1, 2] and old[1, "Card", "USD"] == old[7, " card ", "USD"]
    assert old.items() <= new.items() and new[3, "CARD", "USD"] == old[1, "Card", "USD"]
    assert {new[1, "wholesale", "USD"], new[2, None, "USD"]} == {3, 4}


def test_small_splits_give_the_same_history(spark, sf001):
    history = spark.read.parquet(f"{sf001}/dim_rates_history.parquet")
    ids = rekey.extend_id_map(spark.createDataFrame([], rekey.ID_MAP), history, history)
    whole, cut = (rekey.rekey_history(history, ids, rows) for rows in (2_000_000, 20))
    assert_same_rows(rows_of_spark(cut), rows_of_spark(whole))
    assert whole.where(F.col("fecha_fin") < F.col("fecha_inicio")).isEmpty()
