"""Appends whose number types differ from the stored ones."""

from __future__ import annotations

import pytest

from recordgate.sinks.store import DatasetStore


def test_integers_and_decimals_of_one_field_are_read_back_together(spark):
    store = DatasetStore(spark)
    dataset_id = store.create(spark.createDataFrame([("a", 1)], "k string, n bigint"), "numbers")
    receipt = store.append(spark.createDataFrame([("b", 2.5)], "k string, n double"), dataset_id)
    store.append(spark.createDataFrame([("c", 3)], "k string, n bigint"), dataset_id)
    assert {tuple(r) for r in store.read(dataset_id).collect()} == {("a", 1.0), ("b", 2.5), ("c", 3.0)}
    assert [r.n_records for r in receipt.collect()] == [1]


def test_a_conflict_of_types_raises_and_writes_nothing(spark):
    store = DatasetStore(spark)
    dataset_id = store.create(spark.createDataFrame([("a", 1)], "k string, n bigint"), "numbers")
    with pytest.raises(ValueError):
        store.append(spark.createDataFrame([("b", "x")], "k string, n string"), dataset_id)
    assert store.read(dataset_id).count() == 1
