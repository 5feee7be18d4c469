"""Dataset store writes and record-level operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordgate.operators import access as A
from recordgate.sinks.store import DatasetStore
from recordgate.sources import tables as T


def test_same_name_twice_gives_two_datasets(spark):
    store = DatasetStore(spark)
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    assert store.create(df, "twin") != store.create(df, "twin")


def test_append_receipt_counts_written_records(spark, odd):
    store = DatasetStore(spark)
    credits = T.film_credits(spark, odd)
    dataset_id = store.create(credits.limit(10), "receipts")
    receipt = store.append(credits, dataset_id, batch_size=1000)
    assert receipt.agg(F.sum("n_records")).first()[0] == credits.count()
    assert receipt.agg(F.max("n_records")).first()[0] <= 1000
    assert store.read(dataset_id).count() == credits.count() + 10


def test_labelled_copy_and_append(spark, odd):
    from recordgate.plans import labelling

    # Made-up records without ids: three credits, one with a blank code.
    rows = spark.createDataFrame(
        [("pa1", "Film A"), ("pa2", "Film B"), (" ", "Film C")], "actor_code string, film string"
    )
    dataset_id = labelling.labelled_copy(spark, rows, "copy", ["actor_code"], "simple-parser", policy="drop")
    store = DatasetStore(spark)
    first = store.read(dataset_id)
    assert sorted(r._label for r in first.collect()) == ["pa1", "pa2"]
    receipt = labelling.labelled_append(
        spark, rows, dataset_id, ["actor_code"], "simple-parser", policy="replace", replacement="RESTRICTED", key="film"
    )
    assert receipt.agg(F.sum("n_records")).first()[0] == 3
    after = store.read(dataset_id)
    ids = [r.record_id for r in after.collect()]
    assert len(set(ids)) == 5
    old = {r.record_id for r in first.collect()}
    assert min(i for i in ids if i not in old) > max(old)
