"""Laws of labelling, updates and visibility on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import normalise
from recordgate.operators import access as A
from recordgate.sources import tables as T


def test_hidden_rows_never_change_what_a_reader_sees(spark, odd):
    credits = T.film_credits(spark, odd).select("record_id", "dataset_id", "security_label")
    reader = ["pa4242001", "RESTRICTED"]
    # Extra rows made up for the test, labelled with attributes the reader lacks or malformed labels.
    hidden = spark.createDataFrame(
        [(f"zz{i}", "x", label) for i, label in enumerate(["pa4242002", "red&", "(pa4242001)", None, "pa4242001&q:1"])],
        "record_id string, dataset_id string, security_label string",
    )
    before = A.visible_records(credits, reader).collect()
    after = A.visible_records(credits.unionByName(hidden), reader).collect()
    assert normalise(before) == normalise(after)


def test_unlabelled_dataset_is_fully_visible(spark, odd):
    credits = T.film_credits(spark, odd)
    public = T.datasets(spark, odd).where("dataset_name = 'credits public'").select("dataset_id")
    records = credits.join(public, "dataset_id", "left_semi")
    assert records.count() > 0
    assert A.visible_records(records, []).count() == records.where("trim(security_label) = ''").count()


def test_pet_count_job_creates_two_datasets_and_records_new_attributes(spark, odd):
    from recordgate.plans import labelling
    from recordgate.sinks.store import DatasetStore

    store = DatasetStore(spark)
    before = {r.dataset_id for r in store.catalogue().collect()}
    labelling.spark_pet_count_job(spark, odd)
    labelling.spark_pet_count_job(spark, odd)
    made = store.catalogue().where(~F.col("dataset_id").isin(*before) if before else F.lit(True))
    names = sorted(r.dataset_name for r in made.collect())
    assert names.count("spark-count-test") == 2 and names.count("spark-count-test-labelled") == 2
    attributes = spark.read.parquet(store.root.rsplit("/", 1)[0] + "/attributes")
    held = {r.attribute for r in A.principal_attributes(T.principals(spark, odd)).collect()}
    listed = [r.attribute for r in attributes.collect()]
    assert len(listed) == len(set(listed)) and not (set(listed) & held)
