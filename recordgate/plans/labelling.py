"""Labelling jobs: label stored records from dataset settings and write
labelled copies as new datasets."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.functions import labels as L
from recordgate.operators import access as A
from recordgate.operators.catalogue import records_named
from recordgate.operators.ids import with_record_ids
from recordgate.operators.labelling import (
    SIMPLE,
    label_from_catalogue,
    label_from_fields,
    value_map,
)
from recordgate.session import absent, run_folder
from recordgate.sinks.store import DatasetStore
from recordgate.sources import tables as T


def apply_dataset_label_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Label every credit and pet record from its dataset's catalogue settings.

    One write, partitioned by dataset and by ``kept``: each dataset's kept
    records with their label form the labelled dataset, the ``kept=false``
    folders report the dropped records.  Returns ``(record_id, dataset_id,
    kept, label)`` for every input record, read back from that write.
    """
    catalogue = T.datasets(spark, folder)
    credits = T.film_credits(spark, folder, spread_rows=True)
    pets = T.pet_records(spark, folder, spread_rows=True)
    credit_out = label_from_catalogue(credits, catalogue, value_map(T.CREDIT_USER_FIELDS))
    pet_out = label_from_catalogue(pets, catalogue, value_map(T.PET_USER_FIELDS))
    both = credit_out.unionByName(pet_out, allowMissingColumns=True)
    path = run_folder(spark, "labelled-datasets")
    both.write.partitionBy("dataset_id", "kept").parquet(path)
    written = spark.read.parquet(path)
    return written.select("record_id", "dataset_id", F.col("kept").cast("boolean").alias("kept"), "label")


def label_constant_copy(spark: SparkSession, folder: str, dataset_name: str = "pets constant") -> DataFrame:
    """Copy a dataset, every record labelled with the dataset's constant label.

    The record's own ``label`` field is kept unchanged as ``label_field``.
    """
    catalogue = T.datasets(spark, folder)
    pets = records_named(T.pet_records(spark, folder), catalogue, dataset_name).withColumnRenamed("label", "label_field")
    values = F.create_map(
        *[x for f in T.PET_USER_FIELDS for x in (F.lit(f), F.col("label_field" if f == "label" else f).cast("string"))]
    )
    labelled = label_from_catalogue(pets, catalogue, values).where("kept").drop("kept")
    store = DatasetStore(spark)
    new_id = store.create(labelled, f"{dataset_name} (copy)")
    return store.read(new_id).select("record_id", "label", "pet", "label_field")


def label_multi_field_copy(spark: SparkSession, folder: str, dataset_name: str = "Film credits archive") -> DataFrame:
    """Relabel a credits dataset from its catalogue settings (several fields
    joined by AND, missing parts replaced) and write it as a new dataset."""
    catalogue = T.datasets(spark, folder)
    credits = records_named(T.film_credits(spark, folder), catalogue, dataset_name).drop("security_label")
    labelled = label_from_catalogue(credits, catalogue, value_map(T.CREDIT_USER_FIELDS)).where("kept")
    store = DatasetStore(spark)
    new_id = store.create(labelled.drop("kept"), f"{dataset_name} (relabelled)")
    return store.read(new_id).select("record_id", "label")


def spark_pet_count_job(spark: SparkSession, folder: str, dataset_name: str = "pet-count-records") -> DataFrame:
    """Count the pet dataset's records per raw pet value; save the counts as a
    new dataset and a copy of the source labelled by its ``label`` field
    (one attribute; blank labels dropped) as a second; record the copy's
    attributes that no principal holds yet.  Returns the saved counts."""
    catalogue = T.datasets(spark, folder)
    pets = records_named(T.pet_records(spark, folder), catalogue, dataset_name)
    store = DatasetStore(spark)
    counts = pets.groupBy("pet").agg(F.count(F.lit(1)).alias("count"))
    counts_id = store.create(counts, "spark-count-test")
    copy = label_from_fields(pets, ["label"], parser=SIMPLE, policy="drop")
    copy_id = store.create(copy, "spark-count-test-labelled")
    record_new_attributes(spark, store.read(copy_id), T.principals(spark, folder), "_label")
    return store.read(counts_id).select("pet", "count")


def record_new_attributes(spark: SparkSession, records: DataFrame, principals: DataFrame, label_col: str) -> DataFrame:
    """Append to the store's attribute list the attributes of ``records``'
    labels that no principal holds and that are not listed yet."""
    store_root = DatasetStore(spark).root.rsplit("/", 1)[0]
    path = f"{store_root}/attributes"
    held = A.principal_attributes(principals).select("attribute")
    used = records.select(F.explode(L.attributes(label_col)).alias("attribute")).distinct()
    fresh = used.join(held, "attribute", "left_anti")
    try:
        known = spark.read.parquet(path).select("attribute")
        fresh = fresh.join(known, "attribute", "left_anti")
    except AnalysisException as error:
        if not absent(error):
            raise
    fresh.withColumn("first_seen_at", F.localtimestamp()).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def labelled_append(
    spark: SparkSession,
    df: DataFrame,
    dataset_id: str,
    fields: list[str] | None,
    parser: str | None,
    policy: str = "ignore",
    replacement: str | None = None,
    constant: str | None = None,
    batch_size: int | None = None,
    key: str | None = None,
    principals: DataFrame | None = None,
) -> DataFrame:
    """Label records and append them to an existing dataset of the store.

    Records without a ``record_id`` get one (:func:`with_record_ids`); the
    label goes to ``_label``.  With ``principals``, attributes of the new
    labels that nobody holds are recorded.  Returns the write receipt.
    """
    labelled = label_from_fields(df, fields, parser, policy, replacement, constant)
    if "record_id" not in labelled.columns:
        labelled = with_record_ids(labelled, _now(), key)
    store = DatasetStore(spark)
    receipt = store.append(labelled, dataset_id, batch_size)
    if principals is not None:
        record_new_attributes(spark, labelled, principals, "_label")
    return receipt


def labelled_copy(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    fields: list[str] | None,
    parser: str | None,
    policy: str = "ignore",
    replacement: str | None = None,
    constant: str | None = None,
    key: str | None = None,
) -> str:
    """Write records as a new labelled dataset; returns its fresh id."""
    labelled = label_from_fields(df, fields, parser, policy, replacement, constant)
    if "record_id" not in labelled.columns:
        labelled = with_record_ids(labelled, _now(), key)
    return DatasetStore(spark).create(labelled, name)


def label_expression_product(spark: SparkSession, folder: str) -> DataFrame:
    """One record for each film, labelled so that exactly the readers who may see
    all of its credits may see it.

    The label is null if one credit is open to nobody, empty if all are open to
    everybody. Credits are reduced to their distinct labels first, so that the work
    follows the labels of a film, not its records. The records are written as a new dataset.
    """
    credits = T.film_credits(spark, folder).where(F.col("film_code").isNotNull())
    label = L.canonical("security_label")
    per_code = credits.groupBy("dataset_id", "film_code", "actor_code", label.alias("label")).agg(F.count(F.lit(1)).alias("n"))
    films = per_code.groupBy("dataset_id", "film_code").agg(
        F.sum("n").alias("credits"),
        F.count_distinct("actor_code").alias("performers"),
        F.collect_set("label").alias("labels"),
        F.bool_or(F.col("label").isNull()).alias("closed"),
    )
    labelled = films.select("dataset_id", "film_code", "credits", "performers", F.when(~F.col("closed"), L.product("labels")).alias("label"))
    store = DatasetStore(spark)
    return store.read(store.create(labelled, "film records"))
