"""The records that logged SQL requests return, page by page.

Requests that compare one text field with a value are answered together, by one
join of all distinct conditions with the records, however many there are. Any
other statement runs through Spark SQL on its own, over the records that its
askers may see.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.functions import labels as L
from recordgate.operators import access as A
from recordgate.operators import search as S
from recordgate.plans.search import SQL_PAGE, dataset_view, equality_requests, first_hits, furthest_hit, pages, shape_parses, shared_pages, sole_table, statement_shape
from recordgate.sinks.store import write_table
from recordgate.sources import tables as T

RETURNED_COLUMNS = ["record_id", "security_label", *T.CREDIT_USER_FIELDS]


def equality_matches(requests: DataFrame, records: DataFrame) -> DataFrame:
    """(qkey, record_id, label): the records that hold ``value`` in text ``field``.

    ``requests`` has ``qkey``, ``dataset_id``, ``field`` (in lower case) and ``value``.
    """
    texts = [f.name for f in records.schema.fields if f.dataType.simpleString() == "string"]
    wanted = requests.select("qkey", "dataset_id", "field", "value").distinct()
    used = {r.field for r in wanted.select("field").distinct().collect()}
    cells = F.array(*(F.struct(F.lit(t.lower()).alias("field"), F.col(t).alias("value")) for t in texts if t.lower() in used))
    if not used:
        return records.sparkSession.createDataFrame([], "qkey string, record_id string, label string")
    held = records.select("dataset_id", "record_id", F.col("security_label").alias("label"), F.inline(cells))
    return held.join(wanted, ["dataset_id", "field", "value"]).select("qkey", "record_id", "label")


def statement_records(requests: DataFrame, records: DataFrame, principals: DataFrame) -> DataFrame:
    """(qkey, principal_id, record_id): the whole records that other statements return.

    A statement runs once per set of attributes that its askers hold; what it returns
    counts as whole records if it has all columns of ``records``. Texts that are no
    query of the request's dataset, or that Spark rejects, return nothing.
    """
    spark = records.sparkSession
    shaped = requests.withColumn("shape", statement_shape())
    parsing = [r.shape for r in shaped.select("shape").distinct().collect() if shape_parses(spark, r.shape)]
    asked = shaped.where(F.col("shape").isin(parsing)) if parsing else shaped.limit(0)
    held = principals.select("principal_id", F.array_sort(L.normalised_attribute_list("attribute_names")).alias("held"))
    nobody = F.array().cast("array<string>")
    keyed = asked.join(held, "principal_id", "left").withColumn("held", F.coalesce("held", nobody))
    found = spark.createDataFrame([], "qkey string, held array<string>, record_id string")
    for run in keyed.select("qkey", "dataset_id", "expression", "held").distinct().collect():
        if (sole_table(spark, run.expression) or "").lower() != run.dataset_id.lower():
            continue
        try:
            with dataset_view(A.visible_records(records, run.held), run.dataset_id):
                result = spark.sql(run.expression)
        except AnalysisException:
            continue
        if result.columns == records.columns:
            attributes = F.array(*(F.lit(a) for a in run.held)).cast("array<string>")
            found = found.unionByName(result.select(F.lit(run.qkey).alias("qkey"), attributes.alias("held"), "record_id"))
    return keyed.select("qkey", "principal_id", "held").distinct().join(found, ["qkey", "held"]).select("qkey", "principal_id", "record_id")


def sql_result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The page of records that each logged SQL request returns to its principal,
    in record id order, with internal fields.

    The table in a request must be the dataset it was sent to. Requests that are no
    valid query of that dataset return nothing.

    Principals that may see the same labels among a request's matches get the same
    records, so these are ranked once for all of them, and a page is joined with its
    records before it unfolds to the requests that ask for it.
    """
    credits, principals = T.film_credits(spark, folder), T.principals(spark, folder)
    qkey = F.concat_ws("\u0001", "dataset_id", "expression")
    requests = T.query_requests(spark, folder).where(F.col("kind") == "sql").withColumn("qkey", qkey)
    routed = write_table(spark, equality_requests(requests, requests.select("dataset_id").distinct(), credits), "sql-requests")
    joined = routed.where((F.col("route") == "join") & (F.col("target_dataset") == F.col("dataset_id")))
    furthest = furthest_hit(requests, SQL_PAGE)
    matches = S.within_reach(equality_matches(joined, credits), furthest)
    alike = S.alike_askers(joined, matches, principals)
    hits = S.visible_matches(alike.select("qkey", F.col("like").alias("principal_id")).distinct(), matches, principals)
    others = requests.join(routed.where("route != 'sql'"), "request_id", "left_anti")
    hits = hits.unionByName(statement_records(others, credits, principals)).distinct()
    asked = requests.join(alike, ["qkey", "principal_id"], "left").withColumn("principal_id", F.coalesce("like", "principal_id"))
    shared = S.stored_matches(shared_pages(asked, SQL_PAGE))
    read = shared.drop("request_id").withColumnRenamed("page", "request_id").distinct()
    page = pages(read, first_hits(hits, furthest, "record_id"), SQL_PAGE).select(F.col("request_id").alias("page"), "position", "record_id")
    # Pages are far narrower than the credits, which then need no sorting.
    records = credits.select(*RETURNED_COLUMNS).join(page.hint("shuffle_hash"), "record_id")
    return records.join(shared.select("request_id", "page"), "page").select("request_id", "position", *RETURNED_COLUMNS)
