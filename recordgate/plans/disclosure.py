"""Audits of what searches showed or hid: which attributes were missing most, and
what principals saw that has been closed to them since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordgate.functions import labels as L
from recordgate.operators import access as A
from recordgate.operators import changes as C
from recordgate.operators import search as S
from recordgate.operators.ordering import global_row_number
from recordgate.sources import tables as T


def _searches(spark: SparkSession, folder: str) -> DataFrame:
    return S.search_keys(T.query_requests(spark, folder).where(F.col("kind") == "search"))


def _matches(requests: DataFrame, credits: DataFrame) -> DataFrame:
    return S.record_matches(requests, credits.withColumnRenamed("security_label", "label"), S.INDEXED_CREDIT_FIELDS)


def missing_attributes(pairs: DataFrame, principals: DataFrame) -> DataFrame:
    """(principal_id, label, attribute): the attributes any one of which would open a label to a principal.

    ``pairs`` has distinct ``(principal_id, label)``; labels that the principal may
    see already, or that no single attribute opens, have no row.
    """
    clauses = A.label_clause_attributes(pairs.select("label").distinct())
    held = A.principal_attributes(principals).withColumn("held", F.lit(True))
    needed = pairs.join(clauses, "label").join(held, ["principal_id", "attribute"], "left")
    lacked = F.col("held").isNull()
    by_clause = needed.groupBy("principal_id", "label", "clause_no").agg(
        F.count(F.when(lacked, 1)).alias("missing"), F.max(F.when(lacked, F.col("attribute"))).alias("attribute")
    )
    closed = by_clause.groupBy("principal_id", "label").agg(
        F.min("missing").alias("least"), F.collect_set(F.when(F.col("missing") == 1, F.col("attribute"))).alias("attributes")
    )
    return closed.where("least = 1").select("principal_id", "label", F.explode("attributes").alias("attribute"))


def unheld_labels(labels: DataFrame, principals: DataFrame) -> DataFrame:
    """(label, attribute): the labels that ask for one attribute alone, which no principal holds."""
    clauses = A.label_clause_attributes(labels).groupBy("label").agg(F.count(F.lit(1)).alias("asked"), F.max("attribute").alias("attribute"))
    held = A.principal_attributes(principals).select("attribute").distinct()
    return clauses.where("asked = 1").select("label", "attribute").join(held, "attribute", "left_anti")


def alike_labels(labels: DataFrame, principals: DataFrame) -> DataFrame:
    """(label, like): one label, ``like``, for all that differ only in attributes which no principal holds.

    The n-th attribute of a label has the part of the n-th attribute of ``like``. Labels
    that are blank, null or malformed have no row.
    """
    held = A.principal_attributes(principals).select("attribute").distinct()
    unheld = A.label_clause_attributes(labels).join(held, "attribute", "left_anti").groupBy("label").agg(F.collect_set("attribute").alias("unheld"))
    known = labels.where(~L.is_blank("label") & L.is_well_formed("label")).join(unheld, "label", "left")
    unnamed = F.coalesce("unheld", F.array().cast("array<string>"))
    patterns = S.stored_matches(known.select("label", L.pattern("label", unnamed).alias("pattern")))
    return patterns.join(patterns.groupBy("pattern").agg(F.min("label").alias("like")), "pattern").select("label", "like")


def attribute_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute: the logged searches from which its absence alone hid a matching
    record, and who sent them.

    Every search that matches a record closed by one attribute that nobody holds lacks
    it, whoever asks: such searches are counted by their terms. Only other labels are
    compared with principals, and of those that differ only in attributes nobody holds,
    one for all. Principals are gathered as sets of bits, 64 to a number, so no step has
    a row for each principal and label.
    """
    requests, principals = _searches(spark, folder), T.principals(spark, folder)
    labels = S.stored_matches(_matches(requests, T.film_credits(spark, folder, spread_rows=True)).select("qkey", "label").distinct())
    unheld = S.stored_matches(unheld_labels(labels.select("label").distinct(), principals))
    by_all = S.stored_matches(labels.join(unheld, "label").select("qkey", "attribute").distinct())

    asking = S.stored_matches(requests.groupBy("qkey", "principal_id").agg(F.count(F.lit(1)).alias("requests")))
    numbered = S.stored_matches(global_row_number(asking.select("principal_id").distinct(), "principal_id", "no"))
    bits = [F.floor(F.col("no") / 64).alias("part"), F.expr("shiftleft(1L, cast(no % 64 as int))").alias("bits")]
    senders = asking.join(numbered, "principal_id").select("qkey", "requests", *bits)
    per_key = S.stored_matches(senders.groupBy("qkey", "part").agg(F.sum("requests").alias("requests"), F.bit_or("bits").alias("bits")))

    others = labels.join(unheld, "label", "left_anti")
    alike = S.stored_matches(alike_labels(others.select("label").distinct(), principals))
    asked = asking.join(others.join(alike, "label").select("qkey", F.col("like").alias("label")).distinct(), "qkey")
    missing = missing_attributes(asked.select("principal_id", "label").distinct(), principals).join(numbered, "principal_id")
    lacking_it = missing.select(F.col("label").alias("like"), F.col("attribute").alias("part_of"), *bits)
    lacking_it = lacking_it.groupBy("like", "part_of", "part").agg(F.bit_or("bits").alias("bits"))

    named = F.arrays_zip(L.attributes("label").alias("attribute"), L.attributes("like").alias("part_of"))
    closed = others.join(alike.select("label", "like", F.inline(named)), "label").select("qkey", "attribute", "like", "part_of").distinct()
    closed = closed.join(by_all, ["qkey", "attribute"], "left_anti").join(lacking_it, ["like", "part_of"])
    by_some = S.stored_matches(closed.groupBy("qkey", "attribute", "part").agg(F.bit_or("bits").alias("lacking")))
    sent = by_some.select("qkey", "part", "lacking").distinct().join(senders, ["qkey", "part"]).where(F.col("lacking").bitwiseAND(F.col("bits")) != 0)
    sent = sent.groupBy("qkey", "part", "lacking").agg(F.sum("requests").alias("requests"), F.bit_or("bits").alias("bits"))

    lacking = by_all.join(per_key, "qkey").unionByName(by_some.join(sent, ["qkey", "part", "lacking"]).drop("lacking"))
    sets = lacking.groupBy("attribute", "part").agg(F.sum("requests").alias("requests"), F.bit_or("bits").alias("bits"))
    return sets.groupBy("attribute").agg(F.sum("requests").alias("requests"), F.sum(F.bit_count("bits")).cast("bigint").alias("principals"))


def label_periods(records: DataFrame, relabels: DataFrame) -> DataFrame:
    """(record_id, then, since, until, last_label): the labels that each record of ``relabels`` has had, and when.

    ``since`` counts, ``until`` (null: for good) does not. No period begins before the record was written.
    """
    by_time = Window.partitionBy("record_id").orderBy(*C.ORDER)
    later = relabels.select("record_id", F.col("new_label").alias("then"), F.col("submitted_at").alias("since"), F.lead("submitted_at").over(by_time).alias("until"))
    changed = relabels.groupBy("record_id").agg(
        F.min("submitted_at").alias("until"), F.max_by("new_label", F.struct(*C.ORDER)).alias("last_label")
    )
    known = records.select("record_id", "written_at", F.col("security_label").alias("then")).join(changed, "record_id")
    first = known.select("record_id", "then", F.col("written_at").alias("since"), "until", "last_label")
    later = later.join(known.select("record_id", "written_at", "last_label"), "record_id").select(
        "record_id", "then", F.greatest("since", "written_at").alias("since"), "until", "last_label"
    )
    return first.unionByName(later).where("until IS NULL OR since < until")


def closed_to(changes: DataFrame, asking: DataFrame, principals: DataFrame) -> DataFrame:
    """(then, last_label, principal_id): who could see a record under one label, and not under the other."""
    labels = changes.select(F.explode(F.array("then", "last_label")).alias("label")).distinct().where(L.is_well_formed("label"))
    open_to = S.stored_matches(A.principal_visible_labels(labels, A.principal_attributes(principals)))
    changes = changes.where(~L.is_blank("last_label"))
    seen = changes.join(open_to.withColumnRenamed("label", "then"), "then").select("then", "last_label", "principal_id")
    seen = seen.unionByName(changes.where(L.is_blank("then")).crossJoin(asking).select("then", "last_label", "principal_id"))
    return seen.join(open_to.withColumnRenamed("label", "last_label"), ["last_label", "principal_id"], "left_anti")


def past_disclosure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Records that a principal's searches matched while it could see them, and that
    their present label hides from it: when first, and by how many searches.

    Only records whose label a message has replaced can be among them, so only those
    are searched. A principal's equal searches meet a record once, with all their times.
    """
    credits, requests = T.film_credits(spark, folder), _searches(spark, folder)
    messages = C.valid_messages(T.record_updates(spark, folder), credits.select("record_id"))
    relabels = S.stored_matches(messages.where(F.col("new_label").isNotNull()).select("record_id", *C.ORDER, "new_label"))
    changed = S.stored_matches(credits.join(relabels.select("record_id").distinct(), "record_id", "left_semi"))
    periods = S.stored_matches(label_periods(changed, relabels))
    asked = requests.groupBy("qkey", "principal_id").agg(F.collect_list("requested_at").alias("times"))

    closed = S.stored_matches(closed_to(periods.select("then", "last_label").distinct(), requests.select("principal_id").distinct(), T.principals(spark, folder)))
    found = _matches(requests, changed).select("qkey", "record_id").join(periods, "record_id").join(closed, ["then", "last_label"])
    within = F.filter("times", lambda t: (t >= F.col("since")) & (F.col("until").isNull() | (t < F.col("until"))))
    dated = found.join(asked, ["qkey", "principal_id"]).select("principal_id", "record_id", within.alias("times")).where(F.size("times") > 0)
    return dated.groupBy("principal_id", "record_id").agg(
        F.min(F.array_min("times")).alias("first_seen_at"), F.sum(F.size("times")).alias("requests")
    )
