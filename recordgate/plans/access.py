"""Access jobs: what readers see, which datasets principals reach, and
audits of labels, attributes and grants.

Every function takes ``(spark, folder)`` where ``folder`` holds the
platform tables, and returns a lazy DataFrame (jobs with a side output
write it first and return what they read back).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.functions import labels as L
from recordgate.operators import access as A
from recordgate.operators.catalogue import records_named
from recordgate.operators.joins import grid
from recordgate.operators.labelling import label_from_fields
from recordgate.sinks.store import write_table
from recordgate.sources import tables as T

# The reader used by the single-reader reports unless another is given.
DEFAULT_READER = ("pa4242001", "pa4242002", "RESTRICTED")
# Attributes of the reader in the labelled pet count example.
PET_READER = ("KA1", "RR 2", "GX:40")


def visible_credits(spark: SparkSession, folder: str, reader: Iterable[str] = DEFAULT_READER) -> DataFrame:
    """Credit records a reader may see, across all credit datasets."""
    credits = T.film_credits(spark, folder).select("record_id", "dataset_id", "security_label")
    return A.visible_records(credits, reader)


def visible_pet_counts(spark: SparkSession, folder: str, reader: Iterable[str] = PET_READER) -> DataFrame:
    """Label the ``pets labelled`` records by their label field (one attribute,
    records with a blank label dropped), keep what the reader sees and count
    per raw pet value.
    """
    pets = _pets_of(spark, folder, "pets labelled")
    labelled = label_from_fields(pets, ["label"], parser="simple-parser", policy="drop")
    visible = A.visible_records(labelled, reader, label_col="_label")
    return visible.groupBy("pet").agg(F.count(F.lit(1)).alias("count"))


def _pets_of(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return records_named(T.pet_records(spark, folder), T.datasets(spark, folder), name)


def _principal_dataset_pairs(active: DataFrame, catalogue: DataFrame, present: DataFrame) -> DataFrame:
    """Every active principal paired with every dataset present in the records.

    The product is the report's own shape (a row per pair, zero counts
    included).  It is built from the catalogue, whose size is checked before
    it is broadcast, and narrowed to the datasets present; ids present but
    missing from the catalogue (normally none) are added the same way.
    """
    known = catalogue.select("dataset_id")
    pairs = grid(active.select("principal_id"), known).join(present, "dataset_id", "left_semi")
    unknown = present.join(known, "dataset_id", "left_anti")
    return pairs.unionByName(active.select("principal_id").crossJoin(unknown))


def principal_visibility_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per active principal and credit dataset: records the principal's attributes let it see."""
    credits = T.film_credits(spark, folder).select("dataset_id", "security_label")
    active = A.active_principals(T.principals(spark, folder))
    counts = A.label_counts(credits, ["dataset_id"])
    labelled, open_ = A.visible_counts_by_principal(credits, A.principal_attributes(active), ["dataset_id"], counts=counts)
    pairs = _principal_dataset_pairs(active, T.datasets(spark, folder), counts.select("dataset_id").distinct())
    return (
        pairs.join(labelled, ["principal_id", "dataset_id"], "left")
        .join(open_, "dataset_id", "left")
        .select(
            "principal_id",
            "dataset_id",
            (F.coalesce("visible", F.lit(0)) + F.coalesce("open_records", F.lit(0))).cast("bigint").alias("visible_records"),
        )
    )


def hidden_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per credit dataset: records, and records no active principal can see."""
    credits = T.film_credits(spark, folder).select("dataset_id", "security_label")
    active = A.active_principals(T.principals(spark, folder))
    counts = A.label_counts(credits, ["dataset_id"])
    candidates = counts.where(~L.is_blank("label") & L.is_well_formed("label")).select("label").distinct()
    seen = A.principal_visible_labels(candidates, A.principal_attributes(active)).select("label").distinct()
    flagged = counts.join(seen.withColumn("seen", F.lit(True)), "label", "left")
    hidden = ~L.is_blank("label") & F.col("seen").isNull()
    hidden = F.when(F.col("label").isNull(), F.lit(True)).otherwise(hidden)
    return flagged.groupBy("dataset_id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.sum(F.when(hidden, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("hidden_records"),
    )


def effective_readable_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per active principal and dataset it may read through a group grant:
    the credit records its attributes also let it see (zero allowed)."""
    credits = T.film_credits(spark, folder).select("dataset_id", "security_label")
    active = A.active_principals(T.principals(spark, folder))
    counts = A.label_counts(credits, ["dataset_id"])
    reach = (
        A.principal_dataset_permissions(active, T.group_grants(spark, folder))
        .select("principal_id", "dataset_id")
        .distinct()
        .join(counts.select("dataset_id").distinct(), "dataset_id", "left_semi")
    )
    labelled, open_ = A.visible_counts_by_principal(credits, A.principal_attributes(active), ["dataset_id"], counts=counts)
    return (
        reach.join(labelled, ["principal_id", "dataset_id"], "left")
        .join(open_, "dataset_id", "left")
        .select(
            "principal_id",
            "dataset_id",
            (F.coalesce("visible", F.lit(0)) + F.coalesce("open_records", F.lit(0))).cast("bigint").alias("visible_records"),
        )
    )


def revoked_principal_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Revoked principals whose groups still reach datasets or whose attributes
    would still expose credit records."""
    principals = T.principals(spark, folder)
    revoked = principals.where(F.col("revoked_at").isNotNull())
    grants = T.group_grants(spark, folder).where(F.col("permission").isNotNull())
    known = T.datasets(spark, folder).select("dataset_id")
    reachable = (
        A.principal_groups(revoked)
        .join(grants.join(known, "dataset_id", "left_semi"), "group_name")
        .groupBy("principal_id")
        .agg(F.countDistinct("dataset_id").alias("reachable_datasets"))
    )
    credits = T.film_credits(spark, folder).select("security_label")
    labelled, open_ = A.visible_counts_by_principal(credits, A.principal_attributes(revoked), [])
    open_total = open_.select(F.coalesce(F.sum("open_records"), F.lit(0)).alias("open_records"))
    visible = labelled.groupBy("principal_id").agg(F.sum("visible").alias("visible"))
    out = (
        revoked.select("principal_id", "revoked_at")
        .join(reachable, "principal_id", "left")
        .join(visible, "principal_id", "left")
        .crossJoin(F.broadcast(open_total))
        .select(
            "principal_id",
            "revoked_at",
            F.coalesce("reachable_datasets", F.lit(0)).cast("bigint").alias("reachable_datasets"),
            (F.coalesce("visible", F.lit(0)) + F.col("open_records")).cast("bigint").alias("visible_credits"),
        )
    )
    return out.where((F.col("reachable_datasets") > 0) | (F.col("visible_credits") > 0))


def principal_dataset_access(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets each active principal reaches through its groups, with the permission."""
    active = A.active_principals(T.principals(spark, folder))
    known = T.datasets(spark, folder).select("dataset_id")
    return A.principal_dataset_permissions(active, T.group_grants(spark, folder)).join(known, "dataset_id", "left_semi").select(
        "principal_id", "dataset_id", "permission"
    )


def _used_attributes(credits: DataFrame) -> DataFrame:
    """(attribute, records): attributes of well-formed labels, with the records mentioning each."""
    counts = A.label_counts(credits, [])
    return (
        counts.select(F.explode(L.attributes("label")).alias("attribute"), "n")
        .groupBy("attribute")
        .agg(F.sum("n").cast("bigint").alias("records"))
    )


def attribute_holder_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute held or used: active holders and records whose labels mention it."""
    active = A.active_principals(T.principals(spark, folder))
    holders = A.principal_attributes(active).groupBy("attribute").agg(
        F.countDistinct("principal_id").alias("holders")
    )
    used = _used_attributes(T.film_credits(spark, folder).select("security_label"))
    return holders.join(used, "attribute", "full").select(
        "attribute",
        F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


def discover_new_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes used in stored labels that no principal (revoked included) holds."""
    held = A.principal_attributes(T.principals(spark, folder)).select("attribute").distinct()
    used = _used_attributes(T.film_credits(spark, folder).select("security_label"))
    return used.join(held, "attribute", "left_anti").select("attribute", "records")


def unused_principal_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """(principal, attribute) held by active principals but used by no stored label."""
    active = A.active_principals(T.principals(spark, folder))
    used = _used_attributes(T.film_credits(spark, folder).select("security_label")).select("attribute")
    return A.principal_attributes(active).join(used, "attribute", "left_anti").select("principal_id", "attribute")


def grant_hygiene_report(spark: SparkSession, folder: str) -> DataFrame:
    """Problem grant rows: exact repeats, unknown datasets, irregular permissions."""
    grants = T.group_grants(spark, folder)
    known = T.datasets(spark, folder).select("dataset_id", F.lit(True).alias("known"))
    cols = ["group_name", "dataset_id", "permission", "granted_at"]
    counted = grants.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).join(known, "dataset_id", "left")
    issues = F.array_compact(
        F.array(
            F.when(F.col("n") > 1, F.lit("duplicate")),
            F.when(F.col("known").isNull(), F.lit("unknown_dataset")),
            F.when(
                F.col("permission").isNull() | ~F.col("permission").isin("read", "write", "admin"),
                F.lit("bad_permission"),
            ),
        )
    )
    return counted.select("group_name", "dataset_id", "permission", F.explode(issues).alias("issue")).distinct()


def label_canonical_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's label in canonical form, and whether it is well formed."""
    credits = T.film_credits(spark, folder).select("record_id", "security_label")
    malformed = L.is_malformed("security_label")
    return credits.select(
        "record_id",
        F.when(F.coalesce(malformed, F.lit(True)), F.lit(None).cast("string"))
        .otherwise(L.canonical("security_label"))
        .alias("canonical_label"),
        (~F.coalesce(malformed, F.lit(False))).alias("is_valid"),
    )


def invalid_label_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside records with malformed labels: the quarantine table is written
    and returned; the clean records are written as the remaining dataset."""
    credits = T.film_credits(spark, folder)
    bad = F.coalesce(L.is_malformed("security_label"), F.lit(False))
    quarantined = write_table(
        spark, credits.where(bad).select("record_id", "dataset_id", "security_label"), "label-quarantine"
    )
    write_table(spark, credits.where(~bad), "label-quarantine-kept")
    return quarantined


def order_status_visible_counts(
    spark: SparkSession, folder: str, reader: Iterable[str] = ("1-URGENT", "4-NOT SPECIFIED")
) -> DataFrame:
    """Orders labelled by their priority (one attribute per record, blank
    priorities dropped), kept where the reader holds the priority, counted per
    order status: the label -> filter -> group count path on the order table."""
    orders = T.table(spark, folder, "orders").select("o_orderstatus", "o_orderpriority")
    labelled = label_from_fields(orders, ["o_orderpriority"], parser="simple-parser", policy="drop")
    visible = A.visible_records(labelled, reader, label_col="_label")
    return visible.groupBy("o_orderstatus").agg(F.count(F.lit(1)).alias("count"))


def principal_label_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per active principal and workspace: distinct labels it can read, and the records behind them."""
    credits = T.film_credits(spark, folder).select("dataset_id", F.trim("security_label").alias("label"))
    workspaces = T.datasets(spark, folder).select("dataset_id", "workspace_id")
    counts = write_table(
        spark,
        A.label_counts(credits, ["dataset_id"], "label")
        .join(workspaces, "dataset_id")
        .groupBy("workspace_id", "label")
        .agg(F.sum("n").alias("n")),
        "workspace-labels",
    )
    active = A.active_principals(T.principals(spark, folder))
    closed = counts.where(~L.is_blank("label"))
    seen = A.principal_visible_labels(closed.select("label").distinct(), A.principal_attributes(active))
    labelled = closed.join(seen, "label").select("principal_id", "workspace_id", "n")
    open_ = grid(active.select("principal_id"), counts.where(L.is_blank("label")).select("workspace_id", "n"))
    return labelled.unionByName(open_).groupBy("principal_id", "workspace_id").agg(
        F.count(F.lit(1)).alias("labels"), F.sum("n").alias("records")
    )


def request_access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Logged requests whose principal had no right to reach the dataset when it asked, with the reason."""
    principals = T.principals(spark, folder)
    grants = T.group_grants(spark, folder)
    usable = grants.where(F.lower(F.trim("permission")).isin(*A.VALID_PERMISSIONS))
    since = (
        A.principal_groups(principals)
        .join(usable, "group_name")
        .groupBy("principal_id", "dataset_id")
        .agg(F.min("granted_at").alias("granted_at"))
    )
    known = principals.select("principal_id", "revoked_at", F.lit(True).alias("known"))
    asked = T.query_requests(spark, folder).select("request_id", "principal_id", "dataset_id", "requested_at")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown"))
        .when(F.col("revoked_at") <= F.col("requested_at"), F.lit("revoked"))
        .when(F.col("granted_at").isNull() | (F.col("granted_at") > F.col("requested_at")), F.lit("no_grant"))
    )
    judged = asked.join(known, "principal_id", "left").join(since, ["principal_id", "dataset_id"], "left")
    return judged.select("request_id", "principal_id", "dataset_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def update_permission_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages whose sender may not see the record or may not write to its dataset."""
    principals = T.principals(spark, folder)
    credits = T.film_credits(spark, folder).select("record_id", "dataset_id", F.col("security_label").alias("label"))
    updates = T.record_updates(spark, folder).select("update_id", "record_id", "principal_id").dropDuplicates(["update_id"])
    sent = updates.join(credits, "record_id")
    known = principals.select("principal_id", F.lit(True).alias("known"))
    labels = sent.where(~L.is_blank("label")).select("label").distinct()
    seen = A.principal_visible_labels(labels, A.principal_attributes(principals)).withColumn("seen", F.lit(True))
    writable = (
        A.principal_dataset_permissions(principals, T.group_grants(spark, folder))
        .where(F.col("permission").isin("write", "admin"))
        .select("principal_id", "dataset_id", F.lit(True).alias("can_write"))
        .distinct()
    )
    rights = (
        sent.join(known, "principal_id", "left")
        .join(seen, ["principal_id", "label"], "left")
        .join(writable, ["principal_id", "dataset_id"], "left")
    )
    open_to_known = F.col("known").isNotNull() & F.coalesce(L.is_blank("label"), F.lit(False))
    return rights.select(
        "update_id",
        "record_id",
        "principal_id",
        (F.col("seen").isNotNull() | open_to_known).alias("can_see"),
        F.col("can_write").isNotNull().alias("can_write"),
    ).where(~(F.col("can_see") & F.col("can_write")))
