"""Who may see which records and reach which datasets.

Per-reader visibility for one known reader is a plain filter
(:func:`visible_records`).  For many readers at once (every principal),
evaluating the label of every record for every principal would multiply
the records by the principals.  Instead:

1. records are pre-aggregated to ``(group..., label) -> count`` (map-side
   partial aggregation absorbs hot labels);
2. each distinct well-formed label is exploded to ``(label, clause, attribute)``;
3. principals are exploded to ``(principal, attribute)``;
4. an equi-join on ``attribute`` and a count per ``(label, clause, principal)``
   tells which clauses a principal fully holds (count == clause size);
5. the per-label counts are joined back and summed per principal.

Work grows with distinct labels times the principals holding their
attributes, never with records times principals.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordgate.functions import labels as L

VALID_PERMISSIONS = ("read", "write", "admin")


def visible_records(df: DataFrame, reader: Iterable[str], label_col: str = "security_label") -> DataFrame:
    """Rows of ``df`` that a reader holding ``reader`` attributes may see.

    Null labels admit nobody; the explicit test reaches the Parquet scan.
    """
    return df.where(F.col(label_col).isNotNull() & L.visible_to(label_col, reader))


def active_principals(principals: DataFrame) -> DataFrame:
    return principals.where(F.col("revoked_at").isNull())


def principal_attributes(principals: DataFrame) -> DataFrame:
    """(principal_id, attribute): held attributes, trimmed, blanks dropped, distinct."""
    return principals.select(
        "principal_id", F.explode(L.normalised_attribute_list("attribute_names")).alias("attribute")
    ).distinct()


def principal_groups(principals: DataFrame) -> DataFrame:
    """(principal_id, group_name): group names exactly as stored, distinct."""
    return principals.select(
        "principal_id", F.explode(F.coalesce("group_names", F.array().cast("array<string>"))).alias("group_name")
    ).where(F.col("group_name").isNotNull()).distinct()


def label_clause_attributes(labels: DataFrame, label_col: str = "label") -> DataFrame:
    """(label, clause_no, attribute, clause_size) for each well-formed, non-blank label."""
    exploded = labels.select(
        F.col(label_col).alias("label"),
        F.posexplode(F.transform(L.clauses(label_col), lambda c: F.array_distinct(c))).alias("clause_no", "clause"),
    )
    return exploded.select(
        "label", "clause_no", F.size("clause").alias("clause_size"), F.explode("clause").alias("attribute")
    )


def principal_visible_labels(labels: DataFrame, holder_attributes: DataFrame, label_col: str = "label") -> DataFrame:
    """(label, principal_id) for every non-blank label a principal may see.

    ``labels`` holds distinct label texts; ``holder_attributes`` is
    ``(principal_id, attribute)`` as from :func:`principal_attributes`.
    Blank labels (open to all) are not listed; callers add them.
    """
    clause_attrs = label_clause_attributes(labels, label_col)
    hits = clause_attrs.join(holder_attributes, "attribute")
    satisfied = (
        hits.groupBy("label", "clause_no", "clause_size", "principal_id")
        .agg(F.count(F.lit(1)).alias("held"))
        .where(F.col("held") == F.col("clause_size"))
    )
    return satisfied.select("label", "principal_id").distinct()


def label_counts(records: DataFrame, by: Sequence[str], label_col: str = "security_label") -> DataFrame:
    """(by..., label, records) with map-side partial aggregation."""
    return records.groupBy(*by, F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def visible_counts_by_principal(
    records: DataFrame,
    holder_attributes: DataFrame,
    by: Sequence[str],
    label_col: str = "security_label",
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Visible record counts per principal and group, split in two parts.

    Returns ``(labelled, open_)``:

    * ``labelled``: (principal_id, by..., visible) from non-blank labels, only
      where the principal sees at least one record;
    * ``open_``: (by..., open_records) -- records with blank labels, which
      every principal sees.

    ``counts`` may pass :func:`label_counts` already computed by the caller.
    """
    counts = label_counts(records, by, label_col) if counts is None else counts
    open_ = counts.where(L.is_blank("label")).groupBy(*by).agg(F.sum("n").alias("open_records"))
    labelled = counts.where(~L.is_blank("label") & L.is_well_formed("label"))
    distinct_labels = labelled.select("label").distinct()
    seen = principal_visible_labels(distinct_labels, holder_attributes)
    per_principal = (
        labelled.join(seen, "label").groupBy("principal_id", *by).agg(F.sum("n").alias("visible"))
    )
    return per_principal, open_


def readable_grants(grants: DataFrame) -> DataFrame:
    """Grants with a usable permission: trimmed and lower-cased to read, write or admin."""
    permission = F.lower(F.trim("permission"))
    return grants.select("group_name", "dataset_id", permission.alias("permission")).where(
        permission.isin(*VALID_PERMISSIONS)
    )


def principal_dataset_permissions(principals: DataFrame, grants: DataFrame) -> DataFrame:
    """(principal_id, dataset_id, permission) reached through groups, exact group names."""
    return (
        principal_groups(principals)
        .join(readable_grants(grants), "group_name")
        .select("principal_id", "dataset_id", "permission")
        .distinct()
    )
