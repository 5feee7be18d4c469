"""Record ids whose binary string order follows the write order.

An id is ``u`` + the upload instant as ``yyyyMMddHHmmssSSSSSS`` + ``-`` +
the file id shifted to be non-negative and zero-padded to 20 digits + ``-``
+ the line number zero-padded to 10 digits.  Every part has a fixed width,
so comparing ids as strings compares ``(uploaded_at, file_id, line_no)``:
a reader holding a cursor finds later writes after it.  Ids depend only on
the input, so a rerun (or a recomputed task) gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 9223372036854775808  # 2**63: maps any bigint to a non-negative number


def ordered_record_id(uploaded_at: str, file_id: str, line_no: str) -> Column:
    shifted = (F.col(file_id).cast("decimal(20,0)") + F.lit(str(_SHIFT)).cast("decimal(20,0)")).cast("string")
    return F.concat(
        F.lit("u"),
        F.date_format(F.col(uploaded_at), "yyyyMMddHHmmssSSSSSS"),
        F.lit("-"),
        F.lpad(shifted, 20, "0"),
        F.lit("-"),
        F.lpad(F.col(line_no).cast("string"), 10, "0"),
    )


def uuid_from(*cols: Column) -> Column:
    """A UUID-shaped id derived from the given values (stable across reruns)."""
    h = F.sha2(F.concat_ws("\u0001", *[c.cast("string") for c in cols]), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def with_record_ids(df, write_started, key: str | None = None, id_col: str = "record_id"):
    """Give records of one write an id whose order follows the write order.

    ``write_started`` (a ``datetime``) makes the fixed-width prefix, so ids of
    a later write sort after those of earlier writes.  With ``key`` (a
    unique field) the suffix is its SHA-256, stable across reruns; otherwise
    it is the zero-padded ``monotonically_increasing_id``, fixed once written.
    """
    prefix = "w" + write_started.strftime("%Y%m%d%H%M%S%f") + "-"
    if key is not None:
        suffix = F.sha2(F.col(key).cast("string"), 256)
    else:
        suffix = F.lpad(F.monotonically_increasing_id().cast("string"), 20, "0")
    return df.withColumn(id_col, F.concat(F.lit(prefix), suffix))
