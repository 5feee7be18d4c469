"""What several text operators share: words, stored intermediate tables and
bounded training samples."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordgate.session import run_folder

#: Characters between two words in text split on white space.
BLANKS = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between runs of ``separators``; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def only_columns_of(docs: DataFrame, df: DataFrame) -> DataFrame:
    """``df`` with the columns of ``docs`` alone, whatever characters their names hold."""
    return df.select(*("`" + c.replace("`", "``") + "`" for c in docs.columns))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared store and read back.

    Cuts the lineage, survives lost executors, and gives Spark the true size,
    by which it picks join strategies.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, key: Column, bound: int) -> DataFrame:
    """About ``bound`` rows at most, picked by a hash of ``key``; all rows if there are no more."""
    total = df.count()
    if total <= bound:
        return df
    share = int(bound / total * 2**31)
    return df.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(2**31)) < share)
