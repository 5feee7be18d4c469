"""How far the sources of a language differ from each other in their words.

A translate table lowers letters and blanks separators in one pass over a text's
bytes; splitting and a counter per document give its term frequencies. Spark adds
them up per source and compares sources by a chi-square-like divergence of their
smoothed term shares, in whole billionths, so that results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordgate.llm.common import stored
from recordgate.sources.tables import table

#: Letters A-Z become lower case; other ASCII bytes than letters become blanks.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
UNIT = 1_000_000_000
#: Distinct terms that a task counts before it hands them on.
HELD_TERMS = 300_000
#: Shares (sources times terms) that a task compares at once.
CELLS = 200_000


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of each term and documents that hold it.

    Null text, language and source count as empty. Every language and source that
    occurs has a row with an empty term and no occurrences.
    """
    schema = "lang string, source string, term binary, n bigint, documents bigint"

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms: dict[tuple[str, str], Counter] = defaultdict(Counter)
        documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def handed_on() -> pa.RecordBatch:
            rows = [(*group, term, n, documents[group][term]) for group, found in terms.items() for term, n in found.items()]
            rows += [(*group, b"", 0, 0) for group in terms]
            terms.clear()
            documents.clear()
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "term", "n", "documents"])

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = Counter(text.encode().translate(TERM_BYTES).split())
                known = len(terms[lang, source])
                terms[lang, source].update(found)
                documents[lang, source].update(found.keys())
                held += len(terms[lang, source]) - known
                if held > HELD_TERMS:
                    yield handed_on()
                    held = 0
        yield handed_on()

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = texts.mapInArrow(counted, schema).groupBy("lang", "source", "term")
    return found.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).withColumn("term", F.col("term").cast("string"))


def _share(count: Column, total: str) -> Column:
    """Smoothed share of a term, from 1, in billionths; ``total`` includes one for each kept term."""
    billionths = (count.cast("decimal(19,0)") + 1) * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", billionths, F.col(total).cast("decimal(19,0)"))


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compared(block: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every source from every other over the terms of one block.

    Rows without a term give each source's share of terms that it lacks.
    """
    lacking = block[block.term.isna()]
    names = pd.Index(lacking.source)
    terms, held = pd.factorize(block.term)[0], block.term.notna().to_numpy()
    shares = np.repeat(lacking.p.to_numpy()[:, None], terms.max() + 1, axis=1)
    shares[names.get_indexer(block.source[held]), terms[held]] = block.p[held]
    values = np.array([((own - shares) ** 2 // shares).sum(1) for own in shares])
    own, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": block.lang.iloc[0], "source": names[own], "item": names[other], "value": values[own, other]})


def divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source of ``docs``.

    Terms count if ``least_documents`` documents of the language hold them. Part
    ``pair`` has the divergence from each other source of the language, part
    ``term`` the ``top_terms`` terms that the source uses more than its language
    does, by their own divergence. Ranks start at 1 with the largest value; ties go by the item's bytes.

    Null text, language and source count as empty, repeated rows as documents of
    their own; other columns are ignored. A language without terms has pairs of value 0.
    """
    counts = stored(term_counts(docs), "source_terms")
    groups = counts.where("term = ''").select("lang", "source")
    kept = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    kept = kept.where(F.col("documents") >= least_documents).select("lang", "term", "lang_n")
    present = stored(counts.where("term != ''").select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "kept_terms")

    sizes = present.groupBy("lang", "source").agg(F.sum("n").alias("occurrences"))
    vocabulary = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept_terms"), F.sum("lang_n").alias("lang_occurrences"))
    languages = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(vocabulary, "lang", "left").na.fill(0)
    totals = stored(
        groups.join(sizes, ["lang", "source"], "left").na.fill(0).join(languages, "lang").select(
            "lang",
            "source",
            (F.col("occurrences") + F.col("kept_terms")).alias("total"),
            (F.col("lang_occurrences") + F.col("kept_terms")).alias("lang_total"),
            "kept_terms",
            F.ceil((F.col("kept_terms") + 1) * F.col("sources") / CELLS).cast("int").alias("blocks"),
        ),
        "source_totals",
    )
    shares = present.join(totals, ["lang", "source"]).withColumn("p", _share(F.col("n"), "total"))

    own = shares.withColumn("q", _share(F.col("lang_n"), "lang_total")).where("p > q")
    terms = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))

    lacking = totals.select(
        "lang",
        "source",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.lit(None).cast("string").alias("term"),
        F.when(F.col("kept_terms") > 0, _share(F.lit(0), "total")).otherwise(1).alias("p"),
    )
    held = shares.select("lang", "source", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "term", "p")
    blocks = lacking.unionByName(held).groupBy("lang", "block").applyInPandas(_compared, "lang string, source string, item string, value bigint")
    pairs = blocks.groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return terms.withColumn("rank", rank).where(F.col("rank") <= top_terms).unionByName(pairs.withColumn("rank", rank))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all documents, language by language."""
    return divergence(table(spark, folder, "documents"))
