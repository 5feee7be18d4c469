"""Lines that recur across documents, found with a log-template tree.

The tree has a fixed depth: lines branch by their number of tokens and then by
their leading tokens, tokens with digits counting as one wildcard. Within a leaf a
line follows an earlier one if most of their words agree, place by place; the words
in which they differ are variable fields. A line that enough documents hold, with
those that follow it, is boilerplate: it stays in the first of them and is dropped
from the others. What is dropped always agrees with the line that stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.llm.common import stored
from recordgate.operators.changes import quoted
from recordgate.sources.tables import table

WILDCARD = "<*>"
LEAF = ["n_tokens", "lead"]
#: Documents from which on a line recurs, and those that suffice for one of more than LONG tokens.
DOCUMENTS, DOCUMENTS_OF_LONG, LONG = 3, 2, 50
#: Shorter lines do not count: both fewer tokens and fewer characters.
LEAST_TOKENS, LEAST_CHARACTERS = 3, 20
#: Words that two lines with variable fields must have in common.
LEAST_WORDS = 3


def _tokens(line: Column) -> Column:
    """``line`` without outer white space and with single spaces."""
    irregular = F.contains(line, F.lit("  ")) | (line != F.trim(line)) | F.contains(line, F.lit("\t")) | F.contains(line, F.lit("\r"))
    return F.when(irregular, F.trim(F.regexp_replace(line, r"\s+", " "))).otherwise(line)


def _leaves(docs: DataFrame, depth: int) -> DataFrame:
    """(doc_id, line_hash, tokens, n_tokens, lead): each row's distinct lines with their leaf of the tree."""
    lines = docs.select("doc_id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    split = lines.select("doc_id", F.xxhash64("line").alias("line_hash"), _tokens(F.col("line")).alias("tokens"))
    spaces = F.length("tokens") - F.length(F.replace("tokens", F.lit(" "), F.lit("")))
    start = F.substring_index("tokens", " ", depth)
    lead = F.when(start.rlike("[0-9]"), F.regexp_replace(start, r"[^ ]*[0-9][^ ]*", WILDCARD)).otherwise(start)
    worth = (F.col("n_tokens") >= LEAST_TOKENS) | (F.length("tokens") >= LEAST_CHARACTERS)
    return split.withColumns({"n_tokens": spaces + 1, "lead": F.xxhash64(lead)}).where(worth)


def _enough() -> Column:
    return F.when(F.col("n_tokens") > LONG, DOCUMENTS_OF_LONG).otherwise(DOCUMENTS)


def _alike(depth: int, likeness: float) -> Column:
    """Whether word hashes ``parts`` and ``head_parts`` agree; a null stands for a token with digits.

    Of the places after the leading tokens that hold a word in either line,
    ``likeness`` must hold the same one, and ``LEAST_WORDS`` of all places.
    """
    same = F.zip_with("parts", "head_parts", lambda a, b: F.when(a.isNotNull() | b.isNotNull(), F.coalesce(a == b, F.lit(False))))
    after = F.filter(F.slice(same, depth + 1, F.greatest(F.size("parts") - depth, F.lit(0))), lambda s: s.isNotNull())
    return (F.size(F.filter(after, lambda s: s)) >= F.size(after) * likeness) & (F.size(F.filter(same, lambda s: s)) >= LEAST_WORDS)


def _followed(lines: DataFrame, depth: int, likeness: float) -> DataFrame:
    """(line_hash, head): the earlier line that each line of ``lines`` follows.

    Lines that agree have neighbouring words in common. So each line is compared
    with the first line that has the same two words at the same places, for every
    place: work grows with the text, not with pairs of lines. A line followed by
    others follows none itself.
    """
    word = F.transform(F.split("tokens", " "), lambda t: F.when(~t.rlike("[0-9]"), F.xxhash64(t)))
    parts = stored(lines.select("line_hash", "rank", *LEAF, word.alias("parts")), "line_words")
    pairs = F.arrays_zip("parts", F.slice("parts", 2, F.size("parts")).alias("next"))
    placed = parts.select("line_hash", "rank", *LEAF, F.posexplode(pairs).alias("place", "pair")).select(
        "line_hash", "rank", F.xxhash64(*LEAF, "place", "pair").alias("spot")
    )
    firsts = placed.groupBy("spot").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first != last")
    met = placed.join(firsts, "spot").select("line_hash", "first").where(F.col("first") != F.col("rank")).distinct()
    head = parts.select(F.col("line_hash").alias("head"), F.col("parts").alias("head_parts"))
    agreeing = met.select("line_hash", F.col("first.line_hash").alias("head"), "first").join(head, "head").join(
        parts.select("line_hash", "parts"), "line_hash"
    ).where(_alike(depth, likeness))
    links = stored(agreeing.select("line_hash", "head", "first"), "line_links")
    following = links.select(F.col("line_hash").alias("head")).distinct()
    return links.join(following, "head", "left_anti").groupBy("line_hash").agg(F.min("first")["line_hash"].alias("head"))


def _templates(busy: DataFrame, depth: int, likeness: float) -> DataFrame:
    """(line_hash, first_doc) of the recurring lines of ``busy``; the document ``first_doc`` keeps them."""
    lines = stored(
        busy.groupBy("line_hash", *LEAF).agg(
            F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.first("tokens").alias("tokens")
        ).withColumn("rank", F.struct("first", "line_hash")),
        "distinct_lines",
    )
    varied = lines.groupBy(*LEAF).agg(F.count(F.lit(1)).alias("lines")).where("lines > 1").select(*LEAF)
    heads = _followed(lines.where(F.col("n_tokens") >= LEAST_WORDS).join(varied, LEAF, "left_semi"), depth, likeness)
    headed = stored(lines.drop("tokens", "rank").join(heads, "line_hash", "left").withColumn("head", F.coalesce("head", "line_hash")), "headed_lines")
    # A line in fewer than three documents names them all, by its first and last.
    held = headed.select("head", "n_tokens", "documents", F.explode(F.array("first", "last")).alias("doc_id"))
    recurring = held.groupBy("head", "n_tokens").agg(
        F.max("documents").alias("most"), F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first_doc")
    ).where(F.greatest("most", "documents") >= _enough())
    return headed.select("line_hash", "head").join(recurring.select("head", "first_doc"), "head").drop("head")


def recurring_lines(docs: DataFrame, depth: int = 3, likeness: float = 0.7) -> DataFrame:
    """(doc_id, line_hash) of the lines to drop: all but the first document's of each recurring template.

    Templates recur from three documents on, those of more than 50 tokens from
    two. ``depth`` leading tokens lead to a leaf; lines of a leaf have one template if
    ``likeness`` of their further words agree.
    """
    lines = _leaves(docs.where(F.col("text").isNotNull()), depth)
    shared = stored(lines.groupBy(*LEAF).agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= _enough()).select(*LEAF), "shared_leaves")
    busy = stored(lines.join(shared.hint("shuffle_hash"), LEAF), "line_tree")
    templates = stored(_templates(busy, depth, likeness), "line_templates")
    return busy.select("doc_id", "line_hash").join(templates, "line_hash").where(F.col("doc_id") > F.col("first_doc")).drop("first_doc")


def _cleaned(docs: DataFrame) -> DataFrame:
    """(row, n_dropped): each row of ``docs`` as one struct, its text without recurring lines."""
    dropped = recurring_lines(docs.select("doc_id", "text")).groupBy("doc_id").agg(F.collect_set("line_hash").alias("hashes"))
    rows = docs.select("doc_id", F.struct(*(F.col(quoted(c)) for c in docs.columns)).alias("row"))
    lines = F.split("row.text", "\n")
    left = F.when(F.col("hashes").isNotNull(), F.filter(lines, lambda line: ~F.array_contains("hashes", F.xxhash64(line))))
    found = rows.join(dropped.hint("shuffle_hash"), "doc_id", "left").select("row", F.size(lines).alias("n_lines"), left.alias("left"))
    text = F.array_join("left", "\n")
    changed = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    n_dropped = F.when(F.col("left").isNotNull(), F.col("n_lines") - F.size("left")).otherwise(0)
    return found.select(F.when(F.col("left").isNotNull(), changed).otherwise(F.col("row")).alias("row"), n_dropped.cast("bigint").alias("n_dropped"))


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs``, and ``n_dropped``; ``text`` has lost its recurring lines.

    Lines count as recurring from three documents on, lines of more than 50 tokens
    from two, and only with three or more tokens or 20 or more characters; the
    document with the smallest id keeps them. Tokens with digits can differ between
    lines of a template, but do not make lines alike. ``n_chars``, where there
    is such a column, follows the text.

    Null texts stay null, and a text of which every line recurs becomes empty.
    Texts of any length count whole. Repeated rows count as documents each, but
    rows that share the first document's id keep its lines, and so do rows without an
    id. A column named ``n_dropped`` is replaced; other columns stay as they are.
    """
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != "n_dropped"]
    return _cleaned(docs).select(*others, "n_dropped")


def document_text_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines it shares with earlier documents."""
    return without_recurring_lines(table(spark, folder, "documents").select("doc_id", "text"))


def boilerplate_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the lines that recur across documents."""
    return _cleaned(docs).select(*(F.col("row")[c].alias(c) for c in docs.columns))
