"""Readers for files: CSV with a header, JSON arrays, and lists of URLs.

* :func:`read_csv_files` -- Spark's CSV reader over files with headers of their
  own; quoted fields may hold line breaks and doubled quotes, and inferred integers
  are ``bigint``. :func:`split_csv_files` gives the bad records too.
* :func:`read_json_arrays` -- files that each hold one JSON array of objects;
  files are parsed in parallel and the schema is the union of keys.
* :func:`read_url_bodies` -- the whole content of each URL as one row
  ``(url, body)``.  File-system URLs (``file:``, ``hdfs:``, ``s3a:``, ...) go
  through Spark's text reader; ``http(s)`` URLs through the ``url_bodies``
  Python data source, one input partition per URL, fetched on the executors.
  The bodies then go through the same parsers as uploaded files
  (:mod:`recordgate.operators.uploads`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from recordgate.session import checkpointed


def _widen(df: DataFrame) -> DataFrame:
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            df = df.withColumn(f.name, F.col(f.name).cast("bigint"))
    return df


_CORRUPT = "_corrupt_record"
# Files that are looked up at the same time.
LOOKUPS = 16


def _csv_layouts(spark: SparkSession, where: str | Sequence[str]) -> dict[str, list[str]]:
    """The files behind each distinct header line; as many names as Spark lists anyway."""
    starts = spark.read.text(where).where((F.col("_metadata.file_block_start") == 0) & (F.col("value") != ""))
    numbered = starts.select(_plain_path(F.col("_metadata.file_path")).alias("file"), "value", F.monotonically_increasing_id().alias("no"))
    layouts: dict[str, list[str]] = {}
    for r in numbered.groupBy("file").agg(F.min_by("value", "no").alias("header")).sort("file").collect():
        layouts.setdefault(r.header.rstrip("\r"), []).append(r.file)
    return layouts


def _csv_reader(spark: SparkSession, null_value: str | None, **options: object) -> DataFrameReader:
    reader = spark.read.options(header=True, escape='"', multiLine=True, **options)
    return reader if null_value is None else reader.option("nullValue", null_value)


def _csv_fields(spark: SparkSession, first: str, where: str | Sequence[str], null_value: str | None, check: bool) -> tuple[list[str], dict[str, T.DataType]]:
    """The names that files of one layout give, and the types of those that say something.

    Spark infers the types of files with quoted line breaks in few tasks, in which each
    file costs more the more files there are. So the files are read as text by
    many tasks, and types are inferred from the records. With ``check``, fields
    without any value have no type; they would count as text.
    """
    names = _csv_reader(spark, null_value).csv(first).columns
    texts = _csv_reader(spark, null_value, recursiveFileLookup=True).schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(where)
    as_is = {"escape": '"', "quoteAll": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    records = checkpointed(texts.select(F.to_csv(F.struct(*(F.col(f"`{n}`") for n in names)), as_is).alias("record")))
    found = spark.read.options(escape='"', inferSchema=True).csv(records.rdd.map(lambda r: r.record))
    types = {name: f.dataType for name, f in zip(names, _widen(found).schema.fields)}
    if check and types:
        values = found.agg(*(F.count(F.col(c)).alias(c) for c in found.columns)).first()
        types = {name: kind for (name, kind), n in zip(types.items(), values) if n or kind != T.StringType()}
    return names, types


def split_csv_files(spark: SparkSession, paths: str | Sequence[str], null_value: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: the records of CSV files with a header row each.

    Files may name their fields in different orders and may lack some; values go by
    name, and ``good`` has the union of all fields. Quoted fields may hold line
    breaks. Types are inferred; integers become bigint, or double where another file
    has decimals, and other differences text. The text ``NA`` stays text unless ``null_value="NA"`` is given.

    ``bad`` lists (file, record): records whose number of fields differs from their
    header's. They are told by a corrupt-record column rather than a drop mode, because a
    drop mode is undone by column pruning (a bare count would keep them); the
    parsed rows are checkpointed once so the column can be filtered.
    """
    where = list(paths) if not isinstance(paths, str) else paths
    layouts = list(_csv_layouts(spark, where).values())
    # Files of one layout need no list of their names.
    groups = [(files[0], where if len(layouts) == 1 else files) for files in layouts]
    fields = [_csv_fields(spark, first, files, null_value, len(layouts) > 1) for first, files in groups]
    types: dict[str, T.DataType] = {}
    for name, kind in (item for _, typed in fields for item in typed.items()):
        before = types.setdefault(name, kind)
        if before != kind:
            types[name] = T.DoubleType() if {before, kind} == {T.LongType(), T.DoubleType()} else T.StringType()
    for name in (n for names, _ in fields for n in names):
        types.setdefault(name, T.StringType())
    rows = None
    for (_, files), (names, _) in zip(groups, fields):
        typed = T.StructType([T.StructField(name, types[name]) for name in names] + [T.StructField(_CORRUPT, T.StringType())])
        reader = _csv_reader(spark, null_value, recursiveFileLookup=True, mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT)
        read = reader.schema(typed).csv(files).select("*", _plain_path(F.col("_metadata.file_path")).alias("_file"))
        rows = read if rows is None else rows.unionByName(read, allowMissingColumns=True)
    if rows is None:
        return spark.createDataFrame([], T.StructType()), spark.createDataFrame([], "file string, record string")
    rows = checkpointed(rows)
    good = rows.where(F.col(_CORRUPT).isNull()).select(*(F.col(f"`{name}`") for name in types))
    return good, rows.where(F.col(_CORRUPT).isNotNull()).select(F.col("_file").alias("file"), F.col(_CORRUPT).alias("record"))


def read_csv_files(spark: SparkSession, paths: str | Sequence[str], null_value: str | None = None) -> DataFrame:
    """The good records of CSV files, as :func:`split_csv_files` reads them."""
    return split_csv_files(spark, paths, null_value)[0]


def read_json_arrays(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Files each holding one JSON array of objects; one row per object.

    A file that does not parse (a truncated array, say) gives no rows; the
    parsed rows are checkpointed once when such a file is present, so the
    corrupt-record column can be filtered.
    """
    where = list(paths) if not isinstance(paths, str) else paths
    # Left to infer the fields of whole files, Spark would do so in few tasks; of texts, in many.
    texts = spark.read.text(where, wholetext=True).select("value").rdd.map(lambda r: r.value)
    schema = spark.read.option("columnNameOfCorruptRecord", _CORRUPT).json(texts).schema
    rows = spark.read.schema(schema).option("multiLine", True).option("columnNameOfCorruptRecord", _CORRUPT).json(where)
    if _CORRUPT in rows.columns:
        rows = checkpointed(rows).where(F.col(_CORRUPT).isNull()).drop(_CORRUPT)
    return _widen(rows)


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class _UrlBodyReader(DataSourceReader):
    def __init__(self, urls: list[str], timeout: float):
        self.urls = urls
        self.timeout = timeout

    def partitions(self) -> list[InputPartition]:
        return [_UrlPartition(u) for u in self.urls]

    def read(self, partition: _UrlPartition) -> Iterator[tuple]:
        import urllib.request

        try:
            with urllib.request.urlopen(partition.url, timeout=self.timeout) as response:
                body = response.read().decode("utf-8")
            yield (partition.url, body, None)
        except Exception as exc:
            yield (partition.url, None, f"{type(exc).__name__}: {exc}")


class UrlBodies(DataSource):
    """Python data source ``url_bodies``: option ``urls`` is a newline-separated
    list; each URL becomes one input partition and one row
    ``(url, body, error)``.  A URL that cannot be read gives a null body and
    the error text instead of failing the job."""

    @classmethod
    def name(cls) -> str:
        return "url_bodies"

    def schema(self) -> str:
        return "url string, body string, error string"

    def reader(self, schema: T.StructType) -> DataSourceReader:
        urls = [u for u in self.options.get("urls", "").split("\n") if u]
        return _UrlBodyReader(urls, float(self.options.get("timeout", "60")))


def _stored_file(spark: SparkSession, url: str) -> tuple[str | None, str | None]:
    """The file's full name in its Hadoop file system, or why there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(url)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None, "no such file"
    return files.makeQualified(path).toString(), None


def _plain_path(name: Column) -> Column:
    """A file name with one slash after the scheme and without escapes, however it was written."""
    return F.regexp_replace(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), "^([a-z0-9]+):/+", "$1:/")


def read_url_bodies(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """(url, body, error) for every URL, as the caller wrote it, read in parallel.

    A file that does not exist gives a null body and an error.
    """
    remote = [u for u in urls if u.startswith(("http://", "https://"))]
    local = [u for u in urls if not u.startswith(("http://", "https://"))]
    frames = []
    if local:
        with ThreadPoolExecutor(LOOKUPS) as pool:
            places = [(u, *place) for u, place in zip(local, pool.map(lambda u: _stored_file(spark, u), local))]
        listed = spark.createDataFrame(places, "url string, _file string, error string")
        present = [f for _, f, error in places if error is None]
        bodies = (
            spark.read.text(present, wholetext=True).select(_plain_path(F.col("_metadata.file_path")).alias("_path"), F.col("value").alias("body"))
            if present
            else spark.createDataFrame([], "_path string, body string")
        )
        frames.append(
            listed.withColumn("_path", _plain_path(F.col("_file"))).join(bodies, "_path", "left").select("url", "body", "error")
        )
    if remote:
        spark.dataSource.register(UrlBodies)
        frames.append(spark.read.format("url_bodies").option("urls", "\n".join(remote)).load())
    if not frames:
        return spark.createDataFrame([], "url string, body string, error string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
