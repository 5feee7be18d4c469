"""Distributed running values agree with single-partition windows, also when
one group holds most of the rows and spans several ranges."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordgate.operators.ordering import global_row_number, prefix_max_before, previous_in_group


def _rows(spark):
    # A hot group "g0" with most rows, a few small groups, and values out of order.
    data = [(f"g{0 if i % 10 < 7 else i % 10}", i, (i * 7919) % 1000, f"v{i}") for i in range(3000)]
    return spark.createDataFrame(data, "grp string, seq long, val long, label string")


def test_previous_in_group(spark):
    df = _rows(spark)
    got = previous_in_group(df, "grp", ["seq"], "label", "prev", "first", ranges=8)
    w = Window.partitionBy("grp").orderBy("seq")
    want = df.withColumn("prev", F.lag("label").over(w)).withColumn("first", F.row_number().over(w) == 1)
    cols = ["grp", "seq", "prev", "first"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_prefix_max_and_row_number(spark):
    df = _rows(spark).withColumn("key", F.format_string("%06d", "seq"))
    got = prefix_max_before(df, "key", "val", "before", ranges=8)
    w = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.max("val").over(w))
    assert sorted(map(tuple, got.select("key", "before").collect())) == sorted(
        map(tuple, want.select("key", "before").collect())
    )
    numbered = global_row_number(df, "key", "n", ranges=8)
    assert [r.n for r in numbered.orderBy("key").collect()] == list(range(1, 3001))


def test_last_value_and_sessions(spark):
    from recordgate.operators.ordering import last_value_in_group, sessions

    df = _rows(spark).withColumn("mark", F.when(F.col("seq") % 37 == 0, F.col("seq")))
    got = last_value_in_group(df, "grp", ["seq"], "mark", "filled", ranges=8)
    w = Window.partitionBy("grp").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("filled", F.last("mark", ignorenulls=True).over(w))
    cols = ["grp", "seq", "filled"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))

    # Made-up event times: a busy principal and a quiet one.
    times = spark.createDataFrame(
        [(1 if i % 5 else 2, i, i * 17 % 3000) for i in range(2000)], "p long, id long, minute long"
    ).withColumn("t", F.timestamp_seconds(F.col("minute") * 60).cast("timestamp_ntz"))
    cut = sessions(times, "p", "t", "id", 30, ranges=8)
    batch = times.groupBy("p", F.session_window("t", "30 minutes").alias("s")).agg(F.count("*").alias("events"))
    want = sorted((r.p, r.s.start, r.s.end, r.events) for r in batch.collect())
    assert sorted((r.p, r.session_start, r.session_end, r.events) for r in cut.collect()) == want
