"""The work of searches, file readers and the term index follows their input."""

from __future__ import annotations
from recordgate.sources import files
from recordgate.streaming import jobs as streams


def _figures(df, name: str) -> list[int]:
    """The metric ``name`` of every step of the plan that collects ``df``."""
    df.collect()
    found, steps = [], [df._jdf.queryExecution().executedPlan()]
    while steps:
        step = steps.pop()
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            steps.append(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            steps.append(step.plan())
        else:
            steps += [step.children().apply(i) for i in range(step.children().size())]
        metric = step.metrics().get(name)
        if metric.isDefined():
            found.append(metric.get().value())
    return found


def test_fields_of_json_files_are_found_by_many_tasks(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.json").write_text('[{"a": %d}]' % i)
    spark.sparkContext.setJobGroup("json-fields", "json-fields")
    rows = files.read_json_arrays(spark, str(tmp_path))
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("json-fields") for s in status.getJobInfo(job).stageIds]
    spark.sparkContext.setJobGroup("other", "other")
    assert max(status.getStageInfo(s).numTasks for s in stages) > 1
    assert sorted(r.a for r in rows.collect()) == list(range(40))


def test_csv_types_are_those_that_spark_infers_from_the_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,big,d,t,flag,day,at,blank,"a ""b"""\n1,5000000000,1.5,"x\ny",true,2020-01-02,2020-01-02T03:04:05,, 7\n2,NA,3,"q ""r""",false,,,,8\n')
    (tmp_path / "b.csv").write_text('n,big,d,t,flag,day,at,blank,"a ""b"""\n3,4,5,6,true,2020-01-03,2020-01-02T03:04:06,,9,extra\n')
    read = files.read_csv_files(spark, str(tmp_path), null_value="NA")
    by_file = spark.read.options(header=True, escape='"', multiLine=True, inferSchema=True, nullValue="NA").csv(str(tmp_path))
    assert dict(read.dtypes) == {name: "bigint" if kind == "int" else kind for name, kind in by_file.dtypes}
    assert read.count() == 2


def test_term_index_stream_moves_no_postings_of_records_that_came_once(spark, tmp_path):
    fields = "record_id string, actor string, actor_code string, film string, film_code string, year bigint, votes bigint"
    once = [(f"r{i}", "ann lee diaz", "pa1", "one two three four", "fm1", 1999, 7) for i in range(50)]
    rows = spark.createDataFrame([*once, ("r0", "ann bo", "pa1", "one", "fm1", 1999, 7)], fields)
    rows.coalesce(1).write.parquet(f"{tmp_path}/film_credits.parquet")
    # A batch of single terms, as older state folders hold.
    spark.createDataFrame([("zoe", "old"), ("ann", "r1")], "term string, record_id string").write.parquet(f"{tmp_path}/state/output/batch=-1")
    index = streams.stream_term_index_refresh(spark, str(tmp_path), f"{tmp_path}/state")
    assert sum(_figures(index, "shuffleRecordsWritten")) < 300
    got = sorted((r.record_id, r.term) for r in index.collect())
    assert len(got) == len(set(got)) == 50 * 11 + 2
    assert ("old", "zoe") in got and ("r0", "bo") in got
