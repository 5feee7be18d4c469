"""Searches by field and phrase, index refresh and SQL statements of any form, on small rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from recordgate.plans import sql_pages


def test_statements_of_any_form_return_visible_records_only(spark, tmp_path):
    credits = [("a", "d", "", "x", 1), ("b", "d", "k", "x", 2), ("c", "d", None, "x", 3), ("d", "d", "k", "y", 4), ("e", "other", "", "x", 5)]
    columns = "record_id string, dataset_id string, security_label string, actor string, year bigint"
    rest = {"actor_code": F.col("actor"), "film": F.lit("f"), "votes": F.lit(1), "rating": F.lit(1.0), "film_code": F.lit("c")}
    spark.createDataFrame(credits, columns).withColumns(rest).write.parquet(f"{tmp_path}/film_credits.parquet")
    spark.createDataFrame([(1, ["k"]), (2, None)], "principal_id bigint, attribute_names array<string>").write.parquet(f"{tmp_path}/principals.parquet")
    asked = [
        ("SELECT * FROM \"d\" WHERE \"actor\"='x'", "ab", "a"), ('SELECT * FROM "d" WHERE year > 1', "bd", ""), ("SELECT * FROM \"d\" WHERE actor LIKE 'x%'", "ab", "a"),
        ('WITH v AS (SELECT * FROM "d") SELECT * FROM v', "abd", "a"), ('SELECT count(*) FROM "d"', "", ""), ("SELECT * FROM \"other\" WHERE \"actor\"='x'", "", ""),
        ('SELECT * FROM "d" WHERE', "", ""), ('DROP VIEW "d"', "", ""), ("SELECT * FROM \"d\" WHERE \"year\"='2'", "b", ""), ("SELECT * FROM \"d\" WHERE \"none\"='2'", "", ""),
    ]
    requests = [(10 * i + p, p, "d", "sql", sql, None, None) for i, (sql, _, _) in enumerate(asked) for p in (1, 2, 3)]
    spark.createDataFrame(requests, "request_id bigint, principal_id bigint, dataset_id string, kind string, expression string, page_limit bigint, page_offset bigint").write.parquet(f"{tmp_path}/query_requests.parquet")
    found = {}
    for r in sorted(sql_pages.sql_result_pages(spark, str(tmp_path)).collect()):
        found[r.request_id] = found.get(r.request_id, "") + r.record_id
    assert found == {10 * i + p: hits for i, (_, k, none) in enumerate(asked) for p, hits in ((1, k), (2, none), (3, none)) if hits}
