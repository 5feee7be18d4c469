"""URL filter with a tree of path templates per host.

Explicit rules decide the URLs they fit and serve as labels for the rest. Under
each host the path's leading segments form a tree. Digits, and segments that are
one of many under their parent, become wildcards; sibling branches whose labelled
URLs are blocked alike are merged. A template is rejected if most of its labelled
URLs are blocked, after smoothing towards a harmless prior.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.llm.common import stored
from recordgate.sources.tables import table


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

#: Path segments that the tree looks at.
DEPTH = 3
WILDCARD = "*"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z in lower case, and the path up to a query or fragment."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host, path = F.regexp_extract(rest, "^([^/?#]*)", 1), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (length, rule, verdict) of the longest rule that fits; null if none does."""
    fitting = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fitting))


def _segments(path: Column) -> Column:
    """The first ``DEPTH`` segments of a path, each run of digits as ``#``, filled up with empty ones."""
    found = F.filter(F.split(F.regexp_replace(path, "[0-9]+", "#"), "/"), lambda s: s != "")
    return F.transform(F.sequence(F.lit(0), F.lit(DEPTH - 1)), lambda i: F.coalesce(F.get(found, i), F.lit("")))


def _purity(strength: float, prior: float) -> Column:
    """The share of blocked URLs among the labelled ones, smoothed."""
    return (F.sum("blocked") + strength * prior) / (F.sum("labelled") + strength)


def path_templates(paths: DataFrame, fan_out: int, strength: float, prior: float) -> DataFrame:
    """(host, segments, template, purity) from counts (host, segments, urls, labelled, blocked).

    Level by level, a segment becomes a wildcard if its parent has more than
    ``fan_out`` children and this one has less than its even share of the URLs.
    Then siblings with the same tenth of purity share a branch, named after the
    first of them.
    """
    tree = paths.withColumn("template", F.lit(""))
    for level in range(DEPTH):
        child = F.element_at("segments", level + 1)
        branches = tree.groupBy("host", "template", child.alias("child")).agg(
            F.sum("urls").alias("urls"), F.sum("labelled").alias("known"), _purity(strength, prior).alias("purity")
        )
        parents = branches.groupBy("host", "template").agg(F.count(F.lit(1)).alias("children"), F.sum("urls").alias("all_urls"))
        variable = (F.col("children") > fan_out) & (F.col("urls") * F.col("children") < F.col("all_urls"))
        named = branches.join(parents, ["host", "template"]).select(
            "host", "template", "child",
            F.when(variable, F.lit(WILDCARD)).otherwise(F.col("child")).alias("name"),
            F.when(F.col("known") > 0, F.floor(F.col("purity") * 10)).otherwise(-1).alias("alike"),
        )
        merged = named.where("alike >= 0").groupBy("host", "template", "alike").agg(F.min("name").alias("shared"))
        names = stored(
            named.join(merged, ["host", "template", "alike"], "left").select(
                "host", "template", "child", F.coalesce("shared", "name").alias("name")
            ),
            "url_branches",
        )
        tree = stored(
            tree.withColumn("child", child).join(names, ["host", "template", "child"]).select(
                "host", "segments", "urls", "labelled", "blocked", F.concat("template", F.lit("/"), "name").alias("template")
            ),
            "url_tree",
        )
    purity = tree.groupBy("host", "template").agg(_purity(strength, prior).alias("purity"))
    return stored(tree.join(purity, ["host", "template"]).select("host", "segments", "template", "purity"), "url_templates")


def judged_urls(
    pages: DataFrame, rules: Sequence[Rule] = RULES, fan_out: int = 20, strength: float = 4.0, prior: float = 0.2, limit: float = 0.5
) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) for each row of ``pages``.

    ``verdict`` is that of the longest fitting rule; without one, ``block`` if the
    purity of the URL's template reaches ``limit``, else ``allow``.

    A null URL, or one without ``://``, has an empty host and path and is judged
    like any other. Repeated rows are judged alike; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("segments", _segments(F.col("path")))
    paths = stored(
        ruled.groupBy("host", "segments").agg(
            F.count(F.lit(1)).alias("urls"),
            F.count("fit").alias("labelled"),
            F.count(F.when(F.col("fit.verdict") == "block", 1)).alias("blocked"),
        ),
        "url_paths",
    )
    templates = path_templates(paths, fan_out, strength, prior)
    learned = F.when(F.col("purity") >= limit, "block").otherwise("allow")
    return ruled.join(templates, ["host", "segments"]).select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", learned).alias("verdict"),
        F.regexp_replace("template", "/+$", "").alias("template"), "purity",
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and why."""
    return judged_urls(table(spark, folder, "pages"))
