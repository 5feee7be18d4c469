"""Graph operators over the bipartite performer-film graph.

Edges are distinct ``(actor_code, film_code)`` pairs.  Components come
from alternating large-star / small-star rounds after each film is
contracted to a star; co-credited pairs from a join on the film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordgate.session import checkpointed


def performer_film_edges(credits: DataFrame) -> DataFrame:
    return (
        credits.where(F.col("actor_code").isNotNull() & F.col("film_code").isNotNull())
        .select("actor_code", "film_code")
        .distinct()
    )


def co_credit_pairs(edges: DataFrame, min_shared: int = 2) -> DataFrame:
    """(actor_a, actor_b, shared_films) for performer pairs sharing at least ``min_shared`` films.

    Performers with fewer films than that cannot be in such a pair and are left
    out before films are joined with themselves. Work within one film grows with
    the square of its remaining cast.
    """
    films = edges.groupBy("actor_code").agg(F.count(F.lit(1)).alias("_films")).where(F.col("_films") >= min_shared)
    busy = edges.join(films.select("actor_code"), "actor_code", "left_semi")
    a = busy.select("film_code", F.col("actor_code").alias("actor_a"))
    b = busy.select("film_code", F.col("actor_code").alias("actor_b"))
    pairs = a.join(b, "film_code").where(F.col("actor_a") < F.col("actor_b"))
    return pairs.groupBy("actor_a", "actor_b").agg(F.count(F.lit(1)).alias("shared_films")).where(F.col("shared_films") >= min_shared)


def _checkpointed(df: DataFrame) -> DataFrame:
    return checkpointed(df)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are re-attached to the node's smallest neighbour (or itself)."""
    nb = _both_ways(edges)
    m = nb.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    return nb.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are attached to the smallest of them."""
    nb = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = nb.groupBy("u").agg(F.min("v").alias("m"))
    attached = nb.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return attached.unionByName(centre).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node of each connected component.

    ``edges`` holds undirected edges ``(u, v)``.  Alternating large-star and
    small-star steps (Kiveris et al., 2014) turn every component into a star
    around its smallest node in O(log^2 n) rounds, whatever its diameter;
    edges are checkpointed each round.  After a small-star step every edge
    points from a node to a smaller one; the loop ends once the edges form
    stars, i.e. no edge points at a node that itself points further.
    """
    current = _checkpointed(edges.where(F.col("u") != F.col("v")).select("u", "v").distinct())
    while True:
        current = _checkpointed(_small_star(_large_star(current)))
        pointing = current.select(F.col("u").alias("v")).distinct()
        if current.join(pointing, "v", "left_semi").limit(1).count() == 0:
            break
    stars = _both_ways(current)
    return stars.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("component")).withColumnRenamed("u", "node")


def performer_components(edges: DataFrame) -> DataFrame:
    """(actor_code, component): component is the smallest performer code reachable via shared films.

    Each film is first contracted to a star: its performers are linked to the
    film's smallest performer, which keeps connectivity without pairing up a
    cast.  Components of that performer graph come from
    :func:`connected_components`; performers who share no film with anyone
    form their own component.
    """
    film_min = edges.groupBy("film_code").agg(F.min("actor_code").alias("v"))
    links = edges.join(film_min, "film_code").select(F.col("actor_code").alias("u"), "v").where(F.col("u") != F.col("v"))
    found = connected_components(links)
    performers = edges.select("actor_code").distinct()
    return performers.join(found, performers["actor_code"] == found["node"], "left").select(
        "actor_code", F.coalesce("component", "actor_code").alias("component")
    )
