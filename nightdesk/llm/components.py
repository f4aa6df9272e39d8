"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightdesk.llm.tables import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member reachable from each of ``n`` nodes over the links ``a[i]``-``b[i]``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b):
            np.minimum.at(root, root[end], low)
            np.minimum.at(root, end, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node except the roots; ``root`` is the smallest node it reaches.

    ``links`` has two long columns ``a`` and ``b``; loops, nulls and repeated links are ignored, and no links
    give an empty result.  Each round hangs the larger neighbours of every node on its smallest neighbour,
    then does the same among the smaller ones, until every component is a star; that takes a number of
    rounds logarithmic in its size.  Minima are pre-aggregated, and the joins leave skewed hubs to
    adaptive execution.  Each round is stored, so a lost executor repeats one round at most.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components",
    )
    digest = _digest(edges)
    while digest[0]:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.join(lowest, "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        )
        low = F.min("v").over(Window.partitionBy("u"))
        small = (
            large.withColumn("m", low)
            .select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        )
        edges = stored(small, "components")
        before, digest = digest, _digest(edges)
        if digest == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def components_within_groups(members: DataFrame, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, root)`` as ``connected_components`` gives them, for links between members of the same group.

    ``members`` has the columns ``group`` and ``member``, both long, and ``parts``: 1 for a group that is compared
    in one place, else how many half places it fills.  ``links`` takes rows ``(place, member)`` and gives links
    ``(a, b)`` that connect whatever is alike in each place.

    In a large group one part meets every other part first, which connects most members where they are much alike.
    Then those outside the group's largest component meet all whom they have not met.  So no link between
    components is missed, while a group of members alike sends each of them a few times, however large it is.
    A group whose members mostly differ still sends each to as many places as the group fills.
    """
    part = _dealt("parts")
    places = F.when(F.col("parts") == 1, F.array("group")).when(
        part == 0, F.transform(F.sequence(F.lit(1), F.col("parts") - 1), lambda p: F.xxhash64("group", p)),
    ).otherwise(F.array(F.xxhash64("group", part)))
    rooted = connected_components(links(members.select("member", F.explode(places).alias("place"))))
    # Part 0 has met all others, so two parts have nothing left to compare.
    unmet = members.where("parts > 2").where(part != 0)
    if unmet.isEmpty():
        return rooted
    unmet = stored(unmet.join(rooted, F.col("member") == F.col("node"), "left").select(
        "group", "member", "parts", F.coalesce("root", "member").alias("root")), "large-groups")
    main = unmet.groupBy("group", "root").agg(F.count("*").alias("n"), F.max("parts").alias("parts")).groupBy("group").agg(
        F.max_by("root", "n").alias("main"), (F.max("n") / F.sum("n")).alias("share"), F.max("parts").alias("parts"))
    split = main.where("share < 1").select(
        "group", "main", F.ceil(F.col("parts") * F.col("share")).cast("int").alias("inner"),
        F.ceil(F.col("parts") * (1 - F.col("share"))).cast("int").alias("outer"))
    inner, outer = _dealt("inner"), _dealt("outer")
    each_inner = F.sequence(F.lit(0), F.col("inner") - 1)
    each_outer = F.sequence(F.lit(0), F.col("outer") - 1)
    places = F.when(
        F.col("root") == F.col("main"), F.transform(each_outer, lambda o: F.xxhash64("group", F.lit("inner"), inner, o)),
    ).otherwise(F.concat(
        F.transform(each_inner, lambda i: F.xxhash64("group", F.lit("inner"), i, outer)),
        F.transform(F.filter(each_outer, lambda o: o != outer),
                    lambda o: F.xxhash64("group", F.lit("outer"), F.least(o, outer), F.greatest(o, outer)))))
    more = links(unmet.join(split, "group").select("member", F.explode(places).alias("place")))
    return connected_components(rooted.toDF("a", "b").union(more))


def _dealt(parts: str) -> Column:
    """The part, from 0, that a member falls into when its group is dealt out evenly."""
    return F.pmod(F.xxhash64("member", F.lit(parts)), F.col(parts)).cast("int")


def _digest(edges: DataFrame) -> tuple:
    h = F.xxhash64("u", "v")
    row = edges.agg(F.count("*"), F.sum(h.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(h, 32))).first()
    return tuple(row)
