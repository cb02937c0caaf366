"""Which pages reach each other: click distances and components of a directed graph.

Most link graphs are walked from end to end in a few rounds.  A graph with long
paths would take as many rounds as its longest path.  There the walk stops after
a while, the pages it has settled become one page, links that cannot matter any
more are dropped, and what is left is thinned out: a page with at most one link in
or at most one link out is taken away, and each way through it becomes one longer link.  Many pages go at once, no two of them
neighbours, and the number of links never grows, so even a path of a million
pages is gone after some forty rounds.  What is left is walked.  The removed
pages then get their values from their neighbours, the last removed ones first.

All functions take links as (src, dst) and `keep(name, table)`, which stores a
step and gives it back as a table; every round is stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keep = Callable[[str, DataFrame], DataFrame]

# Rounds after which a graph that is not yet walked is made smaller.
WALKED_ROUNDS = 16

# Rounds after which pages known to share a component become one page.
MERGED_ROUNDS = 8


@dataclass
class ThinnedGraph:
    """What is left of a graph, and the links that went with each round's pages, as (src, dst, clicks, gone)."""

    links: DataFrame
    removed: list[DataFrame]


def distinct_links(links: DataFrame) -> DataFrame:
    """Each link between two different pages once, with a length of one click."""
    return links.where("src <> dst").select("src", "dst").distinct().withColumn("clicks", F.lit(1))


def merged_links(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The distinct links that are left when the pages of `groups` (id, root) become their roots."""
    for end in ("src", "dst"):
        links = links.join(groups.toDF(end, "root"), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    return distinct_links(links)


def cut_ends(links: DataFrame, keep: Keep, name: str, start: int | None = None) -> DataFrame:
    """Drop links that lie on no way round: those from pages that nothing leads to and those to pages that lead nowhere.

    With `start`, drop links that no way from there takes: only the former, and those
    back to `start`.  Each round can bare new ends; the rounds go on while they drop
    a fifth of the links, so together they cost little more than the first.
    """
    links, number = links if start is None else links.where(F.col("dst") != start), 0
    before = links.count()
    while before:
        led_to = links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        if start is None:
            left = led_to.join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
        else:
            left = led_to.unionByName(links.where(F.col("src") == start))
        links = keep(f"{name}-{number}", left.select("src", "dst", "clicks"))
        now, number = links.count(), number + 1
        if now > 0.8 * before:
            break
        before = now
    return links


def thin_out(links: DataFrame, keep: Keep, name: str, stays: int | None = None) -> ThinnedGraph:
    """Take away pages with at most one link in or out until none is left but `stays`.

    `links` holds distinct links (src, dst, clicks).  Distances and ways between
    the remaining pages stay as they were.
    """
    removed: list[DataFrame] = []
    while True:
        number = len(removed)
        ends = links.select(F.explode(F.array(
            F.struct(F.col("src").alias("id"), F.lit(1).alias("outs")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("outs")))).alias("end")).select("end.*")
        few = (ends.groupBy("id").agg(F.sum("outs").alias("outs"), F.sum(1 - F.col("outs")).alias("ins"))
               .where((F.col("outs") <= 1) | (F.col("ins") <= 1)).select("id"))
        few = few if stays is None else few.where(F.col("id") != stays)
        # Of two neighbours that could go, the one that comes later in a random order waits.
        place = [F.struct(F.xxhash64(end, F.lit(number)), end) for end in ("src", "dst")]
        waiting = (links.join(few.withColumnRenamed("id", "src"), "src").join(few.withColumnRenamed("id", "dst"), "dst")
                   .select(F.when(place[0] > place[1], F.col("src")).otherwise(F.col("dst")).alias("id")).distinct())
        going = few.join(waiting, "id", "left_anti")
        marked = keep(f"{name}-links-{number}", (
            links.join(going.select(F.col("id").alias("src"), F.col("id").alias("gone_src")), "src", "left")
            .join(going.select(F.col("id").alias("dst"), F.col("id").alias("gone_dst")), "dst", "left")
            .select("src", "dst", "clicks", F.coalesce("gone_src", "gone_dst").alias("gone"))))
        gone = marked.where("gone is not null")
        if gone.isEmpty():
            return ThinnedGraph(links, removed)
        removed.append(gone)
        through = (gone.where("gone = dst").select("src", "gone", F.col("clicks").alias("before"))
                   .join(gone.where("gone = src").select("gone", "dst", "clicks"), "gone").where("src <> dst")
                   .select("src", "dst", (F.col("before") + F.col("clicks")).alias("clicks")))
        links = keep(f"{name}-left-{number}", marked.where("gone is null").select("src", "dst", "clicks").union(through)
                     .groupBy("src", "dst").agg(F.min("clicks").alias("clicks")))


def _spread(state: DataFrame, links: DataFrame, offer: Column, better: Callable, keep: Keep, name: str, most_rounds: int | None = None) -> tuple[DataFrame, bool]:
    """Carry values along links until no page gets a better one or `most_rounds` are over; also tells if all have settled.

    `state` holds (id, value).  A link offers `offer`, worked out from its source's
    value and its own columns, to its target, which keeps the `better` value.  Only
    pages with a new value offer it.
    """
    state, number = state.withColumn("new", F.lit(True)), 0
    while not state.where("new").isEmpty():
        if number == most_rounds:
            return state.select("id", "value"), False
        offers = state.where("new").join(links, F.col("id") == F.col("src")).select(F.col("dst").alias("id"), offer.alias("value"))
        both = state.select("id", "value", F.col("value").alias("known")).unionByName(offers, allowMissingColumns=True)
        state = keep(f"{name}-{number}", both.groupBy("id").agg(better("value").alias("value"), better("known").alias("known"))
                     .select("id", "value", (F.col("known").isNull() | (F.col("value") != F.col("known"))).alias("new")))
        number += 1
    return state.select("id", "value"), True


def click_distances(links: DataFrame, start: int, keep: Keep, name: str = "clicks") -> DataFrame:
    """(id, clicks) of every page that can be reached from `start` over distinct links (src, dst, clicks) of one click each."""
    first = links.sparkSession.createDataFrame([(start, 0)], f"id {links.schema['src'].dataType.simpleString()}, value int")
    farther = F.col("value") + F.col("clicks")
    reached, settled = _spread(first, links, farther, F.min, keep, f"{name}-walked", WALKED_ROUNDS)
    if not settled:
        # The pages reached so far have their distances; links from them now leave from `start`.
        ahead = (links.join(reached.select(F.col("id").alias("dst")), "dst", "left_anti").join(reached.withColumnRenamed("id", "src"), "src", "left")
                 .select(F.when(F.col("value").isNull(), F.col("src")).otherwise(start).alias("src"), "dst", (F.coalesce("value", F.lit(0)) + F.col("clicks")).alias("clicks"))
                 .groupBy("src", "dst").agg(F.min("clicks").alias("clicks")))
        graph = thin_out(cut_ends(keep(f"{name}-ahead", ahead), keep, f"{name}-cut", start), keep, f"{name}-thin", stays=start)
        beyond, _ = _spread(first, graph.links, farther, F.min, keep, f"{name}-rest")
        for number in reversed(range(len(graph.removed))):
            found = graph.removed[number].where("gone = dst").join(beyond, F.col("id") == F.col("src")).groupBy("dst").agg(F.min(farther))
            beyond = beyond.union(keep(f"{name}-restored-{number}", found.toDF("id", "value")))
        reached = reached.union(beyond.where(F.col("id") != start))
    return reached.withColumnRenamed("value", "clicks")


def _strong_groups(links: DataFrame, keep: Keep, name: str, most_rounds: int | None) -> tuple[DataFrame, DataFrame, bool]:
    """Pages that share a component as (id, root), the links that are left, and whether these groups are whole components.

    Every page takes over the strongest page that leads to it, by its number of
    links.  The pages that also lead to that page, within its own area, are its
    component.  No component crosses from one area to another.  If either takes more
    than `most_rounds` rounds, the groups found by then can be parts of components,
    and the links are left with each group as one page.
    """
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    strongest, settled = _spread(ends.select("id", F.struct("links", "id").alias("value")), links, F.col("value"), F.max, keep, f"{name}-area", most_rounds)
    area = strongest.select("id", F.col("value.id").alias("root"))
    inner = keep(f"{name}-inner", links.join(area.withColumnRenamed("id", "src"), "src")
                 .join(area.withColumnRenamed("id", "dst"), ["dst", "root"]).select("src", "dst"))
    back = inner.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    roots = area.where("id = root").select("id", F.col("root").alias("value"))
    found, whole = _spread(roots, back, F.col("value"), F.min, keep, f"{name}-group", most_rounds)
    groups, ids = found.toDF("id", "root"), found.select("id")
    if not (settled and whole):
        return groups, keep(f"{name}-left", merged_links(links, groups)), False
    left = inner.join(ids.toDF("src"), "src", "left_anti").join(ids.toDF("dst"), "dst", "left_anti")
    return groups, keep(f"{name}-left", left.select("src", "dst", F.lit(1).alias("clicks"))), True


def strong_components(pages: DataFrame, links: DataFrame, keep: Keep) -> DataFrame:
    """(id, component, component_pages) for each id of `pages`.

    Two pages share a component if each can be reached from the other;
    `component` is the lowest id in it.
    """
    links = cut_ends(keep("links", distinct_links(links)), keep, "trimmed")
    groups, steps, thin, number = pages.select("id", F.col("id").alias("root")).limit(0), [], False, 0
    while not links.isEmpty():
        if thin:
            graph = thin_out(links, keep, f"thin-{number}")
            steps += [(gone, False) for gone in graph.removed]
            links = graph.links
            if links.isEmpty():
                break
        found, left, whole = _strong_groups(links, keep, f"strong-{number}", None if thin else MERGED_ROUNDS)
        if whole:
            groups = groups.union(found)
        else:
            steps.append((found.where("id <> root"), True))
        # Mostly the first steps find the one large component.  What they hardly make smaller has long paths.
        thin = whole or left.count() > links.count() / 2
        links, number = cut_ends(left, keep, f"cut-{number}"), number + 1
    for number, (step, merged) in reversed(list(enumerate(steps))):
        if merged:
            joined = step.join(groups.toDF("root", "last"), "root", "left").select("id", F.coalesce("last", "root").alias("root"))
        else:
            # A removed page belongs to the component that both leads to it and can be reached from it.
            before = F.col("gone") == F.col("dst")
            beside = step.select("gone", F.when(before, F.col("src")).otherwise(F.col("dst")).alias("id"), before.alias("before"))
            joined = beside.join(groups, "id", "left").groupBy("gone", F.coalesce("root", "id").alias("root")).agg(
                F.min("before").alias("least"), F.max("before").alias("most")).where("least <> most").select(F.col("gone").alias("id"), "root")
        groups = groups.union(keep(f"joined-{number}", joined))
    pages = keep("rooted", pages.join(groups, "id", "left").select("id", F.coalesce("root", "id").alias("root")))
    sizes = pages.groupBy("root").agg(F.min("id").alias("component"), F.count("*").alias("component_pages"))
    return keep("components", pages.join(sizes, "root").select("id", "component", "component_pages"))


def connected_components(links: DataFrame, keep: Keep, name: str = "connected") -> DataFrame:
    """(id, root) for every page with a link to another page, taking links in any direction; root is the lowest id it can reach.

    Each round points the larger neighbours of a page, then the smaller ones, at
    its lowest neighbour, which takes few rounds whatever the length of paths.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()

    edges, before, number = keep(f"{name}-0", ordered(links)), None, 0
    while True:
        number += 1
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("low"))
        wide = ordered(both.join(lowest, "src").where("dst > src").select(F.col("low").alias("src"), "dst"))
        lowest = wide.groupBy("dst").agg(F.min("src").alias("low"))
        narrow = wide.join(lowest, "dst").select(F.col("low").alias("src"), F.explode(F.array("src", "dst")).alias("dst"))
        edges = keep(f"{name}-{number}", ordered(narrow))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("dst").alias("id"), F.col("src").alias("root")).union(edges.select("src", "src").distinct())
        before = state
