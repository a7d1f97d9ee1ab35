"""Exact Jaccard similarity join between sets, without comparing all pairs.

Each row of ``sets`` has a ``node``, its distinct integer ``elements``, and, for
:func:`find_bridging_edges`, the ``root`` of the class that the node is already known to belong to.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillworth.llm.components import connected_components, relabel
from tillworth.operators.joins import lookup_join, salted_join
from tillworth.scratch import materialize

TILE_ROWS = 256
# Factor by which the number of sampled partners grows in each iteration.
PARTNER_GROWTH = 32
# Tolerance so that rounding error does not reject a similarity exactly at the threshold.
_EPSILON = 1e-9
_ENTRY_COLUMNS = ("element", "node", "root", "size", "left")


def verified_links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``pairs`` (``a``, ``b``) whose Jaccard similarity is at least ``threshold``."""
    for side in ("a", "b"):
        side_sets = sets.select(
            col("node").alias(side), col("elements").alias(f"of_{side}")
        )
        pairs = salted_join(pairs, side_sets, [side])
    overlap = size(array_intersect("of_a", "of_b"))
    meets_threshold = overlap >= _min_overlap(size("of_a") + size("of_b"), threshold)
    return materialize(pairs.where(meets_threshold).drop("of_a", "of_b"))


def find_bridging_edges(sets: DataFrame, threshold: float) -> Iterator[DataFrame]:
    """Yield edges (``a``, ``b``) between roots that connect all classes with a matching pair.

    Uses prefix filtering: with elements ordered by ascending frequency, the overlap of two sets is
    at most the number of elements remaining in either from their first common element on. Sets
    that merely share a passage fail this bound and are pruned before any pairs are generated.

    The rest are compared with a growing sample of the sets that share a prefix element, and
    eventually all of them. Classes are merged after each iteration, so a set in a large group stops
    probing once it has joined the group's largest class.
    """
    grouped = _filter_mixed_groups(_prefix_elements(sets, threshold))
    min_overlap = _min_overlap(col("size") + col("smallest"), threshold)
    entries = materialize(grouped.where(col("left") >= min_overlap))
    partners = 1
    while True:
        entries = materialize(_filter_mixed_groups(entries))
        partners = partners * PARTNER_GROWTH
        max_group_size = entries.agg(F.max("rows")).first()[0]
        if max_group_size is None:
            return
        edges = verified_links(
            _candidate_pairs(entries, partners, threshold), sets, threshold
        )
        edges = edges.select(col("root_a").alias("a"), col("root_b").alias("b"))
        yield edges
        if max_group_size <= partners:
            return
        entries = relabel(
            entries.where(col("rows") > partners), connected_components(edges)
        )


def _prefix_elements(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: the elements that could be the first it shares with a match.

    ``left`` is the number of elements remaining from that one on. An element found in only one
    class cannot contribute to an overlap between classes, so it is not counted.
    """
    entries = sets.select(
        "node",
        "root",
        size("elements").alias("size"),
        explode("elements").alias("element"),
    )
    is_mixed = F.min("root") != F.max("root")
    stats = entries.groupBy("element").agg(
        count("*").alias("holders"), is_mixed.alias("crosses")
    )
    shared_elements = materialize(stats.where("crosses").drop("crosses"))
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "element")
    ranked = lookup_join(entries, shared_elements, ["element"]).withColumn(
        "left", row_number().over(frequency_window)
    )
    in_prefix = col("left") >= (threshold - _EPSILON) * col("size")
    return materialize(ranked.where(in_prefix).select(*_ENTRY_COLUMNS))


def _filter_mixed_groups(entries: DataFrame) -> DataFrame:
    """Keep entries whose element occurs in several classes, and add their group's statistics."""
    group_stats = (
        entries.groupBy("element", "root")
        .agg(count("*").alias("rows"), F.min("size").alias("size"))
        .groupBy("element")
        .agg(
            F.sum("rows").alias("rows"),
            (F.sum("rows") - F.max("rows")).alias("outsiders"),
            max_by("root", "rows").alias("main_root"),
            F.min("size").alias("smallest"),
        )
    )
    mixed_groups = materialize(group_stats.where("outsiders > 0"))
    return lookup_join(entries.select(*_ENTRY_COLUMNS), mixed_groups, ["element"])


def _candidate_pairs(entries: DataFrame, partners: int, threshold: float) -> DataFrame:
    """Pair each entry outside its group's largest class with a sample of the group.

    The sample has about ``partners`` entries, or the whole group if it is no larger than that.
    """
    uniform_hash = pmod(xxhash64("node", lit(partners)), 2**52) / 2**52
    sampled = entries.where(uniform_hash * col("rows") <= partners)
    sides = {"outsiders": col("outsiders"), "partners": least("rows", lit(partners))}
    probes = _assign_tiles(
        entries.where("root != main_root"), sides, own="outsiders"
    ).alias("a")
    joined = probes.join(
        _assign_tiles(sampled, sides, own="partners").alias("b"), ["element", *sides]
    )
    can_match = least("a.left", "b.left") >= _min_overlap(
        expr("a.size + b.size"), threshold
    )
    pairs = joined.where(can_match & (col("a.root") != col("b.root"))).selectExpr(
        "a.node AS a", "b.node AS b", "a.root AS root_a", "b.root AS root_b"
    )
    return materialize(pairs.distinct())


def _assign_tiles(
    entries: DataFrame, side_sizes: dict[str, Column], own: str
) -> DataFrame:
    """Hash each entry to one tile on its ``own`` side and replicate it across the other side's.

    This bounds the work per join task.
    """
    tile_counts = {
        side: ceil(num_rows / TILE_ROWS) for side, num_rows in side_sizes.items()
    }
    own_tile = pmod(xxhash64("node"), tile_counts.pop(own)).alias(own)
    [(other_side, num_tiles)] = tile_counts.items()
    other_tiles = explode(sequence(lit(0), num_tiles - 1)).alias(other_side)
    return entries.select(*_ENTRY_COLUMNS, own_tile, other_tiles)


def _min_overlap(combined_size: Column, threshold: float) -> Column:
    return (threshold / (1 + threshold) - _EPSILON) * combined_size
