"""Set overlap search over short lists, using prefix filtering and bitmap pruning.

If two lists share n elements, they still share one after dropping the n - 1 most frequent from either.
The index stores a tree per element over the lists that contain it, and a search probes only the trees of
the query's remaining elements. Within a tree, lists with a common prefix are adjacent, and each node has
a 64-bit bitmap of the elements in its subtree. A branch is pruned as soon as its bitmap rules out an
overlap of n. There are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    bit_count,
    bit_or,
    col,
    collect_list,
    expr,
    floor,
    inline,
    posexplode,
    size,
    struct,
)

from tracklode.operators.joins import lookup_join, repartition_for_fanout
from tracklode.operators.ranking import number_rows
from tracklode.sources.workspace import materialize

_FANOUT = 4


class OverlapIndex:
    """Overlap search index over rows with a `target` and its `list` of distinct integers.

    Both indexed and query lists must be sorted ascending, with smaller IDs for more frequent elements.
    """

    def __init__(self, targets: DataFrame):
        self._postings = materialize(
            number_rows(
                _explode_elements(targets), ["element", "commoner"], "node", start=0
            )
        )
        max_postings = (
            self._postings.groupBy("element").count().agg(F.max("count")).first()[0]
            or 1
        )
        self._levels = []
        level = self._postings
        while not self._levels or _FANOUT ** len(self._levels) < max_postings:
            parents = level.groupBy(
                "element", floor(col("node") / _FANOUT).alias("node")
            )
            children = collect_list(struct("node", "bits")).alias("children")
            level = materialize(parents.agg(bit_or("bits").alias("bits"), children))
            self._levels.insert(0, level.drop("bits"))

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each `target` whose `shared` element count with a query is at least `needed`.

        Each input row must have a unique `query`, its `list`, and `needed` >= 1.
        """
        candidate_leaves = (
            self.candidates(queries)
            .filter(_may_reach_min_overlap())
            .select("query", "element", "node")
        )
        targets = lookup_join(
            candidate_leaves,
            self._postings.select("element", "node", "target", "list"),
            ["element", "node"],
        )
        pairs = lookup_join(
            targets.withColumnRenamed("list", "other"), queries, ["query"]
        )
        intersection = array_intersect("list", "other")
        # A pair can match in several trees. Deduplicate by keeping the match for its rarest shared element.
        matches = pairs.filter(
            (size(intersection) >= col("needed"))
            & (array_max(intersection) == col("element"))
        )
        return matches.select(
            "query", "target", size(intersection).cast("long").alias("shared")
        )

    def candidates(self, queries: DataFrame) -> DataFrame:
        """Traverse the trees and return one row per query and leaf reached, with the query and target bitmaps."""
        probes = _explode_elements(queries).filter(
            size("commoner") + 1 >= col("needed")
        )
        # Elements that collide on a bit could all be shared, so each collision lowers the required bit count.
        needed_bits = col("needed") - 1 - (size("commoner") - bit_count("bits"))
        probe_columns = ["query", "element", "wanted", "needed_bits"]
        probes = repartition_for_fanout(
            probes.select("query", "element", "bits", needed_bits).toDF(*probe_columns),
            "query",
        )
        frontier = lookup_join(probes, self._levels[0], ["element"]).select(
            *probe_columns, inline("children")
        )
        for level in self._levels[1:]:
            expanded = lookup_join(
                frontier.filter(_may_reach_min_overlap()), level, ["element", "node"]
            )
            frontier = expanded.select(*probe_columns, inline("children"))
        return frontier


def _explode_elements(lists: DataFrame) -> DataFrame:
    """Explode each list to one row per `element`, with the preceding elements (`commoner`) and their bitmap (`bits`)."""
    exploded = lists.select("*", posexplode("list").alias("before", "element"))
    prefix_bitmap = expr(
        "aggregate(commoner, 0L, (bits, other) -> bits | shiftleft(1L, int(other % 64)))"
    )
    return (
        exploded.withColumn("commoner", F.slice("list", 1, col("before")))
        .withColumn("bits", prefix_bitmap)
        .drop("before")
    )


def _may_reach_min_overlap() -> Column:
    return bit_count(col("wanted").bitwiseAND(col("bits"))) >= col("needed_bits")
