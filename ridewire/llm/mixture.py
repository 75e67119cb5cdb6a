"""Mixing a corpus to target weights over a tree of domains, languages and sources.

A token budget flows down the tree by weight.  A node that cannot supply its
share passes the shortage to its siblings, and only what the siblings cannot
supply either goes back to their parent's level.  Each leaf then reads its
documents in seeded random order, epoch after epoch, until its share is full.

Everything is a DataFrame operation.  The random order is a hash, so a leaf's
selection is a threshold on it: token sums per hash range find the range in
which the share fills up, and only that range is put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.llm.common import stored

SPAN_BITS = 16  # 65,536 hash ranges per leaf, of which one is put in order


def count_tokens(text: Column) -> Column:
    """White-space separated words of a text; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(column: Column, weights: Mapping[str, float], default: float) -> Column:
    if not weights:
        return F.lit(float(default))
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))
    return F.coalesce(F.try_element_at(table, column), F.lit(float(default)))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float,
                 max_epochs: int, default_weight: float = 1.0) -> DataFrame:
    """Share ``budget`` tokens among ``leaves`` (the level columns and ``supply``).

    ``weights`` maps a level to the weights of its values; values not named
    have ``default_weight``.  Siblings share in proportion to their weights,
    up to ``max_epochs`` times their supply; a node of weight 0 gets nothing.

    Returns the leaves with ``share``.
    """
    for level in levels:
        leaves = leaves.withColumn(f"w_{level}", _weight(F.col(level), weights.get(level, {}), default_weight))
    leaves = leaves.withColumn("room", F.when(F.least(*(F.col(f"w_{x}") for x in levels), F.lit(1.0)) > 0,
                                              F.col("supply") * float(max_epochs)).otherwise(0.0))
    parents: list[str] = []
    shared = leaves.withColumn("share", F.lit(float(budget)))
    for level in levels:
        # the node's room is its leaves' room; each leaf row carries its node's numbers down
        node = Window.partitionBy(*parents, level)
        shared = shared.withColumn("node_room", F.sum("room").over(node))
        nodes = shared.groupBy(*parents, level).agg(
            F.first("share").alias("parent_share"), F.first("node_room").alias("room"), F.first(f"w_{level}").alias("weight"))
        nodes = nodes.where("weight > 0 and room > 0")
        order = Window.partitionBy(*parents).orderBy(F.col("room") / F.col("weight"), level)
        filled = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", (F.col("parent_share") - filled) / rest)
        # nodes are in order of how soon they run out: up to the first that does not, all give what they have
        lasting = F.when(F.col("room") / F.col("weight") > F.col("rate"), F.col("rate"))
        everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        nodes = nodes.withColumn("fair", F.first(lasting, ignorenulls=True).over(everyone))
        share = F.least("room", F.coalesce(F.col("weight") * F.col("fair"), F.col("room")))
        shared = shared.drop("share", "node_room").join(nodes.select(*parents, level, share.alias("share")), [*parents, level])
        parents.append(level)
    return shared.select(*levels, "supply", "share")


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
        budget: int | None = None, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Rows of ``docs`` chosen so that token counts follow the tree's weights.

    ``levels`` names the tree's levels, top first, and how a row's value is
    read from the struct ``doc`` that holds its columns; null values form the
    node ``unknown``.  ``budget`` is in words and
    defaults to those of the whole table.  A leaf's order is a hash of seed,
    epoch and doc_id, so repeated rows enter together.  The row with which a
    share fills up is the last to enter.  Texts without words are never chosen:
    they fill no share.  An empty table gives an empty result.

    Returns the columns of ``docs`` inside a struct ``doc``, with the level
    columns, ``epoch`` (from 0) and ``tokens``.
    """
    names = list(levels)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    rows = rows.select("doc", *(F.coalesce(v.cast("string"), F.lit("unknown")).alias(k) for k, v in levels.items()))

    def place(epoch: Column) -> Column:
        """Where a row stands in an epoch's order, from 0 to 2**63 - 1."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("doc.doc_id")), 1)

    span = F.shiftright("place", 63 - SPAN_BITS)
    tokens = count_tokens(F.col("doc.text"))
    supply = stored(rows.groupBy(*names).agg(F.sum(tokens).alias("supply")).where("supply > 0"), "leaf-supply")
    total = supply.agg(F.sum("supply")).first()[0] or 0
    shares = leaf_budgets(supply, names, weights, total if budget is None else budget, max_epochs)
    # whole epochs first, then the part of one more that is left
    epochs = F.floor(F.col("share") / F.col("supply") + 1e-9)
    shares = stored(shares.select(*names, epochs.cast("int").alias("epochs"),
                                  (F.col("share") - F.col("supply") * epochs).alias("left")), "leaf-shares")

    # a leaf's last epoch: sums per hash range, then order within the range where the share fills up
    last = rows.join(shares.where("left > 0.5"), names).withColumn("place", place(F.col("epochs")))
    sums = last.groupBy(*names, span.alias("span")).agg(F.sum(tokens).alias("tokens"), F.first("left").alias("left"))
    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("span")) - F.col("tokens")
    cuts = sums.withColumn("before", before).where("before < left and before + tokens >= left")
    cuts = stored(cuts.select(*names, "span", (F.col("left") - F.col("before")).alias("needed")), "leaf-cuts")
    inner = last.join(cuts, names).where(span == F.col("span")).select(*names, "place", "needed", tokens.alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place")) - F.col("tokens")
    bounds = inner.withColumn("before", before).where("before < needed").groupBy(*names).agg(F.max("place").alias("bound"))
    bounds = stored(shares.drop("left").join(bounds, names, "left"), "leaf-bounds")

    partly = F.coalesce(place(F.col("epochs")) <= F.col("bound"), F.lit(False))
    copies = F.col("epochs") + partly.cast("int")
    chosen = rows.join(bounds, names).withColumn("copies", copies).where("copies > 0")
    chosen = chosen.withColumn("tokens", tokens).where("tokens > 0")
    return chosen.select("doc", *names, F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"), "tokens")
