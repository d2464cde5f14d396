"""Frequent itemset mining with the count distribution algorithm (Agrawal and Shafer, 1996).

Each pass extends the previous pass's frequent itemsets by one item on the map side and shuffles only
counts. FP-growth would send all rows containing a popular item to a single task's FP-tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.joins import lookup
from vacancylake.operators.staging import materialize, materialize_with_metrics


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return every ``itemset`` contained in at least ``min_count`` rows, with its support ``count``.

    ``baskets`` has ``items``, a sorted set, and ``copies``, the number of rows with that set. It is scanned
    once per itemset size, so it should be materialized. An itemset is only extended with items that sort
    after its last one, so each itemset is generated exactly once.
    """
    empty_itemset = F.array().cast(baskets.schema["items"].dataType)
    matches = baskets.withColumns({"parent": F.lit(-1), "last_place": F.lit(-1)})
    levels = []
    while not levels or levels[-1].count:
        candidates = matches.select(
            "*", F.posexplode("items").alias("place", "item")
        ).filter("place > last_place")
        support_counts = candidates.groupBy("parent", "item").agg(
            F.sum("copies").alias("count")
        )
        frequent = support_counts.filter(F.col("count") >= min_count)
        if levels:
            frequent = lookup(
                frequent,
                levels[-1].select(F.col("set_id").alias("parent"), "itemset"),
                ["parent"],
                ["item"],
            )
        itemset = F.array_append(
            F.col("itemset") if levels else empty_itemset, F.col("item")
        )
        level = materialize_with_metrics(
            frequent.withColumns(
                {"itemset": itemset, "set_id": F.monotonically_increasing_id()}
            )
        )
        levels.append(level)

        matches = lookup(
            candidates,
            level.only("parent", "item", "set_id"),
            ["parent", "item"],
            ["items"],
        ).select(
            "items",
            "copies",
            F.col("set_id").alias("parent"),
            F.col("place").alias("last_place"),
        )
        if not level.fits_broadcast:
            matches = materialize(matches)
    return reduce(
        DataFrame.unionByName,
        (level.rows.select("itemset", "count") for level in levels),
    )
