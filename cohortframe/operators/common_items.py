"""Align items across printed item orders using a mapping table.

An item's position in its scoring key does not identify it across orders, so unmapped orders are kept separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.expressions import constant
from cohortframe.model.instruments import ANY_ORDER, RATING_SCALES

COMMON_ITEM_SET = "common"

_ITEMS_BY_SCORE_AND_ORDER = {
    (score, order): [instrument.items[number - 1] for number in numbers]
    for instrument in RATING_SCALES
    for order, key in instrument.keys.items()
    for score, numbers in key.scores.items()
}


def _get_common_positions(
    item_map: DataFrame | None,
) -> dict[str, dict[str, list[int]]]:
    """Return scoring-key positions sorted by common number, per score and order that maps one-to-one onto 1..n."""
    common_numbers = {}
    if item_map is not None:
        items, orders = {
            item
            for score_items in _ITEMS_BY_SCORE_AND_ORDER.values()
            for item in score_items
        }, {order for _, order in _ITEMS_BY_SCORE_AND_ORDER}
        known_items = item_map.where(
            F.col("item").isin(*items) & F.col("item_order").isin(*orders)
        )
        unique_number = F.when(
            F.min("common_no") == F.max("common_no"), F.min("common_no")
        ).otherwise(0)
        common_numbers = {
            (item, order): number
            for item, order, number in known_items.groupBy("item", "item_order")
            .agg(unique_number)
            .collect()
        }
    positions: dict[str, dict[str, list[int]]] = {}
    for (score, order), items in _ITEMS_BY_SCORE_AND_ORDER.items():
        expected = list(range(1, len(items) + 1))
        actual = (
            expected
            if order == ANY_ORDER
            else [common_numbers.get((item, order), 0) for item in items]
        )
        if sorted(actual) == expected:
            positions.setdefault(score, {})[order] = list(map(actual.index, expected))
    return positions


def align_item_order(ratings: DataFrame, item_map: DataFrame | None) -> DataFrame:
    """Add ``item_set`` to ``explode_by_score`` rows and reorder ``values`` so each index is one item within a set.

    The set is ``common`` for the orders that ``item_map`` covers, and otherwise the order itself.
    """
    positions_by_order = constant(
        _get_common_positions(item_map), "map<string,map<string,array<int>>>"
    )[F.col("score_name")]
    positions = positions_by_order[F.col("item_order")]
    return ratings.withColumns(
        {
            "values": F.coalesce(
                F.transform(positions, lambda position: F.get("values", position)),
                "values",
            ),
            "item_set": F.when(positions.isNotNull(), COMMON_ITEM_SET).otherwise(
                F.col("item_order")
            ),
        }
    )
