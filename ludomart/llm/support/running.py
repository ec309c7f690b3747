"""Running sums and maxima within an array, with built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludomart.functions.expressions import let

_SCAN_BLOCK_SIZE = 128


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """For each integer of an array, all earlier ones folded with the associative `combine`, starting from 0.

    Appending to an array copies it, so a long array is scanned in blocks rather than in one go.
    """

    def scan(items: Column, start: Column) -> Column:
        def extend(seen: Column, item: Column) -> Column:
            return F.concat(seen, F.array(combine(F.element_at(seen, -1), item)))

        return F.slice(F.aggregate(items, F.array(start), extend), 1, F.size(items))

    def cut(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda a, b: combine(a, b)),
        )
        return let(
            let(totals, lambda items: scan(items, F.lit(0))),
            lambda carried: F.flatten(F.zip_with(blocks, carried, scan)),
        )

    return let(let(values, cut), scan_blocks)
