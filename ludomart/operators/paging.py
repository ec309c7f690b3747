"""Determine where pagination stops for each fetch of a paginated list.

A client reads pages sequentially until it hits a stop condition. Here all fetches are evaluated in
parallel: every page emits candidate stop pages, and each fetch stops at its lowest candidate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomart.functions.expressions import nested_lit

MISSING_PAGE = "missing_page"
BAD_PAGE = "bad_page"
EMPTY_PAGE = "empty_page"
LAST_PAGE = "last_page"
PAGE_CAP = "page_cap"

# A page's outcome is encoded as an index into this list. Later entries take precedence.
_PAGE_OUTCOMES = [MISSING_PAGE, BAD_PAGE, EMPTY_PAGE, LAST_PAGE, "go_on"]
_MISSING, _BAD, _EMPTY, _LAST, _GO_ON = range(len(_PAGE_OUTCOMES))

_PAGES_PER_BLOCK = 4096

PageCap = Column | int | None


def is_within_page_cap(max_pages: PageCap) -> Column:
    """Check that `page_no` is between 1 and `max_pages`. Null means no cap; 0 allows no pages."""
    return (F.col("page_no") >= 1) & F.coalesce(
        F.col("page_no") <= F.lit(max_pages), F.lit(True)
    )


def find_stop_pages(
    pages: DataFrame,
    fetch_keys: Sequence[str],
    max_pages: PageCap = None,
    stop_at_empty_page: bool = True,
) -> DataFrame:
    """Return one row per fetch with its `stop_page` and `stop_reason`.

    `pages` needs the `fetch_keys` columns, `page_no`, `is_good`, `record_count` and `has_next`.
    Duplicate pages are tolerated. Only aggregations are used, so a fetch may have any number of pages.
    """
    outcome_sql = f"""CASE
        WHEN NOT is_good THEN {_BAD}
        WHEN record_count = 0 AND {stop_at_empty_page} THEN {_EMPTY}
        WHEN NOT has_next THEN {_LAST}
        ELSE {_GO_ON} END"""
    # Emit each page's outcome, and default the next page and page 1 to missing. Actual outcomes override the defaults.
    candidates_sql = f"stack(3, bigint(page_no), {outcome_sql}, page_no + 1L, {_MISSING}, 1L, {_MISSING})"
    return (
        pages.selectExpr(*fetch_keys, f"{candidates_sql} AS (number, finding)")
        .groupBy(*fetch_keys, "number")
        .agg(F.max("finding").alias("finding"))
        .where(f"number >= 1 AND finding != {_GO_ON}")
        .groupBy(*fetch_keys)
        .agg(
            F.min("number").alias("number"),
            F.min_by("finding", "number").alias("finding"),
        )
        .withColumns(
            {
                "cap": F.lit(max_pages).cast("int"),
                "reasons": nested_lit(_PAGE_OUTCOMES, "array<string>"),
            }
        )
        .selectExpr(
            *fetch_keys,
            f"IF(number > cap, '{PAGE_CAP}', reasons[finding]) AS stop_reason",
            "int(least(number, cap)) AS stop_page",
        )
    )


def filter_to_read_pages(
    df: DataFrame, stop_pages: DataFrame, fetch_keys: Sequence[str]
) -> DataFrame:
    """Keep the pages or records whose `page_no` is between 1 and their fetch's `stop_page`.

    The join key includes a page block ID, which spreads a very long fetch across many tasks.
    """
    blocks = stop_pages.select(
        *fetch_keys,
        "stop_page",
        F.explode(F.sequence(F.lit(0), _page_block_id("stop_page"))).alias("_block"),
    )
    return (
        df.withColumn("_block", _page_block_id("page_no"))
        .join(blocks, [*fetch_keys, "_block"])
        .where("page_no BETWEEN 1 AND stop_page")
        .drop("_block", "stop_page")
    )


def compute_record_offsets(pages: DataFrame, fetch_keys: Sequence[str]) -> DataFrame:
    """Return each page's record offset within its fetch as `records_before`. Pages must be distinct.

    The running sum is computed within blocks and then across them, so a long fetch cannot overload one task.
    """
    pages_with_block = pages.withColumn("_block", _page_block_id("page_no"))
    record_count = F.col("record_count")
    block_offset = (
        F.sum(record_count).over(Window.partitionBy(*fetch_keys).orderBy("_block"))
        - record_count
    )
    offset_in_block = (
        F.sum(record_count).over(
            Window.partitionBy(*fetch_keys, "_block").orderBy("page_no")
        )
        - record_count
    )
    blocks = (
        pages_with_block.groupBy(*fetch_keys, "_block")
        .agg(F.sum(record_count).alias("record_count"))
        .select(*fetch_keys, "_block", block_offset.alias("before_block"))
    )
    return pages_with_block.join(blocks, [*fetch_keys, "_block"]).select(
        *fetch_keys,
        "page_no",
        (F.col("before_block") + offset_in_block).alias("records_before"),
    )


def _page_block_id(page_column: str) -> Column:
    return F.expr(f"{page_column} div {_PAGES_PER_BLOCK}")
