"""Extract the main text of each page by diffing it against its nearest pages in URL order.

Pages with nearby URLs come from one template, or from a few. Each page is therefore compared with the nearest
preceding and following pages on its host that have the same first line, falling back to the adjacent pages.
Their lines are aligned, and the shared lines are removed. Where markup is available, it provides two
corrections: prose inside an article element is kept even if a neighbour quotes it, and boilerplate that no
neighbour shares, such as comments or the menu of a host's only page, is still removed.

Neighbours are looked up within a *neighbourhood*, a contiguous range of URLs that starts at a page selected by
its hash. Each partition (slice) holds whole neighbourhoods, so a skewed host is spread over many tasks and the
result does not depend on the partitioning. HTML is parsed map-side, and only its text is shuffled, once.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ludomart.llm.extraction.alignment import find_lcs_indices
from ludomart.llm.extraction.lines import (
    FURNITURE,
    IN_ARTICLE,
    LINK,
    PROSE,
    extract_html_lines,
)
from ludomart.llm.support.batches import limit_batch_bytes, text_or_empty
from ludomart.session import get_full_parallelism

NEIGHBOURHOOD_PAGES = 1024
# A neighbour sharing more than this fraction of a page's content is a duplicate and cannot identify the template.
DUPLICATE_PAGE_THRESHOLD = 0.8

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^#]*)"
_SORT_KEY_COLUMNS = ("host", "path", "tie")
_SORT_KEY_SCHEMA = "struct<host: string, path: string, tie: long>"
_ROWS_PER_BATCH = 256
_MAX_NEIGHBOURHOOD_BYTES = 32 << 20
_BYTES_PER_EMPTY_PAGE = 1000
_PARSED_SCHEMA = pa.schema(
    {
        "slice": pa.int32(),
        "visiting": pa.bool_(),
        "host": pa.string(),
        "path": pa.string(),
        "tie": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "lines": pa.string(),
        "marks": pa.binary(),
    }
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "shared_lines": pa.int32(),
        "furniture_lines": pa.int32(),
    }
)

BatchIterator = Iterator[pa.RecordBatch]
SortKey = tuple[str, str, int]


def extract_main_text(
    pages_df: DataFrame,
    neighbourhood_pages: int = NEIGHBOURHOOD_PAGES,
    slices: int | None = None,
) -> DataFrame:
    """Return page_id, url and the main `text` (one line per HTML block) for each row of page_id, url and html.

    `shared_lines` counts the lines removed by diffing, and `furniture_lines` the remaining lines removed as
    boilerplate based on their markup. `neighbourhood_pages` is the average number of pages per neighbourhood.
    `slices` is the number of partitions and defaults to Spark's shuffle parallelism.

    Null or empty HTML yields empty text, and pages are never truncated. A page with no host, or with no
    neighbour on its host, is cleaned using markup only. Pages with the same URL are ordered by a hash
    of page_id, which may be null. Duplicate input rows produce duplicate output rows. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    spark = pages_df.sparkSession
    limit_batch_bytes(spark)
    keyed_df = pages_df.select(
        F.lower(
            F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.xxhash64("page_id", "url").alias("tie"),
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        text_or_empty("html").alias("html"),
    )
    boundaries = _compute_partition_boundaries(
        keyed_df, slices or get_full_parallelism(spark), neighbourhood_pages
    )

    def parse_batches(batches: BatchIterator) -> BatchIterator:
        return _rows_to_batches(
            _parse_and_partition(_batches_to_rows(batches), boundaries), _PARSED_SCHEMA
        )

    def extract_batches(batches: BatchIterator) -> BatchIterator:
        return _rows_to_batches(
            _extract_sorted_pages(_batches_to_rows(batches), neighbourhood_pages),
            _EXTRACTED_SCHEMA,
        )

    return (
        keyed_df.mapInArrow(parse_batches, from_arrow_schema(_PARSED_SCHEMA))
        .repartitionById(len(boundaries) + 1, "slice")
        .sortWithinPartitions(*_SORT_KEY_COLUMNS, "lines", "marks")
        .mapInArrow(extract_batches, from_arrow_schema(_EXTRACTED_SCHEMA))
    )


def _compute_partition_boundaries(
    keyed_df: DataFrame, slices: int, neighbourhood_pages: int
) -> list[tuple[SortKey, SortKey]]:
    """Return the sort keys just before and just after each partition boundary, in order, without reading HTML.

    Keys are range-partitioned evenly, and each range contributes a boundary where its first neighbourhood starts.
    """

    def find_first_boundary(batches: BatchIterator) -> BatchIterator:
        for prev_key, next_key in pairwise(
            row["key"] for row in _batches_to_rows(batches)
        ):
            if next_key != prev_key and next_key["tie"] % neighbourhood_pages == 0:
                yield pa.RecordBatch.from_pylist(
                    [{"last": prev_key, "first": next_key}]
                )
                return

    sorted_keys_df = (
        keyed_df.select(F.struct(*_SORT_KEY_COLUMNS).alias("key"))
        .repartitionByRange(slices, "key")
        .sortWithinPartitions("key")
    )
    boundaries = sorted_keys_df.mapInArrow(
        find_first_boundary, f"last {_SORT_KEY_SCHEMA}, first {_SORT_KEY_SCHEMA}"
    ).collect()
    return sorted(
        (tuple(prev_key), tuple(next_key)) for prev_key, next_key in boundaries
    )


def _parse_and_partition(
    pages: Iterable[dict], boundaries: list[tuple[SortKey, SortKey]]
) -> Iterator[dict]:
    """Parse each page and assign its partition, replicating boundary pages to the adjacent partition as neighbours."""
    start_keys = [start_key for _, start_key in boundaries]
    for page in pages:
        lines, flags = extract_html_lines(page.pop("html"))
        key = tuple(page[name] for name in _SORT_KEY_COLUMNS)
        partition_id = bisect_right(start_keys, key)
        page |= {"lines": "\n".join(lines), "marks": bytes(flags)}
        yield page | {"slice": partition_id, "visiting": False}
        if partition_id > 0 and key == start_keys[partition_id - 1]:
            yield page | {"slice": partition_id - 1, "visiting": True}
        if partition_id < len(boundaries) and key == boundaries[partition_id][0]:
            yield page | {"slice": partition_id + 1, "visiting": True}


@dataclass(frozen=True, eq=False)
class _Page:
    """A parsed row with its lines and its number of consecutive occurrences in the input."""

    row: dict
    lines: list[str]
    repeats: int

    def extract(
        self, similar_pages: list["_Page"], adjacent_pages: list["_Page"]
    ) -> dict:
        flags = self.row["marks"]
        content_indices = self._content()
        prose_indices = {
            i
            for i in content_indices
            if flags[i] & IN_ARTICLE and flags[i] & (PROSE | LINK) == PROSE
        }
        shared_indices = (
            self._template(similar_pages, content_indices)
            or self._template(adjacent_pages, content_indices)
        ) - prose_indices
        output_indices = sorted(content_indices - shared_indices)
        return self.row | {
            "text": "\n".join(self.lines[i] for i in output_indices),
            "shared_lines": len(shared_indices),
            "furniture_lines": len(self.lines)
            - len(shared_indices)
            - len(output_indices),
        }

    def _template(
        self, neighbours: list["_Page"], content_indices: set[int]
    ) -> set[int]:
        """Return the indices of lines that align with every same-host neighbour, ignoring duplicates of this page."""
        host = self.row["host"]
        alignments = [
            find_lcs_indices(self.lines, other.lines)
            for other in neighbours
            if host and other.row["host"] == host
        ]
        valid_alignments = [
            indices
            for indices in alignments
            if self._size(indices & content_indices)
            <= DUPLICATE_PAGE_THRESHOLD * self._size(content_indices)
        ]
        return set.intersection(*valid_alignments) if valid_alignments else set()

    def _content(self) -> set[int]:
        """Return the indices of non-boilerplate lines: those in an article if any, otherwise all but link-only lines."""
        flags = self.row["marks"]
        candidate_indices = [
            i for i, line_flags in enumerate(flags) if not line_flags & FURNITURE
        ]
        article_indices = {i for i in candidate_indices if flags[i] & IN_ARTICLE}
        return article_indices or {i for i in candidate_indices if not flags[i] & LINK}

    def _size(self, indices: set[int]) -> int:
        return sum(len(self.lines[i]) for i in indices)


def _extract_sorted_pages(
    rows: Iterable[dict], neighbourhood_pages: int
) -> Iterator[dict]:
    pages = (
        _Page(row, row["lines"].splitlines(), sum(1 for _ in duplicates))
        for row, duplicates in groupby(rows)
    )
    for preceding, neighbourhood, following in _iter_neighbourhoods(
        pages, neighbourhood_pages
    ):
        pages_by_first_line = defaultdict(list)
        for page in neighbourhood:
            pages_by_first_line[page.row["host"], *page.lines[:1]].append(page)
        similar_pages = _map_adjacent_pages(pages_by_first_line.values())
        adjacent_pages = _map_adjacent_pages([preceding + neighbourhood + following])
        for page in neighbourhood:
            if not page.row["visiting"]:
                yield from repeat(
                    page.extract(similar_pages[page], adjacent_pages[page]),
                    page.repeats,
                )


def _iter_neighbourhoods(
    pages: Iterable[_Page], mean_pages: int
) -> Iterator[tuple[list[_Page], ...]]:
    """Yield (preceding, neighbourhood, following) page lists; the first and last hold at most one page each."""
    preceding, neighbourhood, size_bytes = [], [], 0
    for page in pages:
        if neighbourhood and (
            page.row["tie"] % mean_pages == 0 or size_bytes > _MAX_NEIGHBOURHOOD_BYTES
        ):
            yield preceding, neighbourhood, [page]
            preceding = neighbourhood[-1:]
            neighbourhood = []
            size_bytes = 0
        neighbourhood.append(page)
        size_bytes += len(page.row["lines"]) + _BYTES_PER_EMPTY_PAGE
    yield preceding, neighbourhood, []


def _map_adjacent_pages(sequences: Iterable[list[_Page]]) -> dict[_Page, list[_Page]]:
    """Map each page to the pages directly before and after it in its sequence."""
    adjacent_pages = defaultdict(list)
    for sequence in sequences:
        for left, right in pairwise(sequence):
            adjacent_pages[left].append(right)
            adjacent_pages[right].append(left)
    return adjacent_pages


def _batches_to_rows(batches: BatchIterator) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _rows_to_batches(rows: Iterator[dict], schema: pa.Schema) -> BatchIterator:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)
