"""Cutting many stretches out of one text, with built-in functions only.

Finding a position in UTF-8 means reading up to it, which is quadratic for a long text with many
stretches. In UTF-32 every position is known at once.
"""

import codecs
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludomart.functions.expressions import let

SubstringFn = Callable[[Column, Column], Column]


def with_substring_fn(text: Column, use: Callable[[SubstringFn], Column]) -> Column:
    """What `use` makes of a function from a start and an exclusive end, in code points from 0, to the text there."""
    return let(
        F.encode(text, "UTF-32"), lambda wide: use(partial(_substring_utf32, wide))
    )


def _substring_utf32(wide: Column, start: Column, end: Column) -> Column:
    # The decoder swallows one leading byte order mark, which must not be one that the text has.
    marked = F.concat(
        F.lit(codecs.BOM_UTF32_BE), wide.substr(4 * start + 1, 4 * (end - start))
    )
    return F.decode(marked, "UTF-32")
