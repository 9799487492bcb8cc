"""Pagination parsing for HTTP ``Link`` headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemicycle.functions.columns import as_column

_PAGE_PARAM_PATTERN = r"^[^?#]*\?(?:[^#]*?&)??pagina=(-?\d+)(?:[&#]|\z)"
_PAGE_NUMBER_LIMIT = 2**40


def parse_next_page(header: Column | str, current_page: Column | str) -> Column:
    """Extract the page number from the header's first ``rel="next"`` link, or null if there is no such link.

    Falls back to ``current_page + 1`` if the link has no page number.
    """
    next_link = F.get(
        F.filter(F.split(header, ","), lambda link: link.contains('rel="next"')), 0
    )
    page_param = F.regexp_extract(
        F.regexp_extract(next_link, "<([^>]*)>", 1), _PAGE_PARAM_PATTERN, 1
    )
    page_number = F.coalesce(
        page_param.try_cast("double"), as_column(current_page) + 1.0
    )
    clamped_page = F.greatest(
        F.least(page_number, F.lit(_PAGE_NUMBER_LIMIT)), F.lit(-_PAGE_NUMBER_LIMIT)
    )
    return F.when(next_link.isNotNull(), clamped_page.cast("bigint"))
