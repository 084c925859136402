"""Build and parse job board URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    rtrim,
    substr,
    substring_index,
    when,
)

PAGE_PARAMETER = "?page="


def listing_id(href: Column) -> Column:
    """Return the last segment of `href`, ignoring trailing slashes and keeping any query string."""
    return substring_index(rtrim(href, lit("/")), "/", -1)


def build_listing_url(href: Column, base_url: str) -> Column:
    """Build a listing's URL by appending the unmodified `href` to `base_url`."""
    return concat(lit(base_url), href)


def extract_listing_id_from_url(url: Column, base_url: str) -> Column:
    """Extract the listing id from a detail page URL, or null if it lacks the `base_url` prefix."""
    return when(
        url.startswith(base_url), listing_id(substr(url, lit(len(base_url) + 1)))
    )


def build_index_url(path: Column | str, page_no: Column, base_url: str) -> Column:
    """Build the URL of index page `page_no` for `path`."""
    return concat(lit(base_url), path, lit(PAGE_PARAMETER), page_no.cast("string"))


def is_index_url(url: Column | str) -> Column:
    """Return whether a URL points to an index page rather than a detail page."""
    return contains(url, lit(PAGE_PARAMETER))
