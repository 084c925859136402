"""Extract listing records from the HTML of index pages (both card layouts) and detail pages.

Pages are parsed in the task that scans them, so only the extracted fields are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    get,
    inline_outer,
    isnull,
    lit,
    octet_length,
    transform,
    when,
)

from jobtide.functions.dates import (
    parse_iso_date,
    parse_age_days,
    resolve_relative_date,
)
from jobtide.functions.links import listing_id, build_listing_url
from jobtide.functions.markup import Selector, read_markup
from jobtide.functions.salary import salary_line, find_salary_tag
from jobtide.functions.text import null_if_empty
from jobtide.operators.captures import (
    INDEX_PAGE_KEY,
    PAGE_KEY,
    flag_pages_before_first_empty,
    tag_index_pages,
)
from jobtide.schemas import INT, TEXT, struct
from jobtide.settings import CrawlSettings

# Field selectors for the job board's legacy and modern card layouts.
CARD_MARKUP = {
    "legacy": Selector(
        "article.job",
        every=True,
        fields={
            "href": Selector("a.title", attribute="href"),
            "title": Selector("a.title"),
            "company": Selector("li.company span"),
            "region": Selector("li.region"),
            "date_text": Selector("time", attribute="datetime"),
        },
    ),
    "modern": Selector(
        "li.new-listing-container",
        every=True,
        fields={
            "hrefs": Selector("a.listing-link--unlocked", attribute="href", every=True),
            "title": Selector(".new-listing__header__title__text"),
            "heading": Selector("h3.new-listing__header__title", separator=" "),
            "company": Selector(".new-listing__company-name", separator=" "),
            "region": Selector(".new-listing__company-headquarters", separator=" "),
            "tags": Selector(
                ".new-listing__categories__category", separator=" ", every=True
            ),
            "age_label": Selector(".new-listing__header__icons__date", separator=" "),
        },
    ),
}
# Field selectors for detail pages.
DETAIL_MARKUP = {
    "description": Selector(
        ".lis-container__job__content__description", separator="\n"
    ),
    "dates": Selector("time", attribute="datetime", every=True),
}
# Substring that identifies a listing link in a modern card.
LISTING_PATH = "/remote-jobs/"

KEPT = "kept"
CARD = struct(
    card_no=INT,
    layout=TEXT,
    outcome=TEXT,
    id=TEXT,
    url=TEXT,
    title=TEXT,
    company=TEXT,
    location_restriction=TEXT,
    date_text=TEXT,
    age_days=INT,
    salary_raw=TEXT,
)
# Sort key that puts cards in the order they were crawled.
CRAWL_ORDER = ("run_id", "crawl_order", "category", "path_no", "page_no", "card_no")


def parse_cards(pages: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Replace `html` with three arrays of `CARD` structs, each in document order.

    `legacy` and `modern` hold all cards of that layout, with an `outcome` of `KEPT` or the
    rejection reason. `cards` holds the page's listings: the kept legacy cards if the page has any
    legacy card (even a rejected one), otherwise the kept modern cards.
    """
    return _with_cards(read_markup(pages, CARD_MARKUP), settings)


def extract_details(pages: DataFrame) -> DataFrame:
    """Replace `html` with the page's first machine-readable date, description and salary line."""
    return _with_details(read_markup(pages, DETAIL_MARKUP))


def parse_pages(pages: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Replace `html` with `cards` and the detail fields in a single pass over all pages."""
    parsed = read_markup(pages, CARD_MARKUP | DETAIL_MARKUP)
    return _with_details(_with_cards(parsed, settings)).drop("legacy", "modern")


def explode_kept_cards(
    pages: DataFrame, array_column: str, page_columns: Sequence[Column | str]
) -> DataFrame:
    """Explode one of the arrays from `parse_cards` into one row per kept card."""
    # With plain `inline`, Catalyst infers a filter that would recompute every card.
    return pages.select(*page_columns, inline_outer(array_column)).filter(
        col("outcome") == KEPT
    )


def extract_listings(index_pages: DataFrame) -> DataFrame:
    """Return one row per listing on each tagged index page.

    Modern cards are dated relative to the page's fetch time, so a replay gives the same dates.
    """
    posted_date = resolve_relative_date(col("fetched_at"), col("age_days")).cast(
        "string"
    )
    return (
        explode_kept_cards(
            index_pages, "cards", [*INDEX_PAGE_KEY, "crawl_order", "fetched_at"]
        )
        .withColumn("date_text", coalesce("date_text", posted_date))
        .drop("outcome", "age_days")
    )


def enrich_listings(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Enrich each card with its selected detail page, joined on run and URL.

    The card's date and salary take precedence unless null or empty. The join is not skewed: a run
    has one selected page per URL, and its cards come only from the configured index pages.
    """
    detail_fields = details.select(
        *PAGE_KEY,
        col("date_text").alias("page_date"),
        col("salary_raw").alias("page_salary"),
        "description_raw",
    )
    return (
        listings.join(detail_fields, list(PAGE_KEY), "left")
        .withColumns(
            {
                "date_posted": parse_iso_date(
                    coalesce(null_if_empty("date_text"), "page_date")
                ),
                "salary_raw": coalesce(null_if_empty("salary_raw"), "page_salary"),
            }
        )
        .drop("date_text", "page_date", "page_salary")
    )


def extract_crawled_listings(
    pages: DataFrame, sources: DataFrame, settings: CrawlSettings
) -> DataFrame:
    """Extract listings from each configured path's selected pages, up to its first empty page."""
    index_pages = tag_index_pages(pages, sources, settings)
    if settings.max_pages > 1:
        index_pages = flag_pages_before_first_empty(index_pages).filter("is_kept")
    return extract_listings(index_pages)


def describe_pages(pages: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Replace `html` with its size in bytes, card layout and listing count."""
    layout = (
        when(array_size("legacy") > 0, "legacy")
        .when(array_size("modern") > 0, "modern")
        .otherwise("none")
    )
    return (
        parse_cards(
            pages.withColumn("html_bytes", octet_length("html").cast("long")), settings
        )
        .withColumns(
            {"layout": layout, "listing_count": array_size("cards").cast("long")}
        )
        .drop("legacy", "modern", "cards")
    )


def _with_details(parsed: DataFrame) -> DataFrame:
    return parsed.withColumns(
        {
            "date_text": get(array_compact("dates"), 0),
            "salary_raw": salary_line("description"),
            "description_raw": null_if_empty("description"),
        }
    ).drop(*DETAIL_MARKUP)


def _with_cards(parsed: DataFrame, settings: CrawlSettings) -> DataFrame:
    legacy = transform(
        "legacy", lambda card, index: _parse_legacy_card(card, index, settings)
    )
    modern = transform(
        transform("modern", _resolve_modern_fields),
        lambda card, index: _parse_modern_card(card, index, settings),
    )
    layout_cards = when(array_size("legacy") > 0, col("legacy")).otherwise(
        col("modern")
    )
    return parsed.withColumns({"legacy": legacy, "modern": modern}).withColumn(
        "cards", F.filter(layout_cards, lambda card: card.outcome == KEPT)
    )


def _parse_legacy_card(card: Column, index: Column, settings: CrawlSettings) -> Column:
    href = coalesce(card.href, lit(""))
    return _build_card_struct(
        card_no=index + 1,
        layout=lit("legacy"),
        outcome=when(isnull(card.title), "no_link").otherwise(KEPT),
        id=listing_id(href),
        url=build_listing_url(href, settings.base_url),
        title=card.title,
        company=card.company,
        location_restriction=card.region,
        date_text=card.date_text,
    )


def _resolve_modern_fields(card: Column) -> Column:
    """Resolve the link, title and age that determine a modern card's outcome."""
    href = get(F.filter(card.hrefs, lambda link: link.contains(LISTING_PATH)), 0)
    title = when(card.title != "", card.title).when(card.heading != "", card.heading)
    return (
        card.withField("href", href)
        .withField("title", title)
        .withField("age_days", parse_age_days(card.age_label))
    )


def _parse_modern_card(card: Column, index: Column, settings: CrawlSettings) -> Column:
    href = card.href
    title = card.title
    age_days = card.age_days
    outcome = (
        when(isnull(href), "no_link")
        .when(isnull(title), "no_title")
        .when(isnull(age_days), "unknown_age")
        .when(age_days > settings.max_age_days, "too_old")
        .otherwise(KEPT)
    )
    return _build_card_struct(
        card_no=index + 1,
        layout=lit("modern"),
        outcome=outcome,
        id=listing_id(href),
        url=build_listing_url(href, settings.base_url),
        title=title,
        company=card.company,
        location_restriction=card.region,
        age_days=age_days,
        salary_raw=find_salary_tag(card.tags),
    )


def _build_card_struct(**values: Column) -> Column:
    """Build a `CARD` struct from the given values, filling missing fields with null."""
    missing = {f.name: lit(None).cast(f.dataType) for f in CARD if f.name not in values}
    return F.struct(*((values | missing)[name].alias(name) for name in CARD.names))
