"""Tests for cards, detail pages, retries and pagination on synthetic pages, some deliberately malformed."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.functions.markup import Selector, read_markup
from jobtide.operators import captures, extract
from jobtide.schemas import CAPTURES, CRAWL_SOURCES
from jobtide.settings import CrawlSettings
from tests import by_hand
from tests.compare import collect_sorted_rows
from tests.made_up import (
    BOARD_URL,
    SETTINGS,
    make_capture,
    make_detail_page,
    make_df,
    make_legacy_card,
    make_modern_card,
)

BLOCKED_PAGE_HTML = "<title>Just a moment...</title>"


def records(spark, pages, crawl_settings=SETTINGS):
    attempts_df = captures.filter_usable_attempts(
        make_df(spark, CAPTURES, pages), crawl_settings
    )
    selected_df = captures.select_best_captures(
        extract.parse_pages(attempts_df, crawl_settings)
    )
    sources_df = make_df(spark, CRAWL_SOURCES, [("web", 1, ["/a"])])
    return extract.enrich_listings(
        extract.extract_crawled_listings(selected_df, sources_df, crawl_settings),
        selected_df,
    )


def extract_page_rows(spark, html, *columns):
    return collect_sorted_rows(
        records(spark, [make_capture("/a?page=1", html)]), *columns
    )


def test_extracts_legacy_card_fields(spark):
    html = """
        <ARTICLE data-x="a>b" class='featured job'><a href="/logo"><img src=x.png></a>
          <ul><li class=company><span> Birch </span></li><li class="region">&nbsp;North\t</li></ul>
          <a class="title" href="/remote-jobs/a-1//"> R&amp;D <b>Lead</b> </a>
          <time datetime="2025-07-01T09:00:00Z">July</time>
        </ARTICLE>"""
    columns = (
        "id",
        "url",
        "title",
        "company",
        "category",
        "location_restriction",
        "date_posted",
    )
    assert extract_page_rows(
        spark, html, *columns, "salary_raw", "description_raw"
    ) == [
        (
            "a-1",
            f"{BOARD_URL}/remote-jobs/a-1//",
            "R&DLead",
            "Birch",
            "web",
            "North",
            date(2025, 7, 1),
            None,
            None,
        )
    ]


def test_legacy_card_requires_link_element_but_not_href_or_title(spark):
    html = '<article class="job"></article><article class="job"><a class="title"></a></article>'
    assert extract_page_rows(spark, html, "card_no", "id", "url", "title") == [
        (2, "", BOARD_URL, "")
    ]


def test_modern_cards_must_be_unlocked_titled_and_recent(spark):
    heading = '<h3 class="new-listing__header__title">Plan<b>B</b></h3>'
    cards = [
        make_modern_card("old", age="8d"),
        make_modern_card("undated", age="New"),
        make_modern_card("locked", link_class="listing-link--locked"),
        make_modern_card("untitled", title=" "),
        make_modern_card("paid", age="7d", tags=["Full-Time", "$100,000 or more USD"]),
        make_modern_card("fallback", title="", age="48h", extra=heading),
    ]
    assert extract_page_rows(
        spark, "".join(cards), "card_no", "id", "title", "date_posted", "salary_raw"
    ) == [
        (5, "paid", "Engineer", date(2025, 6, 30), "$100,000 or more USD"),
        (6, "fallback", "Plan B", date(2025, 7, 7), None),
    ]


def test_legacy_layout_takes_precedence_even_when_card_is_invalid(spark):
    assert (
        extract_page_rows(
            spark, '<article class="job"></article>' + make_modern_card("a"), "id"
        )
        == []
    )


def test_ignores_comments_scripts_styles_and_partial_class_matches(spark):
    ignored_card = make_legacy_card("decoy")
    html = f'<!--{ignored_card}--><script>"{ignored_card}"</script><style>{ignored_card}</style><article class="jobs">'
    assert extract_page_rows(spark, html + make_modern_card("real"), "id") == [
        ("real",)
    ]


def test_cards_are_enriched_from_detail_pages_in_same_run(spark):
    cards = [
        make_legacy_card("empty-date", extra='<time datetime=""></time>'),
        make_legacy_card("bad-date", extra='<time datetime="soon"></time>'),
        make_legacy_card("other-run"),
    ]
    pages = [
        make_capture("/a?page=1", "".join(cards)),
        make_capture(
            "/remote-jobs/empty-date",
            make_detail_page("Pay", "Salary: $145K", posted="2024-03-01"),
        ),
        make_capture(
            "/remote-jobs/bad-date",
            make_detail_page("<b>Salary:</b> $90k", posted="2024-03-01"),
        ),
        make_capture(
            "/remote-jobs/other-run",
            make_detail_page("Text", posted="2024-03-01"),
            run_id=2,
        ),
    ]
    assert collect_sorted_rows(
        records(spark, pages), "id", "date_posted", "salary_raw", "description_raw"
    ) == [
        ("bad-date", None, None, "Salary:\n$90k"),
        ("empty-date", date(2024, 3, 1), "Salary: $145K", "Pay\nSalary: $145K"),
        ("other-run", None, None, None),
    ]


def test_selects_first_unblocked_attempt_or_falls_back_to_last(spark):
    responses = {
        "/recovers": [BLOCKED_PAGE_HTML, "ok", "ok"],
        "/never": [BLOCKED_PAGE_HTML, BLOCKED_PAGE_HTML, BLOCKED_PAGE_HTML, "too late"],
        "/fails-last": [BLOCKED_PAGE_HTML, BLOCKED_PAGE_HTML, None],
        "/empty": [None, ""],
        "/fails": [None],
    }
    pages = [
        make_capture(path, html, attempt=n)
        for path in responses
        for n, html in enumerate(responses[path])
    ]
    selected_df = captures.select_best_captures(
        captures.filter_usable_attempts(make_df(spark, CAPTURES, pages * 2), SETTINGS)
    )
    assert collect_sorted_rows(selected_df, "url", "attempt", "is_blocked") == [
        (f"{BOARD_URL}/empty", 1, False),
        (f"{BOARD_URL}/fails-last", 1, True),
        (f"{BOARD_URL}/never", 2, True),
        (f"{BOARD_URL}/recovers", 1, False),
    ]


def test_pagination_stops_at_first_empty_or_missing_page(spark):
    pages = [
        make_capture("/a?page=1", make_legacy_card("a") + make_legacy_card("b")),
        make_capture("/a?page=2", make_modern_card("old", age="30d")),
        make_capture("/a?page=3", make_legacy_card("after-empty")),
        make_capture("/a?page=2", make_legacy_card("after-gap"), run_id=2),
    ]
    crawl_settings = CrawlSettings(BOARD_URL, max_pages=3)
    assert collect_sorted_rows(records(spark, pages, crawl_settings), "id") == [
        ("a",),
        ("b",),
    ]


HTML_FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "<P>",
        "</p>",
        "<span>",
        "</span >",
        "</b>",
        "<br>",
        "<span/>",
        "<hr />",
    ),
    *(
        '<div class="a b">',
        "<p class=a title=x/>",
        "<SPAN CLASS='b' title='1>2'>",
        "<p class='ab'>",
    ),
    *(
        '<span class="a" title>',
        '<div title = "&lt;it\'s" class="a"/>',
        '<img class="a" title="">',
    ),
    *(
        "<!-- <p class=a> -->",
        "<script>'<p class=a></div>'</script>",
        "<STYLE>p>a{}</style>",
    ),
    *(
        "text",
        " two  words ",
        "&amp;",
        "&nbsp;",
        "&#x24;",
        "1 < 2",
        "a > b",
        "\n",
        "é🚀",
    ),
]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rng=st.randoms(use_true_random=True))
def test_read_markup_matches_reference_parser_on_malformed_html(spark, rng):
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(40))) for _ in range(250)
    ]
    selectors = {
        "texts": Selector(".a", separator="|", every=True),
        "titles": Selector(".a", attribute="title", every=True),
        "inner": Selector("div.b span"),
    }
    expected = []
    for index, root in enumerate(map(by_hand.tree, pages)):
        matches = by_hand.find_descendants(root, "*", "a")
        nested_spans = [
            span
            for div in by_hand.find_descendants(root, "div", "b")
            for span in by_hand.find_descendants(div, "span")
        ]
        texts = [by_hand.get_first_text([element], "|") for element in matches]
        expected.append(
            (
                index,
                texts,
                [e.get("title") for e in matches],
                by_hand.get_first_text(nested_spans),
            )
        )
    assert (
        collect_sorted_rows(
            read_markup(
                make_df(spark, "at int, html string", enumerate(pages)), selectors
            )
        )
        == expected
    )


def test_preserves_text_when_page_is_truncated_inside_markup(spark):
    suffixes = [
        "<a hre",
        '<a href="x',
        "<!-- note",
        "<script>1 <p class=a>2",
        "</",
        "<a " * 50_000,
    ]
    pages_df = make_df(
        spark, "html string", [(f"<p class=a>kept{suffix}",) for suffix in suffixes]
    )
    assert collect_sorted_rows(read_markup(pages_df, {"text": Selector(".a")})) == [
        ("kept",)
    ] * len(suffixes)
