"""Naive Python reference implementations for test logic that cannot be expressed in SQL."""

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pyarrow.parquet as pq

from jobtide.queries.marts import LISTING_SKILLS_SQL
from jobtide.schemas import LISTINGS
from jobtide.settings import BLOCK_MARKERS
from tests.compare import run_sql
from tests.made_up import BOARD_URL


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def skill_sets(data_dir: str) -> dict[str, frozenset[str]]:
    """Map each listing ID to its skills, omitting listings with none."""
    sql = f"SELECT id, list(skill) FROM ({LISTING_SKILLS_SQL}) GROUP BY id"
    return {
        listing_id: frozenset(skills)
        for listing_id, skills in run_sql(data_dir, sql).fetchall()
    }


def contains_term(term: str, text: str, strict: bool) -> bool:
    """Check for a whole-word, case-insensitive match by testing every offset in the text."""

    def is_word_char(character: str) -> bool:
        return character.isalpha() or character.isdecimal() or character == "_"

    if not term or (strict and not (is_word_char(term[0]) and is_word_char(term[-1]))):
        return False
    padded = f" {text} "
    return any(
        re.fullmatch(re.escape(term), padded[start : start + len(term)], re.IGNORECASE)
        and not is_word_char(padded[start - 1])
        and not is_word_char(padded[start + len(term)])
        for start in range(1, len(padded) - len(term))
    )


class _TreeBuilder(HTMLParser):
    """Build a full element tree, with explicit text nodes, using the standard library's tokenizer."""

    def __init__(self) -> None:
        super().__init__()
        self.path = [Element("")]
        self.text: Element | None = None

    def handle_starttag(self, tag, attrs) -> None:
        self.handle_startendtag(tag, attrs)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(self.path[-1][-1])

    def handle_startendtag(self, tag, attrs) -> None:
        self.text = None
        SubElement(self.path[-1], tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag) -> None:
        self.text = None
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        self.path = self.path[: depths[-1]] if depths else self.path

    def handle_comment(self, data) -> None:
        self.text = None

    def handle_data(self, data) -> None:
        if self.path[-1].tag in ("script", "style"):
            return
        if self.text is None:
            self.text = SubElement(self.path[-1], "#text")
        self.text.text = (self.text.text or "") + data


def tree(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def find_descendants(
    parent: Element, tag: str = "*", css_class: str | None = None
) -> list[Element]:
    descendants = [element for element in parent.iter(tag) if element is not parent]
    return [
        e
        for e in descendants
        if css_class is None or css_class in e.get("class", "").split()
    ]


def get_first_text(elements: list[Element], separator: str = "") -> str | None:
    """Return the text of the first element, or None if the list is empty."""
    for element in elements:
        return separator.join(
            fragment.strip() for fragment in element.itertext() if fragment.strip()
        )
    return None


def _parse_link(href: str) -> dict:
    return {"id": re.search(r"([^/]*)/*\Z", href)[1], "url": BOARD_URL + href}


def parse_legacy_cards(html: str | None) -> list[dict]:
    cards = []
    for card_no, card in enumerate(
        find_descendants(tree(html), "article", "job"), start=1
    ):
        links = find_descendants(card, "a", "title")
        times = find_descendants(card, "time")
        spans = [
            span
            for item in find_descendants(card, "li", "company")
            for span in find_descendants(item, "span")
        ]
        cards.append(
            {
                "card_no": card_no,
                "layout": "legacy",
                "outcome": "kept" if links else "no_link",
                **_parse_link(links[0].get("href", "") if links else ""),
                "title": get_first_text(links),
                "company": get_first_text(spans),
                "location_restriction": get_first_text(
                    find_descendants(card, "li", "region")
                ),
                "date_text": times[0].get("datetime") if times else None,
                "salary_raw": None,
            }
        )
    return cards


def parse_modern_cards(html: str | None, fetched_at: datetime) -> list[dict]:
    containers = find_descendants(tree(html), "li", "new-listing-container")
    return [
        _parse_modern_card(card, index + 1, fetched_at)
        for index, card in enumerate(containers)
    ]


def _parse_modern_card(card: Element, card_no: int, fetched_at: datetime) -> dict:
    def find_field(name: str, tag: str = "*") -> list[Element]:
        return find_descendants(card, tag, f"new-listing__{name}")

    hrefs = [
        link.get("href", "")
        for link in find_descendants(card, "a", "listing-link--unlocked")
    ]
    hrefs = [href for href in hrefs if "/remote-jobs/" in href]
    title = get_first_text(find_field("header__title__text")) or get_first_text(
        find_field("header__title", "h3"), " "
    )
    age_label = (get_first_text(find_field("header__icons__date"), " ") or "").lower()
    age_match = re.fullmatch(r"([0-9]+)d|[0-9]+h|today|just now", age_label)
    age_days = int(age_match[1] or 0) if age_match else None
    rejection_checks = {
        "no_link": not hrefs,
        "no_title": not title,
        "unknown_age": not age_match,
    }
    outcome = next(
        (reason for reason, failed in rejection_checks.items() if failed), None
    )
    outcome = outcome or ("too_old" if age_days > 7 else "kept")
    date_posted = (
        fetched_at.date() - timedelta(days=age_days) if outcome == "kept" else None
    )
    tags = [get_first_text([tag], " ") for tag in find_field("categories__category")]
    return {
        "card_no": card_no,
        "layout": "modern",
        "outcome": outcome,
        **_parse_link(hrefs[0] if hrefs else ""),
        "title": title,
        "company": get_first_text(find_field("company-name"), " "),
        "location_restriction": get_first_text(find_field("company-headquarters"), " "),
        "salary_raw": next((tag for tag in tags if re.search(r"\$|USD", tag)), None),
        "age_days": age_days,
        "date_posted": date_posted,
        "date_text": str(date_posted),
    }


def kept(cards: list[dict]) -> list[dict]:
    return [card for card in cards if card["outcome"] == "kept"]


def parse_details(html: str | None) -> dict:
    page = tree(html)
    description = get_first_text(
        find_descendants(page, "*", "lis-container__job__content__description"), "\n"
    )
    dates = [
        time.get("datetime")
        for time in find_descendants(page, "time")
        if "datetime" in time.attrib
    ]
    keyword_pattern = r"salary|compensation|pay\s*range|base\s*pay|ote|on[-\s]*target"
    salary_pattern = rf"(?i)(?=.*(\$|usd\s*)[\d,]).*({keyword_pattern})"
    salary_lines = [
        line.strip()
        for line in (description or "").splitlines()
        if re.match(salary_pattern, line)
    ]
    return {
        "date_text": dates[0] if dates else None,
        "salary_raw": salary_lines[0] if salary_lines else None,
        "description_raw": description or None,
    }


def parse_date(text: str | None) -> date | None:
    try:
        return date.fromisoformat(re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)[0])
    except (TypeError, ValueError):
        return None


def merge_records(existing_rows: Iterable[dict], records: Iterable[dict]) -> list[dict]:
    """Upsert records sequentially by ID. Nulls never overwrite existing values."""
    rows_by_id = {row["id"]: dict(row) for row in existing_rows}
    for record in records:
        row = rows_by_id.setdefault(record["id"], dict.fromkeys(LISTINGS.names))
        row.update(
            {name: record[name] for name in LISTINGS.names if record[name] is not None}
        )
    return list(rows_by_id.values())


class Crawl:
    """Reference model that processes a dataset's captures one page and one card at a time."""

    def __init__(self, captures: list[dict], sources: list[dict]) -> None:
        self.sources = sorted(
            sources, key=lambda source: (source["crawl_order"], source["category"])
        )
        self.captures = list(
            {(c["run_id"], c["url"], c["attempt"]): c for c in captures}.values()
        )
        attempts_by_page = defaultdict(list)
        for capture in sorted(self.captures, key=lambda capture: capture["attempt"]):
            if capture["attempt"] in (0, 1, 2) and capture["html"] is not None:
                is_blocked = any(
                    marker in capture["html"].lower() for marker in BLOCK_MARKERS
                )
                attempts_by_page[capture["run_id"], capture["url"]].append(
                    capture | {"is_blocked": is_blocked}
                )
        self.picked = {
            key: next(
                (attempt for attempt in attempts if not attempt["is_blocked"]),
                attempts[-1],
            )
            for key, attempts in attempts_by_page.items()
        }

    @staticmethod
    @cache
    def of(data_dir: str) -> "Crawl":
        return Crawl(read(data_dir, "captures"), read(data_dir, "crawl_sources"))

    def index_pages(self, max_pages: int) -> list[dict]:
        """Return the configured index pages in crawl order, each with its listings in `cards`."""
        return [
            page
            for run_id in sorted({run_id for run_id, _ in self.picked})
            for source in self.sources
            for path_no, path in enumerate(source["paths"], start=1)
            for page in self._pages_of(
                run_id, source["category"], path_no, path, max_pages
            )
        ]

    def _pages_of(
        self, run_id: int, category: str, path_no: int, path: str, max_pages: int
    ):
        is_kept = True
        for page_no in range(1, max_pages + 1):
            page = self.picked.get((run_id, f"{BOARD_URL}{path}?page={page_no}"))
            html, fetched_at = (
                (page["html"], page["fetched_at"]) if page else (None, None)
            )
            cards = kept(
                parse_legacy_cards(html) or parse_modern_cards(html, fetched_at)
            )
            is_kept = is_kept and bool(cards)
            if page:
                crawl_position = {
                    "category": category,
                    "path_no": path_no,
                    "page_no": page_no,
                }
                yield page | crawl_position | {
                    "cards": cards,
                    "listing_count": len(cards),
                    "is_kept": is_kept,
                }

    def listings(self, max_pages: int) -> list[dict]:
        return [
            page | card
            for page in self.index_pages(max_pages)
            for card in page["cards"]
        ]

    def records(self, max_pages: int) -> list[dict]:
        records = []
        for card in self.listings(max_pages):
            details = parse_details(
                self.picked.get((card["run_id"], card["url"]), {}).get("html")
            )
            enriched_fields = {
                "date_posted": parse_date(card["date_text"] or details["date_text"]),
                "salary_raw": card["salary_raw"] or details["salary_raw"],
                "description_raw": details["description_raw"],
                "scraped_at": card["fetched_at"],
            }
            records.append(card | enriched_fields)
        return records
