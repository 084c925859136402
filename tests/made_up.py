"""Test data builders. All companies, addresses, pages and malformed text are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.operators.matching import BoundaryMode, build_skill_matcher, tag_listings
from jobtide.schemas import DICTIONARY, INPUT_SCHEMAS, LISTINGS
from jobtide.settings import CrawlSettings

BOARD_URL = "https://board.example"
SETTINGS = CrawlSettings(BOARD_URL)
MONDAY = datetime(2025, 7, 7, 6)

Rows = Iterable[Mapping | Sequence]


def _make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def write_input(path: Path, input_name: str, rows: Rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(INPUT_SCHEMAS[input_name], rows), path)
    return str(path)


def write_dataset(folder: Path, **inputs: Rows) -> str:
    for input_name in INPUT_SCHEMAS:
        write_input(
            folder / f"{input_name}.parquet", input_name, inputs.get(input_name, ())
        )
    return str(folder)


def listing(listing_id: str, **fields) -> dict:
    return {
        **dict.fromkeys(LISTINGS.names),
        "id": listing_id,
        "title": "Engineer",
        **fields,
    }


def make_record(
    batch_id: int, seq: int, listing_id: str | None, hour: int = 0, **fields
) -> dict:
    batch_metadata = {
        "batch_id": batch_id,
        "seq": seq,
        "flushed_at": MONDAY + timedelta(hours=hour),
    }
    return {**batch_metadata, "id": listing_id, "title": "Engineer", **fields}


def make_capture(
    path: str, html: str | None, run_id: int = 1, attempt: int = 0, fetched_at=MONDAY
) -> dict:
    return {
        "run_id": run_id,
        "url": BOARD_URL + path,
        "attempt": attempt,
        "fetched_at": fetched_at,
        "html": html,
    }


def tagged(
    spark: SparkSession,
    listings: Rows,
    skills: Iterable[str],
    boundary=BoundaryMode.STRICT,
) -> DataFrame:
    dictionary = make_df(spark, DICTIONARY, [(skill, "tool") for skill in skills])
    return tag_listings(
        make_df(spark, LISTINGS, listings), build_skill_matcher(dictionary, boundary)
    )


def make_legacy_card(slug: str, title: str = "Engineer", extra: str = "") -> str:
    link = f'<a class="title" href="/remote-jobs/{slug}">{title}</a>'
    return f'<article class="job">{link}{extra}</article>'


def make_modern_card(
    slug: str,
    title: str = "Engineer",
    age: str = "1d",
    tags: Sequence[str] = (),
    link_class: str = "listing-link--unlocked",
    extra: str = "",
) -> str:
    return (
        '<li class="wide new-listing-container">'
        f'<a class="{link_class}" href="/remote-jobs/{slug}">'
        f'<span class="new-listing__header__title__text">{title}</span>{extra}'
        f'<p class="new-listing__header__icons__date">{age}</p>'
        + "".join(
            f'<p class="new-listing__categories__category">{tag}</p>' for tag in tags
        )
        + "</a></li>"
    )


def make_detail_page(*paragraphs: str, posted: str | None = None) -> str:
    time_tag = "" if posted is None else f'<time datetime="{posted}">then</time>'
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f'<main>{time_tag}<div class="lis-container__job__content__description">{body}</div></main>'


_SKILLS = (
    *(
        "Quorl",
        "Fenn.js",
        "brv",
        "BRV",
        "ZQL",
        "ZQL Depot",
        "Depot",
        "Z#",
        ".Orb",
        "Y",
        "Névrax",
    ),
    *(
        "Звенра",
        "wisp_kit",
        "Wex*Grid",
        "Pad ",
        "",
        "++",
        "x' OR 'a'='a",
        "試験",
        "Unasked",
    ),
)
_NON_SKILL_WORDS = (
    "senior",
    "Lead",
    "north isles",
    "QuorlScript",
    "Z#9",
    "my_zql",
    "🚀",
    "and",
)
_SALARIES = (
    *(
        None,
        None,
        "",
        "DOE",
        "$120-150k",
        "$100k plus 401k",
        "$42.50 per hour",
        "60.000",
        "1,2,3",
    ),
    *(
        "USD 90,000 - 95,001 - 99,999",
        "$0.0000005",
        "$88k",
        "$71,500",
        "$5k, ref " + "9" * 22,
    ),
)
_DATE_TEXTS = (
    *(
        None,
        "",
        "soon",
        "2025-07-01",
        "2025-06-30T23:00:00-05:00",
        "2025-02-30",
        "2025-7-1",
    ),
    *("0000-01-01", "2024-02-29x", " 2025-07-01"),
)
_SALARY_LINES = (
    "Salary: $90k",
    "\xa0On-target USD\xa0٣ ",
    "Remote stipend $5",
    "Salary: 9 USD",
    "$1",
)
# Falls in the hour skipped by daylight saving time in the test session's time zone.
_DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def generate_edge_case_inputs(seed: int) -> dict[str, list]:
    """Generate rows for every input table by sampling edge-case values."""
    rng = random.Random(seed)
    dictionary = [
        (skill, rng.choice(["coding", "store", "", None])) for skill in _SKILLS
    ]
    lines = [
        "skill,category\r",
        "Quorl,new",
        '"Fenn.js",""\r',
        "",
        "\r",
        '"A, ""B""",x',
        "one",
    ]
    lines += [
        "a,b,c",
        'st"ray,x',
        '"open,x',
        '"a"b,x',
        ",",
        " brv ,x",
        "#tag,x",
        "ZQL,",
        "ZQL,",
    ]
    return {
        "raw_listings": [_generate_listing(rng, index) for index in range(140)],
        "listing_batches": _add_duplicates(rng, _generate_records(rng)),
        "captures": _add_duplicates(rng, _generate_captures(rng)),
        "crawl_sources": [
            ("web", 2, ["/a", None, "/b", "/a"]),
            ("Data", 2, ["/b"]),
            ("", 1, ["/c"]),
            ("idle", 3, []),
        ],
        "skills": [
            *dictionary,
            *dictionary[:2],
            ("ZQL", "second"),
            (None, "coding"),
            (None, None),
        ],
        "skill_csv_lines": [(10 + 3 * i, line) for i, line in enumerate(lines)][::-1],
        "facet_terms": [
            *[("senior", "seniority", "senior", 2)] * 2,
            ("lead", "seniority", "lead", 2),
            ("Sr.", "seniority", "never", 0),
            ("and", "seniority", None, 0),
            ("north isles", "region", "north", 1),
            ("any", "region", "anywhere", 3),
            ("Quorl", "other", "ignored", 0),
        ],
    }


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 6)
    return rng.sample(rows, len(rows))


def _generate_text(rng: random.Random) -> str | None:
    words = rng.sample(
        [*_SKILLS[:-1], *_NON_SKILL_WORDS], rng.choice([0, 1, 3, 6, 9, 12, 22])
    )
    case_variants = (
        rng.choice([word, word, word.upper(), word.lower()]) for word in words
    )
    text = "".join(
        word + rng.choice([" ", " ", ", ", "\n", "/", "\xa0"]) for word in case_variants
    )
    salary_line = rng.choice(["\n", "\r\n", "\N{LINE SEPARATOR}"]) + rng.choice(
        _SALARY_LINES
    )
    return rng.choice(
        [None, "Quorl and ZQL Depot", text, text, text, text, text + salary_line]
    )


def _generate_fields(rng: random.Random) -> dict:
    return {
        "title": rng.choice(["Engineer", "Engineer", "Senior Lead", "Sr. Analyst", ""]),
        "company": rng.choice(
            ["Acme", "Acme", "Acme", "ACME", "Birch", "Cobalt ", "", None]
        ),
        "category": rng.choice(["web", "web", "Data", "", None]),
        "location_restriction": rng.choice([None, "", "Any", "NORTH ISLES or any"]),
        "salary_raw": rng.choice(_SALARIES),
        "description_raw": _generate_text(rng),
    }


def _generate_slug(rng: random.Random) -> str:
    return rng.choice(
        ["job-1", "job-1", "", "JOB-1", *(f"job-{rng.randrange(200)}" for _ in "abc")]
    )


def _generate_listing(rng: random.Random, index: int) -> dict:
    boundary_dates = [
        None,
        date(2025, 3, 31),
        date(2025, 4, 1),
        date(2025, 6, 30),
        date(2024, 12, 30),
    ]
    random_date = date(2025, 6, 29) - timedelta(days=rng.randrange(420))
    scrape_times = [
        None,
        datetime(2024, 6, 29, 23, 59),
        datetime(2024, 6, 30),
        _DST_GAP_TIMESTAMP,
        MONDAY,
    ]
    fields = _generate_fields(rng)
    if index == 0:
        fields |= {"salary_raw": "9" * 17, "description_raw": "wisp_kit"}
    return listing(
        f"job-{index}",
        date_posted=rng.choice(boundary_dates) if rng.random() < 0.3 else random_date,
        url=rng.choice(
            [None, *(f"{BOARD_URL}/remote-jobs/job-{n}" for n in (1, index, index))]
        ),
        scraped_at=rng.choice(scrape_times),
        **fields,
    )


def _generate_records(rng: random.Random) -> list[dict]:
    records = []
    for batch_id in range(30):
        hour = rng.choice([0, 0, 1, 161, 162, 400])
        for seq in range(1, rng.choice([2, 4, 12])):
            fields = _generate_fields(rng) | {"date_posted": rng.choice(_DATE_TEXTS)}
            row = make_record(
                batch_id,
                seq,
                _generate_slug(rng),
                hour + rng.choice([0, 0, 1]),
                **fields,
            )
            records.append(
                row
                | ({rng.choice(["id", "title"]): None} if rng.random() < 0.03 else {})
            )
    return records


def _generate_card(rng: random.Random, layout: str) -> str:
    slug = _generate_slug(rng) + rng.choice(
        ["", "", "", "//", "?page=2", "?a=1&amp;b=2"]
    )
    title = rng.choice(
        ["Engineer", " R&amp;D <b>Lead</b>&nbsp;", "A<!-- x -->B</i>C", ""]
    )
    if layout == "legacy":
        time_tag = rng.choice(
            ["", "<time>", *(f"<TIME DATETIME='{t}'>" for t in _DATE_TEXTS[1:6])]
        )
        extra_html = rng.choice(
            ["", "<ul><li class=company><b><span>Acme</b> Ltd<li class='region'></ul>"]
        )
        return rng.choice(
            [make_legacy_card(slug, title, time_tag + extra_html)] * 5
            + ["<article class=job></article>"]
        )
    return make_modern_card(
        slug,
        title,
        age=rng.choice(
            [
                "0d",
                "3D",
                "7d",
                "007d",
                "48h",
                "Just <i>now</i>",
                "8d",
                "9" * 30 + "d",
                "1w",
            ]
        ),
        tags=rng.sample(
            ["Full-time", "usd 5", "$90k <b>or more</b>", "Paid in USD"], 2
        ),
        link_class=rng.choice(
            ["listing-link--unlocked"] * 6 + ["listing-link--locked"]
        ),
        extra=rng.choice(
            ["", '<h3 data-x="a>b" class="new-listing__header__title">Plan<br>B</h3>']
        ),
    )


def _generate_page(rng: random.Random, path: str) -> str | None:
    if path.startswith("/remote-jobs/"):
        paragraphs = [
            _generate_text(rng) or "",
            rng.choice(["<b>Salary:</b> $90k", *_SALARY_LINES]),
        ]
        page = make_detail_page(*paragraphs, posted=rng.choice(_DATE_TEXTS))
        page = rng.choice(
            [page, page.removesuffix("</div></main>"), make_detail_page(" ")]
        )
    else:
        layouts = rng.choice(
            [["legacy"] * 3, ["modern"] * 5, ["modern"] * 5, ["modern", "legacy"], []]
        )
        ignored_card = make_legacy_card("decoy")
        page = f"<!--{ignored_card}--><script>'{ignored_card}'</script>"
        page += "".join(_generate_card(rng, layout) for layout in layouts)
    return rng.choice(
        [page] * 6 + [page + "RAY ID", "<h1>Just a moment</h1> ray id", None, ""]
    )


def _generate_captures(rng: random.Random) -> list[dict]:
    captures = []
    for run_id in range(6):
        start = rng.choice(
            [MONDAY, MONDAY - timedelta(hours=6, minutes=5), _DST_GAP_TIMESTAMP]
        )
        paths = [
            f"/{name}?page={n}"
            for name in "abcd"
            for n in range(1, rng.choice([2, 4, 7]))
        ]
        paths += sorted({f"/remote-jobs/{_generate_slug(rng)}" for _ in range(30)})
        for path in [*paths, "/remote-jobs/job-1?page=2"]:
            for attempt in rng.choice(
                [[0], [0], [0, 1], [1, 2], [0, 1, 2, 3], [-1, 3]]
            ):
                fetched_at = start + timedelta(minutes=rng.randrange(10))
                captures.append(
                    make_capture(
                        path, _generate_page(rng, path), run_id, attempt, fetched_at
                    )
                )
    return captures
