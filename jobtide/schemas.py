"""Schemas for all inputs and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(24, 6)
MEAN_AMOUNT = DecimalType(28, 10)
MONEY = DecimalType(12, 2)
PERCENT = DecimalType(5, 2)


def struct(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Listing fields that a later record can update.
LISTING_FIELDS = (
    "title",
    "company",
    "category",
    "date_posted",
    "url",
    "location_restriction",
    "salary_raw",
    "description_raw",
)

LISTINGS = struct(
    id=TEXT,
    title=TEXT,
    company=TEXT,
    category=TEXT,
    date_posted=DATE,
    url=TEXT,
    location_restriction=TEXT,
    salary_raw=TEXT,
    description_raw=TEXT,
    scraped_at=TIMESTAMP_NTZ,
)
BATCHES = struct(
    batch_id=LONG,
    seq=INT,
    flushed_at=TIMESTAMP_NTZ,
    id=TEXT,
    **dict.fromkeys(LISTING_FIELDS, TEXT)
)
CAPTURES = struct(
    run_id=LONG, url=TEXT, attempt=INT, fetched_at=TIMESTAMP_NTZ, html=TEXT
)
CRAWL_SOURCES = struct(category=TEXT, crawl_order=INT, paths=ArrayType(TEXT))
DICTIONARY = struct(skill=TEXT, category=TEXT)
CSV_LINES = struct(line_no=LONG, line_text=TEXT)
FACET_TERMS = struct(term=TEXT, facet=TEXT, facet_value=TEXT, term_rank=INT)
PAY_OFFERS = struct(id=LONG, date_posted=DATE, salary_raw=TEXT)
EXCHANGE_RATES = struct(currency=TEXT, rate_date=DATE, usd_per_unit=DOUBLE)
CURRENCY_SIGNS = struct(sign=TEXT, currency=TEXT)
REJECTED_LISTINGS = StructType([*struct(source=TEXT, problem=TEXT), *LISTINGS])

INPUT_SCHEMAS = {
    "raw_listings": LISTINGS,
    "listing_batches": BATCHES,
    "captures": CAPTURES,
    "crawl_sources": CRAWL_SOURCES,
    "skills": DICTIONARY,
    "skill_csv_lines": CSV_LINES,
    "facet_terms": FACET_TERMS,
    "pay_offers": PAY_OFFERS,
    "exchange_rates": EXCHANGE_RATES,
    "currency_signs": CURRENCY_SIGNS,
}

MART_SCHEMAS = {
    "skill_frequency": struct(
        skill=TEXT,
        skill_category=TEXT,
        listing_count=LONG,
        first_seen=DATE,
        last_seen=DATE,
    ),
    "weekly_trends": struct(
        week_start=DATE, skill=TEXT, skill_category=TEXT, listing_count=LONG
    ),
    "category_hiring": struct(week_start=DATE, category=TEXT, listing_count=LONG),
    "skill_cooccurrence": struct(skill_a=TEXT, skill_b=TEXT, cooccurrence_count=LONG),
    "skill_salary": struct(
        skill=TEXT,
        skill_category=TEXT,
        min_salary=AMOUNT,
        avg_salary=MONEY,
        max_salary=AMOUNT,
        first_seen=DATE,
        last_seen=DATE,
        coverage_pct=PERCENT,
    ),
}
