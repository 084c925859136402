"""Queries that load and audit the feed of parsed listings and maintain the listings table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobtide.operators import batches, marts, merge, upkeep
from jobtide.plans import load, trends
from jobtide.plans import upkeep as upkeep_jobs
from jobtide.queries.dataset import (
    REPORT_DAY,
    create_empty_warehouse,
    union_with_labels,
    create_seeded_warehouse,
    table,
)
from jobtide.queries.marts import WEEKLY_TRENDS_SQL, weekly_trends_sql
from jobtide.schemas import LISTING_FIELDS, LISTINGS

log = logging.getLogger(__name__)

_LISTING_COLUMNS = ", ".join(LISTINGS.names)

TYPED_RECORDS_SQL = r"""
SELECT * REPLACE (
           CASE WHEN regexp_matches(date_posted, '^\d{4}-\d\d-\d\d') AND date_posted >= '0001'
                THEN try_cast(date_posted[:10] AS DATE) END AS date_posted),
       flushed_at AS scraped_at
FROM listing_batches
"""
# Deduplicated records from accepted batches; `step` is the 1-based position in feed order.
ACCEPTED_RECORDS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY flushed_at, batch_id, seq) AS step
FROM (SELECT DISTINCT * FROM ({TYPED_RECORDS_SQL}))
WHERE batch_id NOT IN (SELECT batch_id FROM listing_batches WHERE id IS NULL OR title IS NULL)
"""
LISTING_HISTORY_SQL = f"""
SELECT *, 0 AS step FROM raw_listings UNION ALL BY NAME ({ACCEPTED_RECORDS_SQL})
"""


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records with a non-null id and title, cast to the listing schema."""
    records = table(spark, data_dir, "listing_batches")
    return marts.stage_listings(records.withColumnRenamed("flushed_at", "scraped_at"))


STAGE_LISTINGS_SQL = f"""
SELECT {_LISTING_COLUMNS} FROM ({TYPED_RECORDS_SQL}) WHERE id IS NOT NULL AND title IS NOT NULL
"""


def import_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the stored listings, then the full feed, rejecting any extract that fails key checks.

    Return the final table and the invalid rows with their `problem`, all labeled by `source`.
    """
    warehouse = create_empty_warehouse(spark)
    accepted_source = None
    extracts = {
        "raw_listings": table(spark, data_dir, "raw_listings"),
        "listing_batches": batches.as_listings(
            table(spark, data_dir, "listing_batches")
        ),
    }
    for source, extract_df in extracts.items():
        report = load.import_listings(
            warehouse, extract_df.select(*LISTINGS.names), source
        )
        log.info("%s: %s", source, report)
        accepted_source = source if report.passed else accepted_source
    stored_df = warehouse.listings.read().withColumn("source", lit(accepted_source))
    return warehouse.refused_listings.read().unionByName(
        stored_df, allowMissingColumns=True
    )


IMPORT_LISTINGS_SQL = f"""
WITH judged AS (
    SELECT source,
           CASE WHEN id IS NULL THEN 'null_id' WHEN title IS NULL THEN 'null_title'
                WHEN count(*) OVER (PARTITION BY source, id) > 1 THEN 'repeated_id' END AS problem,
           {_LISTING_COLUMNS}
    FROM (SELECT 'raw_listings' AS source, * FROM raw_listings
          UNION ALL BY NAME SELECT 'listing_batches' AS source, * FROM ({TYPED_RECORDS_SQL}))
)
SELECT * FROM judged WHERE problem IS NOT NULL OR source = (
    SELECT arg_max(name, turn)
    FROM (VALUES ('raw_listings', 1), ('listing_batches', 2)) t(name, turn)
    WHERE name NOT IN (SELECT source FROM judged WHERE problem IS NOT NULL))
"""


def load_listing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed's batches, upsert the accepted ones and return the stored listings."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    report = load.load_listing_batches(
        warehouse, table(spark, data_dir, "listing_batches")
    )
    log.info("%s", report)
    return warehouse.listings.read()


LOAD_LISTING_BATCHES_SQL = f"""
SELECT id, {", ".join(f"arg_max({name}, step) AS {name}" for name in merge.MERGED_COLUMNS)}
FROM ({LISTING_HISTORY_SQL}) GROUP BY id
"""
LOADED_TRENDS_SQL = weekly_trends_sql(f"({LOAD_LISTING_BATCHES_SQL})")


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run `load_listing_batches`, returning the same listings without writing them."""
    accepted_df, _ = batches.split_batches(table(spark, data_dir, "listing_batches"))
    stored_df = table(spark, data_dir, "raw_listings")
    return merge.upsert_listings(stored_df, accepted_df, batches.FEED_ORDER)


UPSERT_LISTINGS_SQL = LOAD_LISTING_BATCHES_SQL


def load_new_ids_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only load of the feed and read back the inserted listings."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    previous_version = warehouse.listings.version
    report = load.load_new_ids_only(
        warehouse, table(spark, data_dir, "listing_batches")
    )
    log.info("%s", report)
    return warehouse.listings.read(
        matching=warehouse.listings.changed_keys(since=previous_version)
    )


LOAD_NEW_IDS_ONLY_SQL = f"""
SELECT {_LISTING_COLUMNS} FROM ({LISTING_HISTORY_SQL})
QUALIFY step > 0 AND step = min(step) OVER (PARTITION BY id)
"""


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's validation status and its insert and update counts."""
    records = table(spark, data_dir, "listing_batches")
    return batches.batch_audit(records, table(spark, data_dir, "raw_listings"))


BATCH_AUDIT_SQL = f"""
WITH steps AS (
    SELECT batch_id, step = min(step) OVER (PARTITION BY id) AS inserts
    FROM ({LISTING_HISTORY_SQL})
)
SELECT batch_id, min(flushed_at) AS flushed_at, count(DISTINCT seq) AS records,
       count(*) - count(DISTINCT seq) AS repeats,
       count(id) + count(title) = 2 * count(*) AS is_accepted,
       (SELECT count(*) FROM steps s WHERE s.batch_id = b.batch_id AND inserts) AS inserted,
       (SELECT count(*) FROM steps s WHERE s.batch_id = b.batch_id AND NOT inserts) AS updated
FROM listing_batches b GROUP BY batch_id
"""


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's field-level changes to listings, with old and new values."""
    accepted_df, _ = batches.split_batches(table(spark, data_dir, "listing_batches"))
    return merge.listing_changes(table(spark, data_dir, "raw_listings"), accepted_df)


LISTING_CHANGES_SQL = f"""
WITH cells AS (
    SELECT batch_id, seq, id, step, min(step) OVER (PARTITION BY id) AS first_step,
           unnest({list(LISTING_FIELDS)}) AS field_name,
           unnest([{", ".join(f"{name}::VARCHAR" for name in LISTING_FIELDS)}]) AS new_value
    FROM ({LISTING_HISTORY_SQL})
)
SELECT batch_id, seq, field_name, id,
       lag(new_value) OVER (PARTITION BY id, field_name ORDER BY step) AS old_value, new_value
FROM cells WHERE new_value IS NOT NULL
QUALIFY step > first_step AND old_value IS DISTINCT FROM new_value
"""


def refresh_trends_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the weekly trends, load the feed, refresh the trends and return the changed counts."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    warehouse.dictionary.replace(table(spark, data_dir, "skills"))
    trends.refresh_trends(warehouse)
    previous_trends = warehouse.trends.read()
    load.load_listing_batches(warehouse, table(spark, data_dir, "listing_batches"))
    trends.refresh_trends(warehouse)
    return trends.diff_trends(previous_trends, warehouse.trends.read())


REFRESH_TRENDS_INCREMENTALLY_SQL = f"""
SELECT week_start, skill, skill_category,
       coalesce(max(listing_count) FILTER (NOT is_new), 0) AS old_count,
       coalesce(max(listing_count) FILTER (is_new), 0) AS new_count
FROM (SELECT *, false AS is_new FROM ({WEEKLY_TRENDS_SQL})
      UNION ALL SELECT *, true FROM ({LOADED_TRENDS_SQL}))
GROUP BY ALL HAVING old_count <> new_count
"""


def recover_salary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the salary line from the description for listings without salary text."""
    return upkeep.recover_salary_lines(table(spark, data_dir, "raw_listings"))


RECOVER_SALARY_LINES_SQL = r"""
SELECT id, regexp_replace(
    [line FOR line IN regexp_split_to_array(description_raw, '[\n\v\f\r\x{85}\x{2028}\x{2029}]')
     IF regexp_matches(line, '(?i)(\$|usd[\t\pZ]*)[\p{Nd},]') AND regexp_matches(
         line, '(?i)salary|compensation|ote|pay[\t\pZ]*range|base[\t\pZ]*pay|on[-\t\pZ]*target')
    ][1],
    '^[\t\pZ]+|[\t\pZ]+$', '', 'g') AS salary_line
FROM raw_listings WHERE coalesce(salary_raw, '') = '' AND salary_line IS NOT NULL
"""


def backfill_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently scraped listings whose detail page needs refetching."""
    return upkeep.build_backfill_queue(table(spark, data_dir, "raw_listings"))


BACKFILL_QUEUE_SQL = """
SELECT row_number() OVER (ORDER BY scraped_at DESC NULLS FIRST, id) AS row_no, id, url, scraped_at,
       date_posted IS NULL AS lacks_date, salary_raw IS NULL AS lacks_salary,
       description_raw IS NULL AS lacks_description
FROM raw_listings WHERE url IS NOT NULL AND (lacks_date OR lacks_salary OR lacks_description)
QUALIFY row_no <= 100
"""


def apply_retention(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY
) -> DataFrame:
    """Archive listings last seen over a year ago and report which table holds each listing."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    archived_count = upkeep_jobs.apply_retention(warehouse, today)
    log.info("archived %d listings", archived_count)
    tables = {"current": warehouse.listings.read(), "archive": warehouse.archive.read()}
    return union_with_labels(tables, "kept_in", LISTINGS.names).select(
        "id", upkeep.last_seen().alias("last_seen"), "kept_in"
    )


APPLY_RETENTION_SQL = f"""
SELECT id, coalesce(scraped_at::DATE, date_posted) AS last_seen,
       if(last_seen < DATE '{REPORT_DAY}' - 365, 'archive', 'current') AS kept_in
FROM raw_listings
"""
