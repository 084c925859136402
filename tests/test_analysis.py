"""Test analyses that have no SQL equivalent against brute-force results or their error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import array, col, floor, lit, make_date, struct

from jobtide.analysis import (
    dictionary,
    employers,
    pay,
    reposts,
    salary_text,
    similarity,
    stacks,
)
from jobtide.queries import dataset, demand, market, marts
from jobtide.queries import stacks as stack_queries
from jobtide.schemas import (
    CURRENCY_SIGNS,
    DICTIONARY,
    EXCHANGE_RATES,
    LISTINGS,
    PAY_OFFERS,
)
from jobtide.settings import DateRange
from tests import by_hand
from tests.compare import assert_rows, collect_sorted_rows, run_sql
from tests.made_up import make_df, listing, tagged


def jaccard(a, b):
    return len(a & b) / len(a | b)


def assert_similar_listings(result, profiles, may_miss):
    """Assert that all matches are valid and recall is at least `1 - may_miss`.

    `profiles` maps each eligible listing ID to its company and skill set.
    """

    def is_match(a, b):
        return (
            profiles[a][0] != profiles[b][0]
            and jaccard(profiles[a][1], profiles[b][1]) >= 0.5
        )

    rows = result.collect()
    assert len({row.id for row in rows}) == len(rows)
    for row in rows:
        assert is_match(row.id, row.similar_id)
        assert row.similarity == jaccard(
            profiles[row.id][1], profiles[row.similar_id][1]
        )
    matchable_ids = [a for a in profiles if any(is_match(a, b) for b in profiles)]
    assert len(rows) >= (1 - may_miss) * len(matchable_ids)
    return len(matchable_ids)


def similar_among(spark, profiles):
    listings = [
        listing(listing_id, company=company, description_raw=" ".join(skills))
        for listing_id, (company, skills) in profiles.items()
    ]
    all_skills = set().union(*(skills for _, skills in profiles.values()))
    return similarity.find_similar_listings(tagged(spark, listings, all_skills))


def test_similar_listings(spark, data_dir):
    companies = {
        row["id"]: row["company"] for row in by_hand.read(data_dir, "raw_listings")
    }
    profiles = {
        listing_id: (companies[listing_id], skills)
        for listing_id, skills in by_hand.skill_sets(data_dir).items()
        if companies[listing_id] and len(skills) >= 5
    }
    assert_similar_listings(
        stack_queries.similar_listings(spark, data_dir), profiles, may_miss=0.02
    )


def test_full_recall_for_sets_of_up_to_twelve_skills(spark, either_size):
    rng = random.Random(8)
    skills = [f"s{n}" for n in range(30)]
    profiles = {
        str(n): (rng.choice("AAAB"), set(rng.sample(skills, rng.randint(5, 12))))
        for n in range(300)
    }
    profiles |= {f"copy{n}": profiles["0"] for n in range(150)}
    assert (
        assert_similar_listings(similar_among(spark, profiles), profiles, may_miss=0)
        > 100
    )


def test_high_recall_at_similarity_threshold_for_large_sets(spark):
    rng = random.Random(9)
    skills = [f"s{n}" for n in range(400)]
    profiles = {}
    for n in range(150):
        quarter_size = rng.randint(5, 25)
        union = rng.sample(skills, 4 * quarter_size)
        profiles |= {
            f"a{n}": ("A", set(union[quarter_size:])),
            f"b{n}": ("B", set(union[:-quarter_size])),
        }
    assert (
        assert_similar_listings(similar_among(spark, profiles), profiles, may_miss=0.1)
        == 300
    )


@pytest.mark.parametrize(("pairs", "sizes"), [(20_000, (15, 15)), (3_000, (10, 20))])
def test_high_recall_at_similarity_threshold_for_many_dense_sets(spark, pairs, sizes):
    rng = random.Random(10)
    skills = [f"s{n}" for n in range(100)]
    rows = []
    for n in range(pairs):
        union = [{"skill": skill} for skill in rng.sample(skills, 20)]
        rows += [(f"a{n}", "A", union[: sizes[0]]), (f"b{n}", "B", union[-sizes[1] :])]
    listings = make_df(
        spark, "id string, company string, mentions array<struct<skill string>>", rows
    )
    assert similarity.find_similar_listings(listings).count() >= 0.999 * len(rows)


def test_unmatched_sets_are_not_replicated_per_slice_of_large_bucket(
    spark, monkeypatch
):
    shared_skills = {f"s{n}" for n in range(12)}
    profiles = {str(n): ("A", shared_skills | {f"own{n}"}) for n in range(110)}
    profiles["match"] = (
        "B",
        shared_skills | {"own7"} | {f"more{n}" for n in range(13)},
    )
    profiles |= {
        f"b{k}": ("B", shared_skills | {f"b{k}x{n}" for n in range(12)})
        for k in range(10)
    }
    salted_join = similarity.salted_join
    join_input_counts = []

    def salted_join_spy(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return salted_join(df, *args, **kwargs)

    monkeypatch.setattr(similarity, "salted_join", salted_join_spy)
    assert (
        assert_similar_listings(similar_among(spark, profiles), profiles, may_miss=0)
        == 2
    )
    assert max(join_input_counts) <= similarity.BANDS * len(profiles)


def test_selected_match_is_independent_of_bucket_splitting(spark, monkeypatch):
    rng = random.Random(11)
    skills = [f"s{n}" for n in range(12)]
    profiles = {
        str(n): (rng.choice("AAAAAAAB"), set(rng.sample(skills, 6))) for n in range(200)
    }
    baseline = collect_sorted_rows(similar_among(spark, profiles))
    monkeypatch.setattr(similarity, "_SETS_PER_SMALL_BUCKET", 1)
    monkeypatch.setattr(similarity, "_SLICES_PER_SHARE", 1)
    assert baseline and collect_sorted_rows(similar_among(spark, profiles)) == baseline


def test_skill_centrality(spark, data_dir):
    pairs = run_sql(data_dir, marts.SKILL_COOCCURRENCE_SQL).fetchall()
    skills = sorted({skill for pair in pairs for skill in pair[:2]})
    weights = np.zeros((len(skills), len(skills)))
    for a, b, count in pairs:
        weights[skills.index(a), skills.index(b)] = count
    weights = weights + weights.T
    system_matrix = np.eye(len(skills)) - 0.85 * weights / weights.sum(0)
    scores = np.linalg.solve(system_matrix, np.full(len(skills), 0.15)) / len(skills)
    expected = zip(skills, (weights > 0).sum(0), weights.sum(0).astype(int), scores)
    assert_rows(stack_queries.skill_centrality(spark, data_dir), expected)


def test_skill_learning_order(spark, data_dir):
    skill_sets = by_hand.skill_sets(data_dir).values()
    skill_counts = Counter(skill for skills in skill_sets for skill in skills)
    learned, expected, covered_count = set(), [], 0
    for step in range(1, min(10, len(skill_counts)) + 1):
        missing_skills = [skills - learned for skills in skill_sets]
        gains = {
            skill: missing_skills.count({skill})
            for skill in skill_counts.keys() - learned
        }
        best_skill = min(
            (-gain, -skill_counts[skill], skill) for skill, gain in gains.items()
        )[2]
        learned.add(best_skill)
        covered_count += gains[best_skill]
        expected.append((step, best_skill, gains[best_skill], covered_count))
    assert_rows(stack_queries.skill_learning_order(spark, data_dir), expected)


def test_listing_with_hundreds_of_skills_counts_fully_toward_stack_support(spark):
    skills = [f"s{n:03}" for n in range(400)]
    texts = [" ".join(skills), *["s001 s100 s200 s399"] * 2]
    listings = [listing(str(i), description_raw=text) for i, text in enumerate(texts)]
    frequent_stacks = stacks.find_frequent_skill_stacks(tagged(spark, listings, skills))
    assert Counter(
        collect_sorted_rows(frequent_stacks, "stack_size", "listing_count")
    ) == {(2, 3): 6, (3, 3): 4, (4, 3): 1}


def test_reposts_are_grouped_transitively_by_title_and_description(spark):
    start = date(2025, 1, 1)
    listings = [
        listing("a", company="Acme", date_posted=start),
        listing("b", company="Acme", date_posted=start + timedelta(30)),
        listing(
            "c",
            company="Acme",
            date_posted=start + timedelta(60),
            description_raw="same",
        ),
        listing("d", company="Acme", title="Other", description_raw="same"),
        listing("e", company="Acme", date_posted=start + timedelta(91)),
        listing("f", company="ACME", date_posted=start, description_raw="same"),
    ]
    groups = reposts.group_reposts(make_df(spark, LISTINGS, listings))
    assert collect_sorted_rows(groups, "id", "opening_id", "postings") == [
        *((listing_id, "a", 4) for listing_id in "abcd"),
        *((listing_id, listing_id, 1) for listing_id in "ef"),
    ]


def test_approx_salary_quantiles_rank_error_is_within_one_percent(spark, data_dir):
    salary_join = (
        f"({marts.LISTING_SKILLS_SQL}) JOIN ({marts.SALARY_FIGURES_SQL}) USING (id)"
    )
    sql = f"SELECT skill, list(pay ORDER BY pay) FROM {salary_join} GROUP BY skill"
    pay_by_skill = dict(run_sql(data_dir, sql).fetchall())
    rows = market.approx_salary_quantiles(spark, data_dir).collect()
    assert {row.skill: row.listing_count for row in rows} == {
        k: len(v) for k, v in pay_by_skill.items()
    }
    for skill, count, *estimates in rows:
        for p, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank, max_rank = math.floor((p - 0.01) * count), math.ceil(
                (p + 0.01) * count
            )
            assert any(
                math.isclose(estimate, x)
                for x in pay_by_skill[skill][max(min_rank - 1, 0) : max_rank]
            )


def test_approx_skill_employers_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT skill, date_trunc('month', date_posted)::DATE AS month, count(DISTINCT company)
        FROM ({marts.LISTING_SKILLS_SQL}) WHERE company <> '' AND date_posted IS NOT NULL
        GROUP BY GROUPING SETS ((skill, month), (skill))"""
    exact_counts = {
        (skill, month): n for skill, month, n in run_sql(data_dir, sql).fetchall()
    }
    rows = market.approx_skill_employers(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for skill, month, estimate in rows:
        assert (
            abs(estimate - exact_counts[skill, month])
            <= 0.05 * exact_counts[skill, month]
        )


def test_sketches_have_bounded_size_and_merge_across_months(spark):
    listings = spark.range(300_000).select(
        (col("id") % 150_000).cast("string").alias("company"),
        make_date(lit(2025), 1 + floor(col("id") / 100_000), lit(9)).alias(
            "date_posted"
        ),
        array(struct(lit("Go").alias("skill"))).alias("mentions"),
    )
    sketches = employers.employer_sketches(listings)
    assert all(len(row.sketch) <= 2**14 + 40 for row in sketches.collect())
    january = DateRange(date(2025, 1, 1), date(2025, 1, 31))
    assert math.isclose(
        employers.estimate_employers_in_range(sketches, january).first()[1],
        100_000,
        rel_tol=0.03,
    )
    assert math.isclose(
        employers.estimate_employers_in_range(sketches).first()[1],
        150_000,
        rel_tol=0.03,
    )


def test_sampled_skill_shares_are_within_sampling_error(spark, data_dir):
    description_count = sum(
        r["description_raw"] is not None for r in by_hand.read(data_dir, "raw_listings")
    )
    skill_counts = Counter(
        skill for skills in by_hand.skill_sets(data_dir).values() for skill in skills
    )
    rows = demand.sampled_skill_shares(spark, data_dir).collect()
    all_skills = {row["skill"] for row in by_hand.read(data_dir, "skills")} - {None}
    assert sorted(row.skill for row in rows) == sorted(all_skills)
    for skill, sample_size, sample_count, share in rows:
        true_share = skill_counts[skill] / description_count
        assert abs(sample_size - description_count / 10) <= 2 * math.sqrt(
            description_count
        )
        assert (
            sample_count <= skill_counts[skill] and share == sample_count / sample_size
        )
        standard_error = math.sqrt(true_share * (1 - true_share) / sample_size)
        assert abs(share - true_share) <= 5 * standard_error + 5 / sample_size


def test_sampling_is_independent_of_row_order(spark, sample_data):
    listings = dataset.staged(spark, sample_data)
    skills = dataset.table(spark, sample_data, "skills")
    assert_rows(
        dictionary.estimate_skill_shares(listings.repartition(5, "title"), skills),
        dictionary.estimate_skill_shares(listings, skills).collect(),
    )


def test_suggests_skills_held_out_of_dictionary(spark, sample_data):
    skill_counts = Counter(
        skill for skills in by_hand.skill_sets(sample_data).values() for skill in skills
    )
    held_out = set(
        sorted(
            skill for skill, n in skill_counts.items() if n >= 10 and skill.istitle()
        )[::5]
    )
    skills = dataset.table(spark, sample_data, "skills")
    categories = {row.skill: row.category for row in skills.collect()}
    listings = dataset.staged(spark, sample_data)
    suggestions = dictionary.suggest_new_skills(
        listings, skills.filter(~col("skill").isin(held_out))
    )
    suggested_categories = {
        row.candidate: row.suggested_category for row in suggestions.collect()
    }

    recovered = held_out & suggested_categories.keys()
    assert len(held_out) > 20 and len(recovered) >= 0.9 * len(held_out)
    assert (
        sum(suggested_categories[skill] == categories[skill] for skill in recovered)
        >= len(recovered) / 3
    )
    companies = {row.company for row in listings.select("company").collect()}
    facet_terms = {row["term"] for row in by_hand.read(sample_data, "facet_terms")}
    assert not suggested_categories.keys() & (
        companies | facet_terms | (categories.keys() - held_out)
    )


def test_suggests_substring_line_start_and_lowercase_candidates(spark):
    known_skills = ["JavaScript", "Rust", "Go", "Perl", "Ruby", "Scala", "dbt"]
    rng = random.Random(1)

    def make_description(index):
        names = rng.sample([*known_skills, "Java", "npm"], 9)
        lines = [f"Exposure to {name} is welcome." for name in names[:4]]
        lines += [f"You use {name} daily." for name in names[4:]]
        lines += [
            "Requirements",
            "Kotlin" if index % 5 == 0 else known_skills[index % 7],
        ]
        return "\n".join(lines)

    listings = [
        listing(str(n), company=str(n), description_raw=make_description(n))
        for n in range(60)
    ]
    suggestions = dictionary.suggest_new_skills(
        make_df(spark, LISTINGS, listings),
        make_df(spark, DICTIONARY, [(k, "tool") for k in known_skills]),
    )
    assert collect_sorted_rows(suggestions, "candidate", "listing_count") == [
        ("Java", 60),
        ("Kotlin", 12),
        ("npm", 60),
    ]


def test_suggests_no_skills_for_empty_input(spark, empty_data):
    assert demand.suggest_new_skills(spark, empty_data).isEmpty()


def test_normalize_salaries(spark):
    expected_ranges = {
        "$100,000 - $119,999 USD": (100_000, 119_999),
        "Total compensation is usd 87,000 to 107,000, by level.": (87_000, 107_000),
        "Salary $58-70k": (58_000, 70_000),
        "On-target earnings near $109 k": (109_000, 109_000),
        "Base salary $56k to $68k and a 401k match": (56_000, 68_000),
        "401(k), $500 stipend; between $80k and $90k": (80_000, 90_000),
        "$401k": (401_000, 401_000),
        "Level 3 pays 95,000 USD": (95_000, 95_000),
        "$42.50 per hour": (88_400, 88_400),
        "$45 (per hour)": (93_600, 93_600),
        "$50-60/hr": (104_000, 124_800),
        "Salary of $14,830 each month": (177_960, 177_960),
        "Salary $88,000 (about €79.000)": (88_000, 88_000),
        "€60.000": (66_000, 66_000),
        "Salary:\xa0USD\xa0102,000.00": (102_000, 102_000),
        "Salary $103k, requisition 6664254302585809742699": (103_000, 103_000),
        "$8,000 (monthly)": (96_000, 96_000),
        "$8,000, paid monthly": (96_000, 96_000),
        "$120,000 per year paid monthly": (120_000, 120_000),
        "Annual salary: $120,000, paid monthly": (120_000, 120_000),
        "$90k, monthly bonus of $500": (90_000, 90_000),
        "$6,000 bi-weekly": (156_000, 156_000),
        "Bi-weekly pay: US$6,000": (156_000, 156_000),
        "Day rate: between USD $300 and USD $400": (78_000, 104_000),
        "Up to $150k": (None, 150_000),
        "from $70k plus equity": (70_000, None),
        "$100,000+ USD": (100_000, None),
        "$120k including bonus": (120_000, 120_000),
        "120 000 USD": (120_000, 120_000),
        "5\u202f000,50 eur a month": (Decimal("66006.60"), Decimal("66006.60")),
        "$1,100 to 1,200k": (1_100_000, 1_200_000),
    }
    expected_rejections = {
        "Remote desk allowance: $450": "not_pay",
        "$ negotiable": "no_amount",
        "Ref 12345": "no_amount",
        "": "no_amount",
        "$50,000 CAD": "unknown_currency",
        **dict.fromkeys(
            ("CA$90,000", "A$120,000", "R$ 90.000", "NT$900k"), "unknown_currency"
        ),
        **dict.fromkeys(
            ("90k PLN", "SGD 90k", "₹900k", "$90k CLP"), "unknown_currency"
        ),
        "90k pesos": "unknown_currency",
        "$12": "implausible",
        "$" + "9" * 400: "implausible",
    }
    texts = [*expected_ranges, *expected_rejections, None]
    listings = make_df(
        spark, LISTINGS, [listing(str(n), salary_raw=t) for n, t in enumerate(texts)]
    )
    normalized = salary_text.normalize_salaries(listings, usd_rates={"EUR": 1.1})
    assert_rows(
        normalized.select("salary_raw", "status", "yearly_min_usd", "yearly_max_usd"),
        [(text, "ok", *bounds) for text, bounds in expected_ranges.items()]
        + [(text, status, None, None) for text, status in expected_rejections.items()],
    )


def test_most_salary_texts_normalize_to_plausible_ranges(spark, sample_data):
    rows = market.normalize_salaries(spark, sample_data).collect()
    status_counts = Counter(row.status for row in rows)
    assert status_counts["ok"] > 0.85 * len(rows) and not status_counts["implausible"]
    for row in (row for row in rows if row.status == "ok"):
        assert (row.yearly_max_usd is None) == ("+" in row.salary_raw)
        assert (
            15_000
            < row.yearly_min_usd
            <= (row.yearly_max_usd or row.yearly_min_usd)
            < 500_000
        )


def test_offers_are_converted_at_latest_valid_exchange_rate(spark, either_size):
    friday = date(2025, 1, 3)
    monday = date(2025, 1, 6)
    tuesday = date(2025, 1, 7)
    rates = [*[("PLN", friday, 0.25)] * 2, ("PLN", monday, 0.0), ("PLN", tuesday, 0.5)]
    offers = {
        (1, monday, "10 000 ZŁ a month"): ("ok", 30_000, friday),
        (2, tuesday, "PLN 100k"): ("ok", 50_000, tuesday),
        (3, date(2025, 1, 2), "PLN 100k"): ("no_rate", None, None),
        (4, date(2025, 6, 1), "PLN 100k"): ("no_rate", None, None),
        (5, None, "$90k"): ("ok", 90_000, None),
        (6, monday, "HK$900k"): ("unknown_currency", None, None),
        (7, monday, None): ("no_amount", None, None),
    }
    converted = salary_text.convert_pay_offers(
        make_df(spark, PAY_OFFERS, offers),
        make_df(spark, CURRENCY_SIGNS, [("$", "USD"), ("zł", "PLN")]),
        make_df(spark, EXCHANGE_RATES, rates),
    )
    assert collect_sorted_rows(
        converted, "id", "status", "yearly_min_usd", "rate_date"
    ) == [(offer[0], *expected) for offer, expected in offers.items()]


def test_annual_pay_quartiles_match_known_values(spark):
    texts = [
        "$5,000 (monthly)",
        "$70-90k",
        "$50 per hour",
        "CA$900k",
        "Up to $500k",
        "$99 bonus",
    ]
    listings = [listing(text, salary_raw=text, description_raw="Go") for text in texts]
    quartiles = pay.compute_annual_pay_by_skill(tagged(spark, listings, ["Go"]))
    assert_rows(quartiles, [("Go", 3, 70_000, 80_000, 92_000)])


def test_yearly_pay_by_skill(spark, data_dir):
    pay_by_skill = defaultdict(list)
    for row in market.normalize_salaries(spark, data_dir).collect():
        if row.status == "ok":
            for skill in by_hand.skill_sets(data_dir).get(row.id, ()):
                pay_by_skill[skill].append(
                    float(row.yearly_min_usd + row.yearly_max_usd) / 2
                )
    assert_rows(
        market.yearly_pay_by_skill(spark, data_dir),
        [
            (skill, len(values), *np.quantile(values, [0.25, 0.5, 0.75]))
            for skill, values in pay_by_skill.items()
        ],
    )
