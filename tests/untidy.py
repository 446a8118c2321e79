"""Generate a small synthetic test dataset with a high rate of data quality issues of every kind.

Values are sampled from small pools, producing duplicate keys, many-to-many links, ownership cycles and tied
version timestamps. Sampling is skewed so that the first value of each pool appears in about a third of the rows.
Only the constraints that the vendors guarantee are enforced.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime
from random import Random

NAMES = [
    "Acme",
    "acme",
    " Acme ",
    "",
    "NA",
    "null",
    'Say "hi", Inc.',
    "Größe",
    "资本",
    "￮",
    "🚀",
    "a\\",
    "x\r\ny",
]
TEXTS = [
    "We do machine learning",
    "COMPUTER\n– VISION, too",
    "a machine",
    "learning centre",
    "machine_learning",
    "deep learning and neural nets",
    "",
    "NA",
    ' "quoted"\ttext\\ \r',
]
URLS = [
    "http://hosting.example/a",
    " HTTPS://WWW.One.example:80 ",
    "one.example",
    "www.",
    "",
    "http://Ä.example",
]
A_COUNTRIES = ["USA", "CHN", "HKG", "FRA", "GBR", "CHE", "UN", "usa", "CH"]
B_COUNTRIES = ["US", "CH", "HK", "FR", "UK", "IS", "NA", "UN"]
STAGES = ["seed", "series_a", "angel", "series_j", "undisclosed", "grant", "Seed"]
DATES = [
    date(2016, 6, 1),
    date(2012, 12, 31),
    date(2013, 1, 1),
    date(2014, 12, 31),
    date(2015, 1, 1),
]
DATES += [date(2016, 6, 2), date(2017, 3, 3), date(2019, 12, 31), date(2020, 1, 1)]
TIMESTAMPS = [
    datetime(*parts, tzinfo=UTC)
    for parts in ((2020, 1, 1), (2019, 12, 31, 23, 59, 59, 999_999), (2017, 5, 5))
]
AMOUNTS_USD = [1e6, 0.0, 4e6, 2.5e6, 1_234_567.0, 3e8, 9e8, 7e5, 1.5e6, -5e5]
AMOUNTS_IN_THOUSANDS = [1000.0, 0.0, 4000.0, 1500.0, 1234.567, 0.0005, 2500.25]
AMOUNTS_IN_MILLIONS = [1.0, 0.0, 0.1, 1 / 3, 100.0, 100.5, 250.0, -2.0]
REGIONS = ["USA", "China", "ROW", "Unknown"]
APPLICATION_CODES = [3, 2, 8, 10, 17]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    org_ids = [f"org-{i:02x}" for i in range(60)]
    profile_urls = [f"https://profiles.example/{i}" for i in range(40)] + [
        "https://profiles.example/1 ",
        "",
    ]
    round_ids = [f"round-{i:02x}" for i in range(110)]
    company_ids = list(range(100, 140))
    registry_ids = list(range(900, 925))
    org_foreign_keys = [*org_ids, "unknown"]
    websites = URLS + [f"site-{i}.example" for i in range(25)]

    def sample_skewed(pool: Sequence) -> object:
        return pool[0] if rng.random() < 0.3 else rng.choice(pool)

    def generate_rows(
        num_rows: int, non_nullable: Sequence[str] = (), **pools: Sequence
    ) -> list[dict]:
        return [
            {
                column: sample_skewed(pool)
                for column, pool in pools.items()
                if column in non_nullable or rng.random() > 0.15
            }
            for _ in range(num_rows)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 5

    organizations = generate_rows(
        len(org_ids),
        org_name=NAMES,
        homepage_url=websites,
        short_description=TEXTS,
        long_description=TEXTS,
        primary_role=["company"] * 6 + ["investor", "Company"],
        org_status=["acquired", "operating"],
        country_code=A_COUNTRIES,
        province=NAMES,
        total_funding_usd=AMOUNTS_USD,
        last_funding_on=DATES,
        parent_uuid=org_foreign_keys,
    )
    for row, org_id in zip(organizations, org_ids):
        row.update(
            org_uuid=org_id,
            profile_url=rng.choice([*profile_urls, *[profile_urls[1]] * 4, None, None]),
        )
    b_companies = generate_rows(
        len(company_ids),
        registry_id=registry_ids[::-1],
        company_name=NAMES,
        alias_name=NAMES,
        legal_name=NAMES,
        website=websites,
        nation_code=B_COUNTRIES,
        pubstatus=["V", "S", "P", "p"],
        busdesc_short=TEXTS,
        business_desc=TEXTS,
    )
    for row, company_id in zip(b_companies, company_ids):
        row["company_id"] = company_id

    non_unique_tables = {
        "ipos": generate_rows(7, org_uuid=org_foreign_keys[40:], went_public_on=DATES),
        "funding_rounds": generate_rows(
            160,
            non_nullable=["round_uuid", "updated_at"],
            round_uuid=round_ids[::-1],
            org_uuid=org_foreign_keys,
            org_name=NAMES,
            country_code=A_COUNTRIES,
            investment_type=STAGES,
            announced_on=DATES,
            raised_amount_usd=[None, *AMOUNTS_USD],
            post_money_valuation_usd=AMOUNTS_USD,
            updated_at=TIMESTAMPS,
        ),
        "investments": generate_rows(
            350,
            non_nullable=["updated_at"],
            round_uuid=[*round_ids[20:], "unknown"],
            investor_uuid=org_foreign_keys[:25],
            investor_name=NAMES,
            updated_at=TIMESTAMPS,
        ),
        "acquisitions": generate_rows(
            40,
            non_nullable=["acquisition_uuid", "updated_at"],
            acquisition_uuid=[f"purchase-{i}" for i in range(20)] + round_ids[20:25],
            acquired_on=DATES,
            price_usd=[None, *AMOUNTS_USD],
            acquiree_uuid=org_foreign_keys[1:],
            acquiree_name=NAMES,
            acquiree_country_code=A_COUNTRIES,
            acquiree_province=NAMES,
            acquirer_uuid=org_foreign_keys,
            acquirer_name=NAMES,
            acquirer_country_code=A_COUNTRIES[1:],
            acquirer_province=NAMES,
            updated_at=TIMESTAMPS,
        ),
        "b_round_details": generate_rows(
            120,
            non_nullable=["deal_no", "round_num"],
            deal_no=range(30),
            round_num=[1, 2],
            company_id=[*company_ids, 999],
            firm_id=range(6),
            firm_name=NAMES,
            firm_nation=B_COUNTRIES,
            disb_year=[2016, 2012, 2013, 2015, 2017, 2019],
            round_total=AMOUNTS_IN_THOUSANDS,
        ),
        "b_mergers": generate_rows(
            50,
            non_nullable=["master_deal_no"],
            master_deal_no=range(30),
            target_registry_id=[*registry_ids, 999],
            dateann=DATES,
            deal_value=AMOUNTS_IN_THOUSANDS,
            deal_status=["Completed"] * 3 + ["completed", "Pending"],
            apublic=["Public", "Private"],
            tpublic=["Private", "Subsidiary", "Public", "public"],
            tup=NAMES,
        ),
        "crosswalk": [
            {
                "profile_url": rng.choice(
                    [*profile_urls, *[profile_urls[0]] * 5, None, None, "stale"]
                ),
                "registry_id": rng.choice([*registry_ids, *[None] * 8]),
                "company_id": rng.choice(
                    [*company_ids, *[company_ids[1]] * 5, *[None] * 8, 999]
                ),
            }
            for _ in range(60)
        ],
        "applications": generate_rows(
            60, org_uuid=org_foreign_keys, application_code=APPLICATION_CODES
        ),
        "expert_lists": generate_rows(
            30,
            non_nullable=["list_name"],
            list_name=["v1", "v2"],
            profile_url=profile_urls,
        ),
        "masked_deals": generate_rows(
            300,
            non_nullable=[
                "deal_id",
                "deal_year",
                "deal_kind",
                "company_url",
                "target_id",
            ]
            + ["target_region", "investor_region", "focus_flag"],
            deal_id=[2**62 + 1, *range(60)],
            deal_year=[2016, 2014, 2017, 2018, 2020],
            deal_kind=["VC", "MA"],
            stage=[*STAGES, "NA"],
            company_url=range(70),
            target_id=range(70),
            target_name=range(70),
            target_country=A_COUNTRIES + B_COUNTRIES,
            target_province=NAMES,
            target_region=REGIONS,
            investor_id=range(25),
            investor_name=range(25),
            investor_country=[*A_COUNTRIES, "NA"],
            investor_province=NAMES,
            investor_region=REGIONS,
            disclosed_value=[None, *AMOUNTS_IN_MILLIONS],
            estimated_value=AMOUNTS_IN_MILLIONS,
            target_valuation=AMOUNTS_IN_MILLIONS,
            focus_flag=[0, 1],
            application_code=APPLICATION_CODES,
        ),
    }
    tables_with_duplicates = {
        name: add_duplicates(rows) for name, rows in non_unique_tables.items()
    }
    return {
        "organizations": organizations,
        "b_companies": b_companies,
        **tables_with_duplicates,
    }
