"""Immutable study configuration and default methodology settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

VENTURE = "VC"
ACQUISITION = "MA"

REST_OF_WORLD = "ROW"
UNKNOWN_REGION = "Unknown"

# Source A funding stages that count as equity investment. Grants, debt and similar funding are excluded.
VENTURE_STAGES = (
    "pre_seed",
    "seed",
    "angel",
    "series_a",
    "series_b",
    "series_c",
    "series_d",
    "series_e",
    "series_f",
    "series_g",
    "series_h",
    "series_i",
    "series_j",
    "series_unknown",
    "private_equity",
    "convertible_note",
    "corporate_round",
    "undisclosed",
)

# Named reporting regions, mapped to their country codes.
REGIONS = {"USA": ("USA",), "China": ("CHN", "HKG")}

# Source B to ISO code mapping for countries in the named regions. Source B codes are not ISO: CH is China.
B_COUNTRY_CODES = {"CH": "CHN", "US": "USA", "HK": "HKG"}

# The next-largest markets, and the country code aliases that the two sources use for them.
SECONDARY_COUNTRIES = ("UK", "CAN", "ISR", "IND", "SGP", "JPN", "FRA", "DEU")
SECONDARY_COUNTRY_CODES = {
    "GBR": "UK",
    "CA": "CAN",
    "IS": "ISR",
    "IN": "IND",
    "DE": "DEU",
    "SG": "SGP",
    "JP": "JPN",
    "FR": "FRA",
}

# Application codes relevant to national security.
SECURITY_CODES = (1, 3, 4, 7, 8, 11, 15, 16, 17)

# Grouping keys for median imputation of undisclosed amounts, most granular first.
IMPUTATION_LEVELS = (
    ("deal_year", "target_country", "investment_type"),
    ("deal_year", "target_country"),
    ("deal_year", "investment_type"),
    ("target_country", "investment_type"),
    ("deal_year",),
)

# Keywords that analysts evaluate when tuning the topic definition.
CANDIDATE_KEYWORDS = {
    "machine_learning": r"machine\W*learning",
    "computer_vision": r"computer\W*vision",
    "deep_learning": r"deep\W*learning",
    "neural_net": r"neural\W*net",
    "artificial_intelligence": r"artificial\W*intelligence",
}


@dataclass(frozen=True)
class StudyConfig:
    """Scope and methodology settings for a study. Create variants with ``dataclasses.replace``.

    Attributes:
        topic_patterns: Regular expressions; a company is on topic if its description matches any of them.
        first_deal_year: First year with complete data for acquisitions and source B funding rounds.
        first_report_year, last_report_year: Inclusive year range of the fact table.
        home_region: Region whose exposure to foreign investors is analysed.
        focus_region: Region whose investors set a deal's ``focus_flag``.
        unknown_investor_codes: Placeholder country codes for investors with an unknown location.
        approximate_medians: Compute imputation medians from quantile sketches to avoid sorting all amounts.
        large_deal_millions: Threshold that an investor's share must exceed to count as large.
        gap_tolerance_millions: Maximum difference between the sources' totals that counts as a near match.
        a_units_per_million, b_units_per_million: Divisors that convert amounts to millions. Source A reports
            dollars and source B thousands of dollars.
        run_date: Date under which snapshots and extracts are archived.
        mask_secret: Secret that determines the identity-to-token mapping. Set a private value before publishing.
    """

    topic_patterns: tuple[str, ...] = (r"machine\W*learning", r"computer\W*vision")
    venture_stages: tuple[str, ...] = VENTURE_STAGES
    first_deal_year: int = 2013
    first_report_year: int = 2015
    last_report_year: int = 2019
    regions: Mapping[str, tuple[str, ...]] = field(default_factory=REGIONS.copy)
    home_region: str = "USA"
    focus_region: str = "China"
    unknown_investor_codes: tuple[str, ...] = ("UN",)
    b_country_codes: Mapping[str, str] = field(default_factory=B_COUNTRY_CODES.copy)
    secondary_countries: tuple[str, ...] = SECONDARY_COUNTRIES
    secondary_country_codes: Mapping[str, str] = field(
        default_factory=SECONDARY_COUNTRY_CODES.copy
    )
    security_codes: tuple[int, ...] = SECURITY_CODES
    imputation_levels: tuple[tuple[str, ...], ...] = IMPUTATION_LEVELS
    approximate_medians: bool = False
    large_deal_millions: float = 100.0
    gap_tolerance_millions: float = 0.5
    a_units_per_million: int = 1_000_000
    b_units_per_million: int = 1_000
    run_date: date = date(2021, 7, 1)
    mask_secret: str = field(default="", repr=False)

    def __post_init__(self) -> None:
        if not self.topic_patterns:
            raise ValueError("a study needs at least one topic pattern")
        if self.first_report_year > self.last_report_year:
            raise ValueError("first_report_year lies after last_report_year")
        for region in (self.home_region, self.focus_region):
            if region not in self.regions:
                raise ValueError(
                    f"region {region!r} is not among {sorted(self.regions)}"
                )

    @property
    def home_countries(self) -> tuple[str, ...]:
        return self.regions[self.home_region]

    @property
    def focus_countries(self) -> tuple[str, ...]:
        return self.regions[self.focus_region]

    @property
    def report_years(self) -> range:
        return range(self.first_report_year, self.last_report_year + 1)


DEFAULT_CONFIG = StudyConfig()
