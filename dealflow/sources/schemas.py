"""Explicit schemas for the input tables.

Schemas are never inferred: an identifier inferred as a double would lose precision, and inference costs an
extra scan. Only ``organizations.org_uuid`` and ``b_companies.company_id`` are unique; any other key
may be duplicated, null or orphaned.
"""

ORGANIZATIONS = """
    org_uuid string, org_name string, profile_url string, homepage_url string,
    short_description string, long_description string, primary_role string, org_status string,
    country_code string, province string, total_funding_usd double, last_funding_on date,
    parent_uuid string
"""

IPOS = "org_uuid string, went_public_on date"

FUNDING_ROUNDS = """
    round_uuid string, org_uuid string, org_name string, country_code string, investment_type string,
    announced_on date, raised_amount_usd double, post_money_valuation_usd double, updated_at timestamp
"""

INVESTMENTS = "round_uuid string, investor_uuid string, investor_name string, updated_at timestamp"

ACQUISITIONS = """
    acquisition_uuid string, acquired_on date, price_usd double,
    acquiree_uuid string, acquiree_name string, acquiree_country_code string, acquiree_province string,
    acquirer_uuid string, acquirer_name string, acquirer_country_code string, acquirer_province string,
    updated_at timestamp
"""

B_COMPANIES = """
    company_id bigint, registry_id bigint, company_name string, alias_name string, legal_name string,
    website string, nation_code string, pubstatus string, busdesc_short string, business_desc string,
    anndate date
"""

B_ROUND_DETAILS = """
    deal_no bigint, round_num int, company_id bigint, firm_id bigint, firm_name string,
    firm_nation string, disb_year int, round_total double
"""

B_MERGERS = """
    master_deal_no bigint, target_registry_id bigint, dateann date, deal_value double,
    deal_status string, apublic string, tpublic string, tup string
"""

CROSSWALK = "profile_url string, registry_id bigint, company_id bigint"

APPLICATIONS = "org_uuid string, application_code int"

EXPERT_LISTS = "list_name string, profile_url string"

MASKED_DEALS = """
    deal_id bigint, deal_year int, deal_kind string, stage string, company_url bigint,
    target_id bigint, target_name bigint, target_country string, target_province string,
    target_region string, investor_id bigint, investor_name bigint, investor_country string,
    investor_province string, investor_region string, disclosed_value double, estimated_value double,
    target_valuation double, focus_flag int, application_code int
"""

# These tables change with each delivery, so they are snapshotted and profiled.
RAW_SCHEMAS = {
    "organizations": ORGANIZATIONS,
    "ipos": IPOS,
    "funding_rounds": FUNDING_ROUNDS,
    "investments": INVESTMENTS,
    "acquisitions": ACQUISITIONS,
    "b_companies": B_COMPANIES,
    "b_round_details": B_ROUND_DETAILS,
    "b_mergers": B_MERGERS,
    "crosswalk": CROSSWALK,
    "applications": APPLICATIONS,
}

# An earlier delivery of the tables that have no update timestamp, and therefore no change history.
EARLIER_SCHEMAS = {
    f"earlier_{name}": RAW_SCHEMAS[name]
    for name in ("organizations", "crosswalk", "applications")
}

SCHEMAS = {
    **RAW_SCHEMAS,
    **EARLIER_SCHEMAS,
    "expert_lists": EXPERT_LISTS,
    "masked_deals": MASKED_DEALS,
}
