-- Each deal row once per drill-down that it belongs to.
SELECT * FROM (
    SELECT
        unnest([
            CASE WHEN target_region = 'China' AND deal_year = 2016 AND application_code = 3 THEN 'China_2016_3' END,
            CASE WHEN target_region = 'China' AND deal_year = 2017 AND application_code = 3 THEN 'China_2017_3' END,
            CASE WHEN target_region = 'China' AND deal_year = 2017 AND application_code = 17 THEN 'China_2017_17' END,
            CASE WHEN target_region = 'USA' AND deal_year = 2014 AND application_code = 17 THEN 'US_2014_17' END,
            CASE WHEN target_region = 'USA' AND deal_year = 2014 AND deal_kind = 'MA' THEN 'US_2014_all_MA' END,
            CASE WHEN target_region = 'China' AND deal_year = 2016 AND deal_kind = 'MA' THEN 'CH_2016_all_MA' END,
            CASE WHEN target_region = 'USA' AND deal_year = 2016 AND focus_flag = 1 AND application_code = 10
                THEN 'from_CH_to_US_all_MA' END,
            CASE WHEN deal_kind = 'MA' AND focus_flag = 1 THEN 'China_buyer_MA' END,
            CASE WHEN deal_year = 2018 AND application_code = 8 THEN 'All_deals_8_2018' END,
            CASE WHEN target_region = 'USA' AND deal_kind = 'MA' THEN 'US_all_MAs' END,
            CASE WHEN target_region = 'ROW' AND deal_year = 2020 THEN 'ROW_target_2020' END,
            CASE WHEN target_country = 'CHE' THEN 'CHE_Target' END
        ]) AS slice_name,
        *
    FROM masked_deals
)
WHERE slice_name IS NOT NULL
