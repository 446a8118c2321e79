-- The 40 published tables: their set, name, measure and factors.
WITH definitions (family, report_name, measure, factors) AS (
    VALUES
        ('headline', 'target_total', 'disclosed_sum', []::VARCHAR[]),
        ('headline', 'target_total_med', 'estimated_sum', []),
        ('headline', 'count_tot', 'deals', []),
        ('headline', 'aver_disc', 'disclosed_mean', []),
        ('headline', 'target_total_MA', 'disclosed_sum', ['deal_kind']),
        ('headline', 'target_total_MA_med', 'estimated_sum', ['deal_kind']),
        ('headline', 'count_MA', 'deals', ['deal_kind']),
        ('headline', 'aver_disc_MA', 'disclosed_mean', ['deal_kind']),
        ('headline', 'total_China', 'disclosed_sum', ['focus_flag']),
        ('headline', 'total_or_China_med', 'estimated_sum', ['focus_flag']),
        ('headline', 'count_or_China', 'deals', ['focus_flag']),
        ('headline', 'total_China_MA', 'disclosed_sum', ['focus_flag', 'deal_kind']),
        ('headline', 'total_or_China_MA_med', 'estimated_sum', ['focus_flag', 'deal_kind']),
        ('headline', 'count_or_China_MA', 'deals', ['focus_flag', 'deal_kind']),
        ('application', 'target_total_app', 'disclosed_sum', ['application_code']),
        ('application', 'target_total_app_med', 'estimated_sum', ['application_code']),
        ('application', 'count_total_app', 'deals', ['application_code']),
        ('application', 'target_total_sec', 'disclosed_sum', ['security_flag']),
        ('application', 'target_total_sec_med', 'estimated_sum', ['security_flag']),
        ('application', 'count_total_sec', 'deals', ['security_flag']),
        ('application', 'target_total_app_China', 'disclosed_sum', ['focus_flag', 'application_code']),
        ('application', 'target_total_app_med_China', 'estimated_sum', ['focus_flag', 'application_code']),
        ('application', 'count_total_app_China', 'deals', ['focus_flag', 'application_code']),
        ('application', 'target_total_sec_China', 'disclosed_sum', ['focus_flag', 'security_flag']),
        ('application', 'target_total_sec_med_China', 'estimated_sum', ['focus_flag', 'security_flag']),
        ('application', 'count_total_China_sec', 'deals', ['focus_flag', 'security_flag'])
)
SELECT report_set, report_name, measure, factors
FROM definitions
JOIN (VALUES ('main', 'headline'), ('large', 'headline'), ('application', 'application')) s (report_set, family)
    USING (family)
