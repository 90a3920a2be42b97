SELECT regle, CAST(occurrences AS BIGINT) AS occurrences FROM (
    SELECT 'R1_amount_outlier' AS regle, count(*) FILTER (WHERE rule_R1_amount_outlier) AS occurrences FROM scored
    UNION ALL SELECT 'R2_night_high_amount', count(*) FILTER (WHERE rule_R2_night_high_amount) FROM scored
    UNION ALL SELECT 'R3_self_transfer', count(*) FILTER (WHERE rule_R3_self_transfer) FROM scored
    UNION ALL SELECT 'R4_burst', count(*) FILTER (WHERE rule_R4_burst) FROM scored
    UNION ALL SELECT 'R5_drains_balance', count(*) FILTER (WHERE rule_R5_drains_balance) FROM scored
    UNION ALL SELECT 'R6_inactive_account', count(*) FILTER (WHERE rule_R6_inactive_account) FROM scored)
