SELECT fired_rules, fraud_risk_score, is_suspected_fraud, count(*) AS transaction_count,
       count(DISTINCT AccountOriginID) AS account_count, CAST(sum(Amount) AS DECIMAL(38,2)) AS total_amount
FROM (SELECT *, concat_ws(',', CASE WHEN rule_R1_amount_outlier THEN 'R1' END, CASE WHEN rule_R2_night_high_amount THEN 'R2' END,
                 CASE WHEN rule_R3_self_transfer THEN 'R3' END, CASE WHEN rule_R4_burst THEN 'R4' END,
                 CASE WHEN rule_R5_drains_balance THEN 'R5' END, CASE WHEN rule_R6_inactive_account THEN 'R6' END) AS fired_rules FROM scored)
GROUP BY ALL
