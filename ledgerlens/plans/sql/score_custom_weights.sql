SELECT TransactionID, n AS rules_fired, CAST(least(100, 20 * n) AS INTEGER) AS fraud_risk_score,
       CAST(CASE WHEN least(100, 20 * n) >= 40 THEN 1 ELSE 0 END AS INTEGER) AS is_suspected_fraud
FROM (SELECT TransactionID,
             CAST(CAST(rule_R1_amount_outlier AS INTEGER) + CAST(rule_R2_night_high_amount AS INTEGER)
                  + CAST(rule_R3_self_transfer AS INTEGER) + CAST(rule_R4_burst AS INTEGER)
                  + CAST(rule_R5_drains_balance AS INTEGER) + CAST(rule_R6_inactive_account AS INTEGER) AS INTEGER) AS n
      FROM scored)
