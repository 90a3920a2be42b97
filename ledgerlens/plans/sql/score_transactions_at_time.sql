SELECT TransactionID, AccountOriginID, Amount, TransactionDate, state_status_id, state_balance, r5 AS rule_R5_drains_balance,
       r6 AS rule_R6_inactive_account, score AS fraud_risk_score, CAST(score >= 50 AS INTEGER) AS is_suspected_fraud
FROM (
    SELECT *, CAST(least(100, 25 * CAST(rule_R1_amount_outlier AS INTEGER) + 15 * CAST(rule_R2_night_high_amount AS INTEGER)
                + 15 * CAST(rule_R3_self_transfer AS INTEGER) + 20 * CAST(rule_R4_burst AS INTEGER)
                + 20 * CAST(r5 AS INTEGER) + 25 * CAST(r6 AS INTEGER)) AS INTEGER) AS score
    FROM (
        SELECT s.*, h.AccountStatusID AS state_status_id, h.Balance AS state_balance,
               coalesce(h.Balance > 0 AND s.Amount >= 0.9 * h.Balance, false) AS r5,
               coalesce(lower(st.StatusName) LIKE '%inactive%' OR lower(st.StatusName) LIKE '%closed%', false) AS r6
        FROM scored s
        LEFT JOIN account_states h ON h.AccountID = s.AccountOriginID AND h.valid_from <= s.TransactionDate
             AND (h.valid_to IS NULL OR s.TransactionDate < h.valid_to)
        LEFT JOIN account_statuses st ON st.AccountStatusID = h.AccountStatusID
    )
)
