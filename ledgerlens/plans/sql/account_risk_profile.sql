SELECT AccountOriginID, count(*) AS tx_count, count(*) FILTER (WHERE is_suspected_fraud = 1) AS suspect_count,
       max(fraud_risk_score) AS max_score, avg(CAST(fraud_risk_score AS DOUBLE)) AS avg_score,
       CAST(sum(Amount) AS DECIMAL(38,2)) AS total_amount, max(TransactionDate) AS last_transaction_date,
       count(*) FILTER (WHERE rule_R4_burst) AS bursts
FROM scored WHERE AccountOriginID IS NOT NULL GROUP BY AccountOriginID
