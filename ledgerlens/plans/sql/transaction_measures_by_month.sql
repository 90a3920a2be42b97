SELECT AnneeMois, count(*) AS transaction_count, CAST(sum(Amount) AS DECIMAL(38,2)) AS total_amount,
       avg(CAST(Amount AS DOUBLE)) AS avg_amount,
       count(*) FILTER (WHERE is_suspected_fraud = 1) AS suspect_count,
       CAST(count(*) FILTER (WHERE is_suspected_fraud = 1) AS DOUBLE) / count(*) AS fraud_rate,
       CAST(sum(Amount) FILTER (WHERE is_suspected_fraud = 1) AS DECIMAL(38,2)) AS suspect_amount,
       avg(CAST(fraud_risk_score AS DOUBLE)) AS avg_risk_score
FROM fact_transactions WHERE TransactionDate IS NOT NULL GROUP BY AnneeMois
