SELECT Agence, TypeTransaction, count(*) AS transaction_count, CAST(sum(Amount) AS DECIMAL(38,2)) AS total_amount,
       count(*) FILTER (WHERE is_suspected_fraud = 1) AS suspect_count,
       CAST(count(*) FILTER (WHERE is_suspected_fraud = 1) AS DOUBLE) / count(*) AS fraud_rate,
       avg(CAST(fraud_risk_score AS DOUBLE)) AS avg_risk_score
FROM fact_transactions
WHERE TransactionDate >= TIMESTAMP '2024-01-01 00:00:00' AND TransactionDate <= TIMESTAMP '2024-12-31 23:59:59.999999'
GROUP BY Agence, TypeTransaction
