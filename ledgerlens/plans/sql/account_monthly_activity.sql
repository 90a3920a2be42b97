SELECT AccountOriginID, strftime(TransactionDate, '%Y-%m') AS mois, count(*) AS tx_count,
       CAST(sum(Amount) AS DECIMAL(38,2)) AS total_amount, count(*) FILTER (WHERE is_suspected_fraud = 1) AS suspect_count
FROM scored WHERE TransactionDate IS NOT NULL AND AccountOriginID IS NOT NULL GROUP BY 1, 2
