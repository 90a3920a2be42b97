SELECT 0 AS level, Agence, TypeTransaction, AnneeMois, count(*) AS tx_count, CAST(sum(Amount) AS DECIMAL(38,2)) AS total_amount
FROM fact_transactions WHERE TransactionDate IS NOT NULL GROUP BY Agence, TypeTransaction, AnneeMois
UNION ALL
SELECT 1, Agence, NULL, AnneeMois, count(*), CAST(sum(Amount) AS DECIMAL(38,2))
FROM fact_transactions WHERE TransactionDate IS NOT NULL GROUP BY Agence, AnneeMois
UNION ALL
SELECT 2, NULL, NULL, AnneeMois, count(*), CAST(sum(Amount) AS DECIMAL(38,2))
FROM fact_transactions WHERE TransactionDate IS NOT NULL GROUP BY AnneeMois
UNION ALL
SELECT 3, NULL, NULL, NULL, count(*), CAST(sum(Amount) AS DECIMAL(38,2))
FROM fact_transactions WHERE TransactionDate IS NOT NULL HAVING count(*) > 0
