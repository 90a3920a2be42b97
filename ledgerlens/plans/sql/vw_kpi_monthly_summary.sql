SELECT strftime(TransactionDate, '%Y-%m') AS AnneeMois,
       count(*) AS NbTransactions,
       CAST(sum(Amount) AS DECIMAL(38,2)) AS MontantTotal,
       CAST(sign(sum(Amount)) * ((2 * abs(CAST(sum(Amount) * 100 AS HUGEINT)) + count(Amount)) // (2 * NULLIF(count(Amount), 0))) AS DECIMAL(38,0)) * 0.01 AS MontantMoyen,
       CAST(sum(is_suspected_fraud) AS BIGINT) AS NbSuspectes,
       CAST((2 * 100000 * CAST(sum(is_suspected_fraud) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.001 AS TauxFraudePct
FROM scored WHERE TransactionDate IS NOT NULL GROUP BY 1
