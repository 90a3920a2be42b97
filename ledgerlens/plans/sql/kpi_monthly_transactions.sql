SELECT strftime(TransactionDate, '%Y-%m') AS mois, count(*) AS nb_transactions,
       CAST(sum(Amount) AS DECIMAL(38,2)) AS montant_total,
       CAST(sign(sum(Amount)) * ((2 * abs(CAST(sum(Amount) * 100 AS HUGEINT)) + count(Amount)) // (2 * NULLIF(count(Amount), 0))) AS DECIMAL(38,0)) * 0.01 AS montant_moyen
FROM clean_transactions WHERE TransactionDate IS NOT NULL GROUP BY 1
