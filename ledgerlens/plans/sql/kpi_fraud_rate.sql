SELECT count(*) AS total_transactions, count(*) FILTER (WHERE is_suspected_fraud = 1) AS nb_suspectes,
       CAST((2 * 100000 * CAST(count(*) FILTER (WHERE is_suspected_fraud = 1) AS HUGEINT) + count(*)) // (2 * NULLIF(count(*), 0)) AS DECIMAL(38,0)) * 0.001 AS taux_fraude_pct,
       CAST(coalesce(sum(Amount) FILTER (WHERE is_suspected_fraud = 1), 0) AS DECIMAL(38,2)) AS montant_suspect_total
FROM scored
