SELECT Agence, AnneeMois, n AS transaction_count, s AS suspect_count, CAST(s AS DOUBLE) / n AS fraud_rate,
       CASE WHEN s * 1000 < n * 5 THEN 'green' WHEN s * 100 <= n * 2 THEN 'orange' ELSE 'red' END AS band
FROM (SELECT Agence, AnneeMois, count(*) AS n, count(*) FILTER (WHERE is_suspected_fraud = 1) AS s
      FROM fact_transactions WHERE TransactionDate IS NOT NULL GROUP BY Agence, AnneeMois)
