SELECT m.AnneeMois, m.n AS summary_count, coalesce(d.n, 0) AS dashboard_count, m.n - coalesce(d.ids, 0) AS dropped_count,
       coalesce(d.n - d.ids, 0) AS repeated_count, m.amount AS summary_amount, d.amount AS dashboard_amount
FROM (SELECT strftime(TransactionDate, '%Y-%m') AS AnneeMois, count(*) AS n, CAST(sum(Amount) AS DECIMAL(38,2)) AS amount
      FROM scored WHERE TransactionDate IS NOT NULL GROUP BY 1) m
LEFT JOIN (SELECT AnneeMois, count(*) AS n, count(DISTINCT TransactionID) AS ids, CAST(sum(Amount) AS DECIMAL(38,2)) AS amount
           FROM fact_transactions GROUP BY 1) d ON d.AnneeMois = m.AnneeMois
