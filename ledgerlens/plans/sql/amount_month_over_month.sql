SELECT m.AnneeMois, m.total_amount, p.total_amount AS amount_prev_month,
       CASE WHEN p.total_amount IS NOT NULL AND p.total_amount <> 0
            THEN CAST(coalesce(m.total_amount, 0) - p.total_amount AS DOUBLE) / CAST(p.total_amount AS DOUBLE) END AS amount_mom
FROM (SELECT cm.AnneeMois, cm.month_start, CAST(f.total AS DECIMAL(38,2)) AS total_amount
      FROM calendar_months cm
      LEFT JOIN (SELECT AnneeMois, sum(Amount) AS total FROM fact_transactions WHERE TransactionDate IS NOT NULL GROUP BY 1) f
             ON f.AnneeMois = cm.AnneeMois) m
LEFT JOIN (SELECT cm.month_start, CAST(f.total AS DECIMAL(38,2)) AS total_amount
           FROM calendar_months cm
           LEFT JOIN (SELECT AnneeMois, sum(Amount) AS total FROM fact_transactions WHERE TransactionDate IS NOT NULL GROUP BY 1) f
                  ON f.AnneeMois = cm.AnneeMois) p
       ON p.month_start + INTERVAL 1 MONTH = m.month_start
