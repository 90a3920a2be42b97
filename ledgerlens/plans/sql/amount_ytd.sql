SELECT cm.AnneeMois,
       (SELECT CAST(sum(f.Amount) AS DECIMAL(38,2)) FROM fact_transactions f
        WHERE f.TransactionDate IS NOT NULL AND year(f.TransactionDate) = year(cm.month_start)
          AND f.AnneeMois <= cm.AnneeMois) AS amount_ytd
FROM calendar_months cm
