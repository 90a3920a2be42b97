SELECT CAST(row_number() OVER (ORDER BY tx_count DESC, AccountOriginID) AS INTEGER) AS rank, *
FROM (SELECT AccountOriginID, count(*) AS tx_count, CAST(sum(Amount) AS DECIMAL(38,2)) AS total_amount
      FROM clean_transactions WHERE AccountOriginID IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 20
