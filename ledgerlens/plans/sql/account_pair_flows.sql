SELECT AccountOriginID, AccountDestinationID, count(*) AS tx_count, CAST(sum(Amount) AS DECIMAL(38,2)) AS total_amount,
       min(TransactionDate) AS first_date, max(TransactionDate) AS last_date
FROM clean_transactions WHERE AccountOriginID IS NOT NULL AND AccountDestinationID IS NOT NULL
GROUP BY 1, 2
