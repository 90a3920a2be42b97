SELECT CAST(isodow(TransactionDate) - 1 AS INTEGER) AS weekday, CAST(hour(TransactionDate) AS INTEGER) AS hour,
       count(*) AS transaction_count, CAST(sum(Amount) AS DECIMAL(38,2)) AS total_amount
FROM fact_transactions WHERE TransactionDate IS NOT NULL GROUP BY 1, 2
