SELECT AnneeMois, count(*) AS transaction_count, CAST(sum(Amount) AS DECIMAL(38,2)) AS total_amount,
       count(*) FILTER (WHERE is_suspected_fraud = 1) AS suspect_count
FROM fact_transactions f
WHERE TransactionDate IS NOT NULL
  AND AccountOriginID IN (SELECT AccountID FROM dim_account
                          WHERE CustomerID IN (SELECT CustomerID FROM customer_360 WHERE TypeClient = 'Small Business'))
GROUP BY AnneeMois
