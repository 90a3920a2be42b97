SELECT a.CustomerID, count(DISTINCT a.AccountID) AS nb_accounts, count(s.TransactionID) AS out_tx_count,
       CAST(sum(s.Amount) AS DECIMAL(38,2)) AS out_amount,
       count(s.TransactionID) FILTER (WHERE s.is_suspected_fraud = 1) AS suspect_count
FROM clean_accounts a
LEFT JOIN scored s ON s.AccountOriginID = a.AccountID
WHERE a.CustomerID IN (SELECT CustomerID FROM clean_customers)
GROUP BY a.CustomerID
