SELECT t.TransactionID, t.AccountOriginID, t.TransactionDate, g.prev_transaction_date,
       CAST(datediff('microsecond', g.prev_transaction_date, t.TransactionDate) AS DOUBLE) / 60000000.0 AS minutes_since_prev
FROM clean_transactions t
LEFT JOIN (
    SELECT TransactionID,
           lag(TransactionDate) OVER (PARTITION BY AccountOriginID ORDER BY TransactionDate, TransactionID) AS prev_transaction_date
    FROM dated_tx
) g USING (TransactionID)
