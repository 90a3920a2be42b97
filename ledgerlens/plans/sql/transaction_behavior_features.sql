SELECT TransactionID,
       CASE WHEN placed THEN count(*) FILTER (age <= INTERVAL 24 HOUR) END AS count_1d,
       CASE WHEN placed THEN count(*) FILTER (age <= INTERVAL 168 HOUR) END AS count_7d,
       CASE WHEN placed THEN count(*) FILTER (age <= INTERVAL 720 HOUR) END AS count_30d,
       CAST(sum(before_amount) FILTER (age <= INTERVAL 24 HOUR) AS DECIMAL(38,2)) AS amount_1d,
       CAST(sum(before_amount) FILTER (age <= INTERVAL 168 HOUR) AS DECIMAL(38,2)) AS amount_7d,
       CAST(sum(before_amount) FILTER (age <= INTERVAL 720 HOUR) AS DECIMAL(38,2)) AS amount_30d,
       CASE WHEN placed THEN count(DISTINCT before_destination) FILTER (age <= INTERVAL 720 HOUR) END AS destinations_30d,
       CASE WHEN sum(before_amount) FILTER (age <= INTERVAL 720 HOUR) <> 0 THEN CAST(Amount AS DOUBLE)
           / (CAST(sum(before_amount) FILTER (age <= INTERVAL 720 HOUR) AS DOUBLE) / count(before_amount) FILTER (age <= INTERVAL 720 HOUR)) END AS amount_ratio_30d,
       CASE WHEN placed THEN AccountDestinationID IS NOT NULL AND count(*) FILTER (before_destination = AccountDestinationID) = 0 END AS is_new_destination
FROM (
    SELECT t.TransactionID, t.Amount, t.AccountDestinationID, t.AccountOriginID IS NOT NULL AND t.TransactionDate IS NOT NULL AS placed,
           e.Amount AS before_amount, e.AccountDestinationID AS before_destination, t.TransactionDate - e.TransactionDate AS age
    FROM clean_transactions t LEFT JOIN clean_transactions e
      ON e.AccountOriginID = t.AccountOriginID AND (e.TransactionDate, e.TransactionID) < (t.TransactionDate, t.TransactionID)
)
GROUP BY TransactionID, Amount, AccountDestinationID, placed
