SELECT BranchName, mois, count(*) AS nb_transactions, CAST(sum(Amount) AS DECIMAL(38,2)) AS montant_total,
       count(*) FILTER (kind = 'deposit') AS deposit_count, CAST(sum(Amount) FILTER (kind = 'deposit') AS DECIMAL(38,2)) AS deposit_amount,
       count(*) FILTER (kind = 'withdrawal') AS withdrawal_count, CAST(sum(Amount) FILTER (kind = 'withdrawal') AS DECIMAL(38,2)) AS withdrawal_amount,
       count(*) FILTER (kind = 'transfer') AS transfer_count, CAST(sum(Amount) FILTER (kind = 'transfer') AS DECIMAL(38,2)) AS transfer_amount,
       count(*) FILTER (kind = 'payment') AS payment_count, CAST(sum(Amount) FILTER (kind = 'payment') AS DECIMAL(38,2)) AS payment_amount,
       count(*) FILTER (kind = 'other') AS other_count, CAST(sum(Amount) FILTER (kind = 'other') AS DECIMAL(38,2)) AS other_amount
FROM (
    SELECT b.BranchName, strftime(t.TransactionDate, '%Y-%m') AS mois, t.Amount,
           CASE WHEN lower(tt.TypeName) IN ('deposit', 'withdrawal', 'transfer', 'payment') THEN lower(tt.TypeName) ELSE 'other' END AS kind
    FROM clean_transactions t JOIN clean_branches b ON b.BranchID = t.BranchID
    LEFT JOIN transaction_types tt ON tt.TransactionTypeID = t.TransactionTypeID
    WHERE t.TransactionDate IS NOT NULL
)
GROUP BY BranchName, mois
