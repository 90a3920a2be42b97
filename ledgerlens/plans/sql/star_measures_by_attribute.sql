SELECT attribute, value, CASE WHEN attribute IN ('TypeClient', 'Pays', 'Ville') THEN CAST(sum(people) AS BIGINT) END AS customer_count,
       CAST(sum(accounts) AS BIGINT) AS account_count, CAST(sum(balance) AS DECIMAL(38,2)) AS total_balance,
       CASE WHEN attribute IN ('TypeClient', 'Pays', 'Ville') THEN CAST(sum(balance) AS DOUBLE) / nullif(sum(people), 0) END AS balance_per_customer,
       CAST(sum(transactions) AS BIGINT) AS transaction_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(sum(suspects) AS BIGINT) AS suspect_count, CAST(sum(suspects) AS DOUBLE) / nullif(sum(transactions), 0) AS fraud_rate,
       CAST(sum(loans) AS DECIMAL(38,2)) AS loan_outstanding
FROM (
    SELECT unnest(['TypeClient', 'Pays', 'Ville', 'TypeCompte', 'StatutCompte']) AS attribute,
           unnest([c.TypeClient, c.Pays, c.Ville, a.TypeCompte, a.StatutCompte]) AS value,
           0 AS people, f.accounts, f.balance, f.transactions, f.amount, f.suspects, f.loans
    FROM (
        SELECT AccountID AS id, 1 AS accounts, Balance AS balance, 0 AS transactions, NULL AS amount, 0 AS suspects, NULL AS loans FROM dim_account
        UNION ALL SELECT AccountOriginID, 0, NULL, 1, Amount, is_suspected_fraud, NULL FROM fact_transactions
        UNION ALL SELECT AccountID, 0, NULL, 0, NULL, 0, PrincipalAmount FROM fact_loans
    ) f LEFT JOIN dim_account a ON a.AccountID = f.id LEFT JOIN customer_360 c ON c.CustomerID = a.CustomerID
    UNION ALL
    SELECT unnest(['TypeClient', 'Pays', 'Ville']), unnest([TypeClient, Pays, Ville]), 1, 0, NULL, 0, NULL, 0, NULL FROM customer_360
)
GROUP BY attribute, value
