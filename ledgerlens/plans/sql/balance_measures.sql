SELECT a.total_balance, c.customer_count, a.account_count,
       CAST(a.total_balance AS DOUBLE) / NULLIF(c.customer_count, 0) AS balance_per_customer,
       CAST(a.active AS DOUBLE) / NULLIF(a.account_count, 0) AS active_account_share
FROM (SELECT CAST(sum(Balance) AS DECIMAL(38,2)) AS total_balance, count(DISTINCT AccountID) AS account_count,
             count(DISTINCT AccountID) FILTER (WHERE lower(StatutCompte) = 'active') AS active
      FROM dim_account) a,
     (SELECT count(DISTINCT CustomerID) AS customer_count FROM customer_360) c
