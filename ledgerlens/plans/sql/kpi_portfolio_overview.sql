SELECT count(DISTINCT c.CustomerID) AS nb_clients, count(DISTINCT a.AccountID) AS nb_comptes,
       CAST(sum(a.Balance) AS DECIMAL(38,2)) AS balance_totale,
       CAST(sign(sum(a.Balance)) * ((2 * abs(CAST(sum(a.Balance) * 100 AS HUGEINT)) + count(a.Balance)) // (2 * NULLIF(count(a.Balance), 0))) AS DECIMAL(38,0)) * 0.01 AS balance_moyenne_compte
FROM clean_customers c JOIN clean_accounts a ON a.CustomerID = c.CustomerID
