SELECT CAST(row_number() OVER (ORDER BY balance_totale DESC NULLS LAST, CustomerID) AS INTEGER) AS rank, *
FROM (SELECT c.CustomerID, c.FirstName || ' ' || c.LastName AS client, count(*) AS nb_comptes,
             CAST(sum(a.Balance) AS DECIMAL(38,2)) AS balance_totale
      FROM clean_customers c JOIN clean_accounts a ON a.CustomerID = c.CustomerID
      GROUP BY c.CustomerID, c.FirstName, c.LastName)
ORDER BY rank LIMIT 10
