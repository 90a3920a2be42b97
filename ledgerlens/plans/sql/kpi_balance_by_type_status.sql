SELECT t.TypeName AS type_compte, s.StatusName AS statut_compte, count(*) AS nb_comptes,
       CAST(sum(a.Balance) AS DECIMAL(38,2)) AS balance_totale,
       CAST(sign(sum(a.Balance)) * ((2 * abs(CAST(sum(a.Balance) * 100 AS HUGEINT)) + count(a.Balance)) // (2 * NULLIF(count(a.Balance), 0))) AS DECIMAL(38,0)) * 0.01 AS balance_moyenne
FROM clean_accounts a
JOIN account_types t ON t.AccountTypeID = a.AccountTypeID
JOIN account_statuses s ON s.AccountStatusID = a.AccountStatusID
GROUP BY 1, 2
