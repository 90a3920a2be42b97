SELECT s.StatusName AS statut_compte, count(*) AS nb_comptes,
       CAST((2 * 10000 * CAST(count(*) AS HUGEINT) + (SELECT count(*) FROM clean_accounts)) // (2 * (SELECT count(*) FROM clean_accounts)) AS DECIMAL(38,0)) * 0.01 AS pct_du_total
FROM clean_accounts a JOIN account_statuses s ON s.AccountStatusID = a.AccountStatusID
GROUP BY 1
