SELECT strftime(OpeningDate, '%Y-%m') AS mois_ouverture, count(*) AS nb_nouveaux_comptes
FROM clean_accounts WHERE OpeningDate IS NOT NULL GROUP BY 1
