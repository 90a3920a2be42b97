SELECT Pays, Ville, count(*) AS customer_count, CAST(sum(BalanceTotale) AS DECIMAL(38,2)) AS total_balance
FROM customer_360 GROUP BY Pays, Ville
