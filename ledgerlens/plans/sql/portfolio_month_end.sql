SELECT strftime(month, '%Y-%m') AS AnneeMois, StatutCompte, count(*) FILTER (now) AS account_count,
       CAST(sum(Balance) FILTER (now) AS DECIMAL(38,2)) AS total_balance,
       count(*) FILTER (now AND NOT same) AS entered_count, count(*) FILTER (NOT now AND NOT same) AS left_count
FROM (
    SELECT m.month, s.AccountID, st.StatusName AS StatutCompte, m.now, s.Balance,
           count(*) OVER (PARTITION BY m.month, s.AccountID, st.StatusName) = 2 AS same
    FROM (
        SELECT month, now, CASE WHEN now THEN month + INTERVAL 1 MONTH ELSE month END AS moment
        FROM generate_series((SELECT date_trunc('month', min(valid_from)) FROM account_states), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) g(month),
             (VALUES (true), (false)) v(now)
    ) m
    JOIN account_states s ON s.valid_from < m.moment AND (s.valid_to IS NULL OR m.moment <= s.valid_to)
    LEFT JOIN account_statuses st ON st.AccountStatusID = s.AccountStatusID
)
GROUP BY month, StatutCompte
HAVING count(*) FILTER (now) > 0 OR count(*) FILTER (NOT now AND NOT same) > 0
