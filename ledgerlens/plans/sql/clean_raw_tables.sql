SELECT * FROM (
    SELECT 'addresses' AS "table", 'null_street' AS issue, count(*) FILTER (WHERE Street IS NULL OR Street IN (SELECT tok FROM missing_tokens)) AS count FROM addresses
    UNION ALL SELECT 'addresses', 'null_city', count(*) FILTER (WHERE City IS NULL OR City IN (SELECT tok FROM missing_tokens)) FROM addresses
    UNION ALL SELECT 'addresses', 'null_country', count(*) FILTER (WHERE Country IS NULL OR Country IN (SELECT tok FROM missing_tokens)) FROM addresses
    UNION ALL SELECT 'addresses', 'exact_duplicates', (SELECT count(*) FROM addresses) - (SELECT count(*) FROM clean_addresses)
    UNION ALL SELECT 'branches', 'exact_duplicates', (SELECT count(*) FROM branches) - (SELECT count(*) FROM clean_branches)
    UNION ALL SELECT 'customers', 'null_first_name', count(*) FILTER (WHERE FirstName IS NULL OR FirstName IN (SELECT tok FROM missing_tokens)) FROM customers
    UNION ALL SELECT 'customers', 'null_last_name', count(*) FILTER (WHERE LastName IS NULL OR LastName IN (SELECT tok FROM missing_tokens)) FROM customers
    UNION ALL SELECT 'customers', 'future_birth_date', count(*) FILTER (WHERE dm.parsed > TIMESTAMP '2026-01-01 00:00:00') FROM customers c LEFT JOIN date_map dm ON dm.raw = c.DateOfBirth
    UNION ALL SELECT 'customers', 'null_birth_date', count(*) FILTER (WHERE DateOfBirth IS NULL OR DateOfBirth IN (SELECT tok FROM missing_tokens)) FROM customers
    UNION ALL SELECT 'customers', 'duplicate_key', (SELECT count(*) FROM customers) - (SELECT count(*) FROM clean_customers)
    UNION ALL SELECT 'accounts', 'future_opening_date', count(*) FILTER (WHERE dm.parsed > TIMESTAMP '2026-01-01 00:00:00') FROM accounts a LEFT JOIN date_map dm ON dm.raw = a.OpeningDate
    UNION ALL SELECT 'accounts', 'null_opening_date', count(*) FILTER (WHERE OpeningDate IS NULL OR OpeningDate IN (SELECT tok FROM missing_tokens)) FROM accounts
    UNION ALL SELECT 'accounts', 'negative_balance', count(*) FILTER (WHERE nm.money < 0) FROM accounts a LEFT JOIN num_map nm ON nm.raw = a.Balance
    UNION ALL SELECT 'accounts', 'duplicate_key', (SELECT count(*) FROM accounts) - (SELECT count(*) FROM clean_accounts)
    UNION ALL SELECT 'accounts', 'orphan_customer', count(*) FILTER (WHERE is_orphan_customer) FROM clean_accounts
    UNION ALL SELECT 'loans', 'null_start_date', count(*) FILTER (WHERE StartDate IS NULL OR StartDate IN (SELECT tok FROM missing_tokens)) FROM loans
    UNION ALL SELECT 'loans', 'null_end_date', count(*) FILTER (WHERE EstimatedEndDate IS NULL OR EstimatedEndDate IN (SELECT tok FROM missing_tokens)) FROM loans
    UNION ALL SELECT 'loans', 'duplicate_key', (SELECT count(*) FROM loans) - (SELECT count(*) FROM clean_loans)
    UNION ALL SELECT 'loans', 'orphan_account', count(*) FILTER (WHERE is_orphan_account) FROM clean_loans
    UNION ALL SELECT 'transactions', 'null_date', count(*) FILTER (WHERE TransactionDate IS NULL OR TransactionDate IN (SELECT tok FROM missing_tokens)) FROM bank_transactions
    UNION ALL SELECT 'transactions', 'future_date', count(*) FILTER (WHERE dm.parsed > TIMESTAMP '2026-01-01 00:00:00') FROM bank_transactions t LEFT JOIN date_map dm ON dm.raw = t.TransactionDate
    UNION ALL SELECT 'transactions', 'negative_amount', count(*) FILTER (WHERE nm.money < 0) FROM bank_transactions t LEFT JOIN num_map nm ON nm.raw = t.Amount
    UNION ALL SELECT 'transactions', 'duplicate_key', (SELECT count(*) FROM bank_transactions) - (SELECT count(*) FROM clean_transactions)
    UNION ALL SELECT 'transactions', 'self_transfer', count(*) FILTER (WHERE is_self_transfer) FROM clean_transactions
    UNION ALL SELECT 'transactions', 'orphan_origin', count(*) FILTER (WHERE origin_orphan) FROM clean_transactions
    UNION ALL SELECT 'transactions', 'orphan_destination', count(*) FILTER (WHERE destination_orphan) FROM clean_transactions
)
