SELECT "table", issue, record_id, SourceLine, count(*) AS row_count, max(raw_value) AS raw_value
FROM (
    SELECT 'addresses' AS "table", 'null_street' AS issue, AddressID AS record_id, SourceLine, Street AS raw_value FROM addresses WHERE Street IS NULL OR Street IN (SELECT tok FROM missing_tokens)
    UNION ALL SELECT 'addresses' AS "table", 'null_city' AS issue, AddressID AS record_id, SourceLine, City AS raw_value FROM addresses WHERE City IS NULL OR City IN (SELECT tok FROM missing_tokens)
    UNION ALL SELECT 'addresses' AS "table", 'null_country' AS issue, AddressID AS record_id, SourceLine, Country AS raw_value FROM addresses WHERE Country IS NULL OR Country IN (SELECT tok FROM missing_tokens)
    UNION ALL SELECT 'customers' AS "table", 'null_first_name' AS issue, CustomerID AS record_id, SourceLine, FirstName AS raw_value FROM customers WHERE FirstName IS NULL OR FirstName IN (SELECT tok FROM missing_tokens)
    UNION ALL SELECT 'customers' AS "table", 'null_last_name' AS issue, CustomerID AS record_id, SourceLine, LastName AS raw_value FROM customers WHERE LastName IS NULL OR LastName IN (SELECT tok FROM missing_tokens)
    UNION ALL SELECT 'customers' AS "table", 'null_birth_date' AS issue, CustomerID AS record_id, SourceLine, DateOfBirth AS raw_value FROM customers WHERE DateOfBirth IS NULL OR DateOfBirth IN (SELECT tok FROM missing_tokens)
    UNION ALL SELECT 'customers' AS "table", 'future_birth_date' AS issue, CustomerID AS record_id, SourceLine, DateOfBirth AS raw_value FROM customers WHERE DateOfBirth IN (SELECT raw FROM date_map WHERE parsed > TIMESTAMP '2026-01-01 00:00:00')
    UNION ALL SELECT 'accounts' AS "table", 'null_opening_date' AS issue, AccountID AS record_id, SourceLine, OpeningDate AS raw_value FROM accounts WHERE OpeningDate IS NULL OR OpeningDate IN (SELECT tok FROM missing_tokens)
    UNION ALL SELECT 'accounts' AS "table", 'future_opening_date' AS issue, AccountID AS record_id, SourceLine, OpeningDate AS raw_value FROM accounts WHERE OpeningDate IN (SELECT raw FROM date_map WHERE parsed > TIMESTAMP '2026-01-01 00:00:00')
    UNION ALL SELECT 'accounts' AS "table", 'negative_balance' AS issue, AccountID AS record_id, SourceLine, Balance AS raw_value FROM accounts WHERE Balance IN (SELECT raw FROM num_map WHERE money < 0)
    UNION ALL SELECT 'loans' AS "table", 'null_start_date' AS issue, LoanID AS record_id, SourceLine, StartDate AS raw_value FROM loans WHERE StartDate IS NULL OR StartDate IN (SELECT tok FROM missing_tokens)
    UNION ALL SELECT 'loans' AS "table", 'null_end_date' AS issue, LoanID AS record_id, SourceLine, EstimatedEndDate AS raw_value FROM loans WHERE EstimatedEndDate IS NULL OR EstimatedEndDate IN (SELECT tok FROM missing_tokens)
    UNION ALL SELECT 'transactions' AS "table", 'null_date' AS issue, TransactionID AS record_id, SourceLine, TransactionDate AS raw_value FROM bank_transactions WHERE TransactionDate IS NULL OR TransactionDate IN (SELECT tok FROM missing_tokens)
    UNION ALL SELECT 'transactions' AS "table", 'future_date' AS issue, TransactionID AS record_id, SourceLine, TransactionDate AS raw_value FROM bank_transactions WHERE TransactionDate IN (SELECT raw FROM date_map WHERE parsed > TIMESTAMP '2026-01-01 00:00:00')
    UNION ALL SELECT 'transactions' AS "table", 'negative_amount' AS issue, TransactionID AS record_id, SourceLine, Amount AS raw_value FROM bank_transactions WHERE Amount IN (SELECT raw FROM num_map WHERE money < 0)
    UNION ALL SELECT 'accounts', 'orphan_customer', AccountID, SourceLine, CAST(CustomerID AS VARCHAR) FROM clean_accounts WHERE is_orphan_customer
    UNION ALL SELECT 'loans', 'orphan_account', LoanID, SourceLine, CAST(AccountID AS VARCHAR) FROM clean_loans WHERE is_orphan_account
    UNION ALL SELECT 'transactions', 'self_transfer', TransactionID, SourceLine, CAST(NULL AS VARCHAR) FROM clean_transactions WHERE is_self_transfer
    UNION ALL SELECT 'transactions', 'orphan_origin', TransactionID, SourceLine, CAST(AccountOriginID AS VARCHAR) FROM clean_transactions WHERE origin_orphan
    UNION ALL SELECT 'transactions', 'orphan_destination', TransactionID, SourceLine, CAST(AccountDestinationID AS VARCHAR) FROM clean_transactions WHERE destination_orphan
    UNION ALL (SELECT 'customers', 'duplicate_key', CustomerID, SourceLine, NULL FROM customers QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY SourceLine) > 1)
    UNION ALL (SELECT 'accounts', 'duplicate_key', AccountID, SourceLine, NULL FROM accounts QUALIFY row_number() OVER (PARTITION BY AccountID ORDER BY SourceLine) > 1)
    UNION ALL (SELECT 'loans', 'duplicate_key', LoanID, SourceLine, NULL FROM loans QUALIFY row_number() OVER (PARTITION BY LoanID ORDER BY SourceLine) > 1)
    UNION ALL (SELECT 'transactions', 'duplicate_key', TransactionID, SourceLine, NULL FROM bank_transactions QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY SourceLine) > 1)
    UNION ALL (SELECT 'addresses', 'exact_duplicates', AddressID, SourceLine, NULL FROM (SELECT AddressID, SourceLine FROM addresses EXCEPT ALL SELECT AddressID, SourceLine FROM clean_addresses))
    UNION ALL (SELECT 'branches', 'exact_duplicates', BranchID, NULL, NULL FROM (SELECT BranchID FROM branches EXCEPT ALL SELECT BranchID FROM clean_branches))
)
GROUP BY "table", issue, record_id, SourceLine
