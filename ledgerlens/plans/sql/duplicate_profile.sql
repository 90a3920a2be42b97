SELECT 'customer_types' AS table_name, (SELECT count(*) FROM customer_types) AS row_count, (SELECT count(*) FROM customer_types) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_types)) AS exact_surplus, (SELECT count(*) FROM customer_types) - (SELECT count(*) FROM (SELECT DISTINCT CustomerTypeID FROM customer_types)) AS key_surplus
UNION ALL
SELECT 'account_types' AS table_name, (SELECT count(*) FROM account_types) AS row_count, (SELECT count(*) FROM account_types) - (SELECT count(*) FROM (SELECT DISTINCT * FROM account_types)) AS exact_surplus, (SELECT count(*) FROM account_types) - (SELECT count(*) FROM (SELECT DISTINCT AccountTypeID FROM account_types)) AS key_surplus
UNION ALL
SELECT 'account_statuses' AS table_name, (SELECT count(*) FROM account_statuses) AS row_count, (SELECT count(*) FROM account_statuses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM account_statuses)) AS exact_surplus, (SELECT count(*) FROM account_statuses) - (SELECT count(*) FROM (SELECT DISTINCT AccountStatusID FROM account_statuses)) AS key_surplus
UNION ALL
SELECT 'loan_statuses' AS table_name, (SELECT count(*) FROM loan_statuses) AS row_count, (SELECT count(*) FROM loan_statuses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_statuses)) AS exact_surplus, (SELECT count(*) FROM loan_statuses) - (SELECT count(*) FROM (SELECT DISTINCT LoanStatusID FROM loan_statuses)) AS key_surplus
UNION ALL
SELECT 'transaction_types' AS table_name, (SELECT count(*) FROM transaction_types) AS row_count, (SELECT count(*) FROM transaction_types) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_types)) AS exact_surplus, (SELECT count(*) FROM transaction_types) - (SELECT count(*) FROM (SELECT DISTINCT TransactionTypeID FROM transaction_types)) AS key_surplus
UNION ALL
SELECT 'addresses' AS table_name, (SELECT count(*) FROM addresses) AS row_count, (SELECT count(*) FROM addresses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM addresses)) AS exact_surplus, (SELECT count(*) FROM addresses) - (SELECT count(*) FROM (SELECT DISTINCT AddressID FROM addresses)) AS key_surplus
UNION ALL
SELECT 'branches' AS table_name, (SELECT count(*) FROM branches) AS row_count, (SELECT count(*) FROM branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM branches)) AS exact_surplus, (SELECT count(*) FROM branches) - (SELECT count(*) FROM (SELECT DISTINCT BranchID FROM branches)) AS key_surplus
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS row_count, (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS exact_surplus, (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT CustomerID FROM customers)) AS key_surplus
UNION ALL
SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts) AS row_count, (SELECT count(*) FROM accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS exact_surplus, (SELECT count(*) FROM accounts) - (SELECT count(*) FROM (SELECT DISTINCT AccountID FROM accounts)) AS key_surplus
UNION ALL
SELECT 'loans' AS table_name, (SELECT count(*) FROM loans) AS row_count, (SELECT count(*) FROM loans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loans)) AS exact_surplus, (SELECT count(*) FROM loans) - (SELECT count(*) FROM (SELECT DISTINCT LoanID FROM loans)) AS key_surplus
UNION ALL
SELECT 'bank_transactions' AS table_name, (SELECT count(*) FROM bank_transactions) AS row_count, (SELECT count(*) FROM bank_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_transactions)) AS exact_surplus, (SELECT count(*) FROM bank_transactions) - (SELECT count(*) FROM (SELECT DISTINCT TransactionID FROM bank_transactions)) AS key_surplus
