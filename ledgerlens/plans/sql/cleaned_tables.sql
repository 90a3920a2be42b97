-- Cleaned and scored banking tables rebuilt from the raw tables in DuckDB SQL.
-- This prelude only defines common table expressions; each query file adds
-- its final SELECT. Run date: 2026-01-01 00:00:00.
WITH
missing_tokens(tok) AS (
    -- Text that means "no value", matched exactly and case-sensitively.
    VALUES (''), ('NA'), ('N/A'), ('n/a'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('NULL'), ('null'),
           ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('None'), ('<NA>'), ('1.#IND'), ('1.#QNAN'),
           ('-1.#IND'), ('-1.#QNAN')
),
month_names(month_name, month_no) AS (
    VALUES ('January', 1), ('February', 2), ('March', 3), ('April', 4), ('May', 5), ('June', 6),
           ('July', 7), ('August', 8), ('September', 9), ('October', 10), ('November', 11),
           ('December', 12)
),
date_texts AS (
    SELECT DISTINCT raw FROM (
        SELECT DateOfBirth AS raw FROM customers
        UNION ALL SELECT OpeningDate FROM accounts
        UNION ALL SELECT StartDate FROM loans
        UNION ALL SELECT EstimatedEndDate FROM loans
        UNION ALL SELECT TransactionDate FROM bank_transactions
        UNION ALL SELECT ChangedAt FROM account_changes
    ) WHERE raw IS NOT NULL AND raw NOT IN (SELECT tok FROM missing_tokens)
),
-- One candidate per date form that matches the whole text, in priority order
-- (form_no); numeric parts are validated and assembled below.
date_parts AS (
    SELECT raw, 1 AS form_no, regexp_extract(raw, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 1) AS y, regexp_extract(raw, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 2) AS m, regexp_extract(raw, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 3) AS d,
           regexp_extract(raw, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 4) AS hh, regexp_extract(raw, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 5) AS mi, regexp_extract(raw, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 6) AS ss, regexp_extract(raw, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$', 7) AS ff
    FROM date_texts WHERE regexp_full_match(raw, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$')
    UNION ALL
    SELECT raw, 2 AS form_no, regexp_extract(raw, '^(\d{4})/(\d{1,2})/(\d{1,2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1) AS y, regexp_extract(raw, '^(\d{4})/(\d{1,2})/(\d{1,2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2) AS m, regexp_extract(raw, '^(\d{4})/(\d{1,2})/(\d{1,2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3) AS d,
           regexp_extract(raw, '^(\d{4})/(\d{1,2})/(\d{1,2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4) AS hh, regexp_extract(raw, '^(\d{4})/(\d{1,2})/(\d{1,2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5) AS mi, regexp_extract(raw, '^(\d{4})/(\d{1,2})/(\d{1,2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6) AS ss, '' AS ff
    FROM date_texts WHERE regexp_full_match(raw, '^(\d{4})/(\d{1,2})/(\d{1,2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$')
    UNION ALL
    SELECT raw, 3 AS form_no, regexp_extract(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3) AS y, regexp_extract(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1) AS m, regexp_extract(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2) AS d,
           regexp_extract(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4) AS hh, regexp_extract(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5) AS mi, regexp_extract(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6) AS ss, '' AS ff
    FROM date_texts WHERE regexp_full_match(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$')
    UNION ALL
    SELECT raw, 4 AS form_no, regexp_extract(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3) AS y, regexp_extract(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2) AS m, regexp_extract(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1) AS d,
           regexp_extract(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4) AS hh, regexp_extract(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5) AS mi, regexp_extract(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6) AS ss, '' AS ff
    FROM date_texts WHERE regexp_full_match(raw, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$')
    UNION ALL
    SELECT raw, 5 AS form_no, regexp_extract(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3) AS y, regexp_extract(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1) AS m, regexp_extract(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2) AS d,
           regexp_extract(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4) AS hh, regexp_extract(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5) AS mi, regexp_extract(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6) AS ss, '' AS ff
    FROM date_texts WHERE regexp_full_match(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$')
    UNION ALL
    SELECT raw, 6 AS form_no, regexp_extract(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3) AS y, regexp_extract(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2) AS m, regexp_extract(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1) AS d,
           regexp_extract(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4) AS hh, regexp_extract(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5) AS mi, regexp_extract(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6) AS ss, '' AS ff
    FROM date_texts WHERE regexp_full_match(raw, '^(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$')
    UNION ALL
    SELECT raw, 7 AS form_no, regexp_extract(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3) AS y, regexp_extract(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1) AS m, regexp_extract(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2) AS d,
           regexp_extract(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4) AS hh, regexp_extract(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5) AS mi, regexp_extract(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6) AS ss, '' AS ff
    FROM date_texts WHERE regexp_full_match(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$')
    UNION ALL
    SELECT raw, 8 AS form_no, regexp_extract(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3) AS y, regexp_extract(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2) AS m, regexp_extract(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1) AS d,
           regexp_extract(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4) AS hh, regexp_extract(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5) AS mi, regexp_extract(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6) AS ss, '' AS ff
    FROM date_texts WHERE regexp_full_match(raw, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$')
    UNION ALL
    SELECT raw, 9 AS form_no, regexp_extract(raw, '^(\d{4})(\d{2})(\d{2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1) AS y, regexp_extract(raw, '^(\d{4})(\d{2})(\d{2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2) AS m, regexp_extract(raw, '^(\d{4})(\d{2})(\d{2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3) AS d, regexp_extract(raw, '^(\d{4})(\d{2})(\d{2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4) AS hh, regexp_extract(raw, '^(\d{4})(\d{2})(\d{2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5) AS mi, regexp_extract(raw, '^(\d{4})(\d{2})(\d{2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6) AS ss, '' AS ff
    FROM date_texts WHERE regexp_full_match(raw, '^(\d{4})(\d{2})(\d{2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$')
    UNION ALL
    SELECT raw, 10 AS form_no, regexp_extract(raw, '^(January|February|March|April|May|June|July|August|September|October|November|December) (\d{1,2}), (\d{4})$', 3) AS y,
           (SELECT CAST(month_no AS VARCHAR) FROM month_names WHERE month_name = regexp_extract(raw, '^(January|February|March|April|May|June|July|August|September|October|November|December) (\d{1,2}), (\d{4})$', 1)) AS m,
           regexp_extract(raw, '^(January|February|March|April|May|June|July|August|September|October|November|December) (\d{1,2}), (\d{4})$', 2) AS d, '' AS hh, '' AS mi, '' AS ss, '' AS ff
    FROM date_texts WHERE regexp_full_match(raw, '^(January|February|March|April|May|June|July|August|September|October|November|December) (\d{1,2}), (\d{4})$')
),
date_tries AS (
    SELECT raw, form_no,
           CASE WHEN CAST(y AS INTEGER) >= 1
                 AND CAST(CASE WHEN hh = '' THEN '0' ELSE hh END AS INTEGER) <= 23
                 AND CAST(CASE WHEN mi = '' THEN '0' ELSE mi END AS INTEGER) <= 59
                 AND CAST(CASE WHEN ss = '' THEN '0' ELSE ss END AS INTEGER) <= 59
                THEN try_cast(
                    y || '-' || lpad(m, 2, '0') || '-' || lpad(d, 2, '0') || ' '
                    || lpad(CASE WHEN hh = '' THEN '0' ELSE hh END, 2, '0') || ':'
                    || lpad(CASE WHEN mi = '' THEN '0' ELSE mi END, 2, '0') || ':'
                    || lpad(CASE WHEN ss = '' THEN '0' ELSE ss END, 2, '0') || '.'
                    || rpad(ff, 6, '0') AS TIMESTAMP)
           END AS ts
    FROM date_parts
    WHERE m IS NOT NULL AND m <> ''
),
date_map AS (
    SELECT raw, arg_min(ts, form_no) AS parsed FROM date_tries WHERE ts IS NOT NULL GROUP BY raw
),
num_texts AS (
    SELECT DISTINCT raw FROM (
        SELECT Balance AS raw FROM accounts
        UNION ALL SELECT PrincipalAmount FROM loans
        UNION ALL SELECT InterestRate FROM loans
        UNION ALL SELECT Amount FROM bank_transactions
        UNION ALL SELECT Balance FROM account_changes
    ) WHERE raw IS NOT NULL AND raw NOT IN (SELECT tok FROM missing_tokens)
),
num_map AS (
    SELECT raw,
           CASE WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(s AS DECIMAL(18,2)) END AS money,
           CASE WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(s AS DECIMAL(9,6)) END AS rate
    FROM (SELECT raw, regexp_replace(raw, '[\t-\r ,\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS s
          FROM num_texts)
),
text_texts AS (
    SELECT DISTINCT raw FROM (
        SELECT BranchName AS raw FROM branches
        UNION ALL SELECT Street FROM addresses UNION ALL SELECT City FROM addresses
        UNION ALL SELECT Country FROM addresses
        UNION ALL SELECT FirstName FROM customers UNION ALL SELECT LastName FROM customers
        UNION ALL SELECT Description FROM bank_transactions
    ) WHERE raw IS NOT NULL
),
text_map AS (
    SELECT raw,
           CASE WHEN raw IN (SELECT tok FROM missing_tokens) THEN NULL
                WHEN collapsed IN ('', 'nan', 'None') THEN NULL
                ELSE collapsed END AS cleaned
    FROM (SELECT raw,
                 trim(regexp_replace(raw, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS collapsed
          FROM text_texts)
),
name_map AS (
    SELECT raw,
           array_to_string(list_transform(regexp_extract_all(coalesce(cleaned, 'Inconnu'), '(\p{L}+|\P{L}+)'),
                                          lambda p: upper(p[1]) || lower(p[2:])), '') AS titled
    FROM text_map
),
clean_branches AS (
    SELECT DISTINCT b.BranchID, tm.cleaned AS BranchName, b.AddressID
    FROM branches b LEFT JOIN text_map tm ON tm.raw = b.BranchName
),
clean_addresses AS (
    SELECT a.AddressID,
           coalesce(s.titled, 'Inconnu') AS Street, coalesce(c.titled, 'Inconnu') AS City,
           coalesce(k.titled, 'Inconnu') AS Country, min(a.SourceLine) AS SourceLine
    FROM addresses a
    LEFT JOIN name_map s ON s.raw = a.Street
    LEFT JOIN name_map c ON c.raw = a.City
    LEFT JOIN name_map k ON k.raw = a.Country
    GROUP BY ALL
),
clean_customers AS (
    SELECT c.CustomerID,
           coalesce(f.titled, 'Inconnu') AS FirstName, coalesce(l.titled, 'Inconnu') AS LastName,
           CAST(CASE WHEN dm.parsed <= TIMESTAMP '2026-01-01 00:00:00' THEN dm.parsed END AS DATE) AS DateOfBirth,
           c.AddressID, c.CustomerTypeID, c.SourceLine
    FROM customers c
    LEFT JOIN name_map f ON f.raw = c.FirstName
    LEFT JOIN name_map l ON l.raw = c.LastName
    LEFT JOIN date_map dm ON dm.raw = c.DateOfBirth
    QUALIFY row_number() OVER (PARTITION BY c.CustomerID ORDER BY c.SourceLine) = 1
),
clean_accounts AS (
    SELECT a.AccountID, a.CustomerID, a.AccountTypeID, a.AccountStatusID, nm.money AS Balance,
           CAST(CASE WHEN dm.parsed <= TIMESTAMP '2026-01-01 00:00:00' THEN dm.parsed END AS DATE) AS OpeningDate,
           a.SourceLine,
           a.CustomerID IS NULL OR NOT EXISTS (SELECT 1 FROM clean_customers cc WHERE cc.CustomerID = a.CustomerID)
               AS is_orphan_customer
    FROM accounts a
    LEFT JOIN num_map nm ON nm.raw = a.Balance
    LEFT JOIN date_map dm ON dm.raw = a.OpeningDate
    QUALIFY row_number() OVER (PARTITION BY a.AccountID ORDER BY a.SourceLine) = 1
),
clean_loans AS (
    SELECT l.LoanID, l.AccountID, l.LoanStatusID, p.money AS PrincipalAmount, r.rate AS InterestRate,
           CAST(sd.parsed AS DATE) AS StartDate, CAST(ed.parsed AS DATE) AS EstimatedEndDate, l.SourceLine,
           l.AccountID IS NULL OR NOT EXISTS (SELECT 1 FROM clean_accounts ca WHERE ca.AccountID = l.AccountID)
               AS is_orphan_account
    FROM loans l
    LEFT JOIN num_map p ON p.raw = l.PrincipalAmount
    LEFT JOIN num_map r ON r.raw = l.InterestRate
    LEFT JOIN date_map sd ON sd.raw = l.StartDate
    LEFT JOIN date_map ed ON ed.raw = l.EstimatedEndDate
    QUALIFY row_number() OVER (PARTITION BY l.LoanID ORDER BY l.SourceLine) = 1
),
tx_first AS (
    SELECT * FROM bank_transactions
    QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY SourceLine) = 1
),
clean_transactions AS (
    SELECT t.TransactionID, t.AccountOriginID, t.AccountDestinationID, t.TransactionTypeID,
           nm.money AS Amount, dm.parsed AS TransactionDate, t.BranchID, tm.cleaned AS Description, t.SourceLine,
           coalesce(dm.parsed > TIMESTAMP '2026-01-01 00:00:00', false) AS is_future_date,
           coalesce(t.AccountOriginID = t.AccountDestinationID, false) AS is_self_transfer,
           t.AccountOriginID IS NULL
               OR NOT EXISTS (SELECT 1 FROM clean_accounts ca WHERE ca.AccountID = t.AccountOriginID) AS origin_orphan,
           t.AccountDestinationID IS NULL
               OR NOT EXISTS (SELECT 1 FROM clean_accounts ca WHERE ca.AccountID = t.AccountDestinationID) AS destination_orphan,
           CAST(year(dm.parsed) AS INTEGER) AS TransactionYear,
           CAST(month(dm.parsed) AS INTEGER) AS TransactionMonth,
           CAST(hour(dm.parsed) AS INTEGER) AS TransactionHour,
           CAST(isodow(dm.parsed) - 1 AS INTEGER) AS TransactionDOW,
           coalesce(isodow(dm.parsed) IN (6, 7), false) AS is_weekend,
           coalesce(hour(dm.parsed) >= 22 OR hour(dm.parsed) <= 5, false) AS is_night
    FROM tx_first t
    LEFT JOIN num_map nm ON nm.raw = t.Amount
    LEFT JOIN date_map dm ON dm.raw = t.TransactionDate
    LEFT JOIN text_map tm ON tm.raw = t.Description
),
amount_stats AS (
    SELECT AccountOriginID, count(*) AS row_count, count(Amount) AS amount_count,
           avg(CAST(Amount AS DOUBLE)) AS amount_mean,
           coalesce(stddev_samp(CAST(Amount AS DOUBLE)), 0.0) AS amount_std,
           sum(Amount) AS amount_sum
    FROM clean_transactions WHERE AccountOriginID IS NOT NULL GROUP BY AccountOriginID
),
amount_p90 AS (
    SELECT count(Amount) AS n, quantile_cont(CAST(Amount AS DOUBLE), 0.9) AS p90 FROM clean_transactions
),
dated_tx AS (
    SELECT TransactionID, AccountOriginID, TransactionDate FROM clean_transactions
    WHERE TransactionDate IS NOT NULL AND AccountOriginID IS NOT NULL
),
burst_counts AS (
    -- Brute force: every earlier-or-equal row of the same account within 60 minutes.
    SELECT a.TransactionID, count(*) AS rows_in_hour
    FROM dated_tx a JOIN dated_tx b
      ON a.AccountOriginID = b.AccountOriginID
     AND b.TransactionDate >= a.TransactionDate - INTERVAL 60 MINUTE
     AND (b.TransactionDate < a.TransactionDate
          OR (b.TransactionDate = a.TransactionDate AND b.TransactionID <= a.TransactionID))
    GROUP BY a.TransactionID
),
rule_flags AS (
    SELECT t.*,
           coalesce(t.AccountOriginID IS NOT NULL AND s.amount_count >= 5
                    AND CAST(t.Amount * s.amount_count - s.amount_sum AS DOUBLE) > 3 * s.amount_std * s.amount_count, false)
               AS rule_R1_amount_outlier,
           coalesce(t.is_night AND CAST(t.Amount AS DOUBLE) > (SELECT p90 FROM amount_p90), false) AS rule_R2_night_high_amount,
           t.is_self_transfer AS rule_R3_self_transfer,
           coalesce(bc.rows_in_hour > 5, false) AS rule_R4_burst,
           ca.Balance AS origin_balance,
           coalesce(ca.Balance > 0 AND t.Amount >= 0.9 * ca.Balance, false) AS rule_R5_drains_balance,
           ca.AccountStatusID AS origin_status_id,
           coalesce(lower(st.StatusName) LIKE '%inactive%' OR lower(st.StatusName) LIKE '%closed%', false)
               AS rule_R6_inactive_account
    FROM clean_transactions t
    LEFT JOIN amount_stats s ON s.AccountOriginID = t.AccountOriginID
    LEFT JOIN burst_counts bc ON bc.TransactionID = t.TransactionID
    LEFT JOIN clean_accounts ca ON ca.AccountID = t.AccountOriginID
    LEFT JOIN account_statuses st ON st.AccountStatusID = ca.AccountStatusID
),
transactions_flagged AS (
    SELECT *,
           CAST(least(100, 25 * CAST(rule_R1_amount_outlier AS INTEGER) + 15 * CAST(rule_R2_night_high_amount AS INTEGER)
                     + 15 * CAST(rule_R3_self_transfer AS INTEGER) + 20 * CAST(rule_R4_burst AS INTEGER)
                     + 20 * CAST(rule_R5_drains_balance AS INTEGER) + 25 * CAST(rule_R6_inactive_account AS INTEGER))
                AS INTEGER) AS fraud_risk_score
    FROM rule_flags
),
scored AS (
    SELECT *, CAST(CASE WHEN fraud_risk_score >= 50 THEN 1 ELSE 0 END AS INTEGER) AS is_suspected_fraud
    FROM transactions_flagged
),
fact_transactions AS (
    SELECT s.TransactionID, s.TransactionDate, strftime(s.TransactionDate, '%Y-%m') AS AnneeMois, s.Amount,
           tt.TypeName AS TypeTransaction, b.BranchName AS Agence, s.AccountOriginID, s.AccountDestinationID,
           s.is_weekend, s.is_night, s.is_self_transfer, s.fraud_risk_score, s.is_suspected_fraud
    FROM scored s
    JOIN transaction_types tt ON tt.TransactionTypeID = s.TransactionTypeID
    JOIN clean_branches b ON b.BranchID = s.BranchID
),
one_address AS (
    SELECT AddressID, City, Country FROM clean_addresses
    QUALIFY row_number() OVER (PARTITION BY AddressID ORDER BY SourceLine) = 1
),
customer_360 AS (
    SELECT c.CustomerID, c.FirstName || ' ' || c.LastName AS NomComplet, c.DateOfBirth, ct.TypeName AS TypeClient,
           oa.City AS Ville, oa.Country AS Pays,
           CAST(coalesce(acc.n, 0) AS BIGINT) AS NbComptes,
           CAST(coalesce(acc.bal, 0) AS DECIMAL(38,2)) AS BalanceTotale
    FROM clean_customers c
    LEFT JOIN customer_types ct ON ct.CustomerTypeID = c.CustomerTypeID
    LEFT JOIN one_address oa ON oa.AddressID = c.AddressID
    LEFT JOIN (SELECT CustomerID, count(*) AS n, sum(Balance) AS bal FROM clean_accounts GROUP BY CustomerID) acc
           ON acc.CustomerID = c.CustomerID
),
dim_account AS (
    SELECT a.AccountID, a.CustomerID, t.TypeName AS TypeCompte, s.StatusName AS StatutCompte, a.Balance, a.OpeningDate
    FROM clean_accounts a
    JOIN account_types t ON t.AccountTypeID = a.AccountTypeID
    JOIN account_statuses s ON s.AccountStatusID = a.AccountStatusID
),
fact_loans AS (
    SELECT l.LoanID, l.AccountID, a.CustomerID, s.StatusName AS StatutPret, l.PrincipalAmount, l.InterestRate,
           l.StartDate, l.EstimatedEndDate
    FROM clean_loans l
    JOIN loan_statuses s ON s.LoanStatusID = l.LoanStatusID
    JOIN clean_accounts a ON a.AccountID = l.AccountID
),
calendar AS (
    SELECT CAST(d AS DATE) AS DateKey
    FROM (SELECT min(CAST(TransactionDate AS DATE)) AS lo, max(CAST(TransactionDate AS DATE)) AS hi FROM clean_transactions) s,
         generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)
    WHERE s.lo IS NOT NULL
),
calendar_months AS (
    SELECT strftime(DateKey, '%Y-%m') AS AnneeMois, CAST(date_trunc('month', min(DateKey)) AS DATE) AS month_start FROM calendar GROUP BY 1
),
account_states AS (
    SELECT AccountID, valid_from, lead(valid_from) OVER (PARTITION BY AccountID ORDER BY valid_from) AS valid_to,
           AccountStatusID, Balance
    FROM (
        SELECT c.AccountID, dm.parsed AS valid_from, c.AccountStatusID, nm.money AS Balance, c.SourceLine
        FROM (SELECT * FROM account_changes QUALIFY row_number() OVER (PARTITION BY ChangeID ORDER BY SourceLine) = 1) c
        JOIN date_map dm ON dm.raw = c.ChangedAt
        LEFT JOIN num_map nm ON nm.raw = c.Balance
        WHERE c.AccountID IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY c.AccountID, dm.parsed ORDER BY c.SourceLine DESC) = 1
    )
)
