SELECT AccountID, valid_from, valid_to, AccountStatusID, Balance, valid_to IS NULL AS is_current FROM account_states
