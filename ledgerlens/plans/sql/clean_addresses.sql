SELECT * FROM clean_addresses
