SELECT n, p90 FROM amount_p90
