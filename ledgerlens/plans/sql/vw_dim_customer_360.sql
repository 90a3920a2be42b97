SELECT * FROM customer_360
