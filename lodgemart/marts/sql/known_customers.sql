SELECT * FROM dim_customer WHERE customer_id NOT IN ('', 'GUEST')
