SELECT DISTINCT * FROM payment_operations
