SELECT operation_id, payment_id, verdict, status AS status_after FROM replayed_operations
