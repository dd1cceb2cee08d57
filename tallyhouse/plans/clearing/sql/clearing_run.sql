SELECT * FROM clearable_rows ANTI JOIN silver_clearing USING (payment_id)
