SELECT * EXCLUDE (settled) FROM netted_positions JOIN banking_days USING (business_date) WHERE NOT settled
