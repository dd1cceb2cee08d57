"""Gold layer: business marts and the completeness checks that verify no rows or amounts were lost upstream."""
