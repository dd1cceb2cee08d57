-- The categories whose own rates apply. All others get 3.3%, 2% and 0.3%.
SELECT mcc, merchant_discount_rate AS discount_rate, interchange_rate, scheme_fee_rate AS scheme_rate
FROM merchant_categories
WHERE interchange_rate >= 0 AND scheme_fee_rate >= 0
    AND merchant_discount_rate BETWEEN interchange_rate + scheme_fee_rate AND 1
