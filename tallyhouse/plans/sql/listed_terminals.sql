SELECT merchant_id, unnest(terminals, recursive := true) FROM merchants
