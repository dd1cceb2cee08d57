"""Payment lifecycle: operations, refunds, audited states and expiry."""
