"""Cards and their linked accounts: enrolment, status, expiry and balances."""
