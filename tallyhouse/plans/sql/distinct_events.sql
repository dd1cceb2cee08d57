SELECT DISTINCT * FROM audit_events
