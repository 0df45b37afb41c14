"""Jobs that build and analyse the audit trail and the query log it contains."""
