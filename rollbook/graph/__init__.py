"""Member graph analyses: referral chains, influence scores, and accounts linked by shared identifiers."""
