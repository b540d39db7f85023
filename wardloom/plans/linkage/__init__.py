"""Relationships not captured by foreign keys: duplicate patients, room contacts and referrals."""
