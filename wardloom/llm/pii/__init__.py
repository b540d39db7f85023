"""Detect and redact personally identifiable information (PII).

Matches of the four strict ``patterns`` are always reported. Looser generators in that module propose many more,
overlapping candidate spans. Boosted trees score each one from its format ``features`` and learned ``context`` weights,
and the ``detector`` accepts those above a calibrated threshold. ``examples`` generates annotated training text for
corpora that have none.
"""
