"""Reports on audited sales.

Most reports take *audited* rows: the sale fields plus a rejection reason that is null for clean
rows. These come directly from ``audit_sales``, or from published tiers via ``Tiers.audited``.
"""
