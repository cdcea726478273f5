"""A data-quality gate for Spark: audit rows, publish clean and quarantine tiers, report on both."""

from tiergate.errors import GateError
from tiergate.operators.audit import Audit, classify
from tiergate.operators.rules import Rule
from tiergate.sales import SALES_RULES, audit_sales
from tiergate.sources.publication import open_publication
from tiergate.sources.tiers import Tiers, read_tiers

__all__ = [
    "SALES_RULES",
    "Audit",
    "GateError",
    "Rule",
    "Tiers",
    "audit_sales",
    "classify",
    "open_publication",
    "read_tiers",
]
