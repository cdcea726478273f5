"""Reference SQL definitions (DuckDB dialect) of the queries over the input tables.

Each package stores its definitions in its ``sql`` folder, one file per query. They are written for
clarity, not speed: tests run them on small datasets and compare the results with the Spark jobs.
They deliberately reimplement the rules so that a bug in the Spark code cannot carry over.
"""

import re
from importlib.resources import files

# Macros available to SQL definitions. Each applies to a row with the six sale fields.
SQL_MACROS = {
    "$MASTER_DATA_REASON": """coalesce($REASON,
        CASE WHEN lower(rtrim(product_name, ' ')) NOT IN (
                 SELECT lower(rtrim(known.product_name, ' ')) FROM product_catalog AS known
             ) THEN 'Unknown Product'
             WHEN lower(rtrim(customer_email, ' ')) NOT IN (
                 SELECT lower(rtrim(known.customer_email, ' '))
                 FROM customer_accounts AS known
                 WHERE known.customer_email IS NOT NULL
             ) THEN 'Unknown Customer'
        END)""",
    "$REASON": """
        CASE WHEN transaction_id IS NULL OR product_name IS NULL OR quantity IS NULL
                  OR unit_price IS NULL OR customer_email IS NULL OR transaction_date IS NULL
                  OR product_name = '' THEN 'Missing/Null Values'
             WHEN quantity <= 0 THEN 'Invalid Quantity'
             WHEN unit_price < 0 THEN 'Invalid Price'
             WHEN NOT regexp_full_match(customer_email, $EMAIL_PATTERN) THEN 'Malformed Email'
        END""",
    "$EMAIL_PATTERN": r"'[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?'",
    "$SALE_FIELDS": (
        "transaction_id, product_name, quantity, unit_price, customer_email, transaction_date"
    ),
    "$VALUE": "CAST(quantity * CAST(unit_price AS DECIMAL(29,2)) AS DECIMAL(29,2))",
    "$STATUS": """
        CASE WHEN total_rows > 0 AND clean_rows * 10 >= total_rows * 9 THEN 'OPTIMAL'
             WHEN total_rows > 0 AND clean_rows * 10 >= total_rows * 7 THEN 'DEGRADED'
             ELSE 'CRITICAL'
        END""",
}

# CTEs available to SQL definitions in addition to the input tables.
AUDITED_TABLES_CTE = """
WITH sales AS NOT MATERIALIZED (
    SELECT *, $REASON AS rejection_reason, $VALUE AS value,
           lower(rtrim(product_name, ' ')) AS folded
    FROM raw_sales
), clean AS NOT MATERIALIZED (
    SELECT * FROM sales WHERE rejection_reason IS NULL
), quarantine AS NOT MATERIALIZED (
    SELECT * FROM sales WHERE rejection_reason IS NOT NULL
), deliveries AS NOT MATERIALIZED (
    SELECT *, $REASON AS rejection_reason, $VALUE AS value,
           lower(rtrim(product_name, ' ')) AS folded
    FROM sales_feed
), messages AS NOT MATERIALIZED (
    SELECT DISTINCT * FROM deliveries
)"""


def load_sql_definition(package: str, name: str) -> str:
    """Return a query's full SQL, with the shared CTEs prepended and macros expanded."""
    statement = (
        f"{AUDITED_TABLES_CTE}\nSELECT * FROM (\n{_load_sql_body(package, name)})"
    )
    for macro, expansion in SQL_MACROS.items():
        statement = statement.replace(macro, expansion)
    return statement


def load_sql_definitions(package: str) -> dict[str, str]:
    """Return a package's SQL definitions by query name, skipping ``_``-prefixed fragments."""
    entries = files(package).joinpath("sql").iterdir()
    names = sorted(entry.name.removesuffix(".sql") for entry in entries)
    return {
        name: load_sql_definition(package, name)
        for name in names
        if not name.startswith("_")
    }


def _load_sql_body(package: str, name: str) -> str:
    """Read a SQL file, recursively inlining ``${other}`` references from the same package."""
    sql = files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: _load_sql_body(package, match[1]), sql)
