SELECT data_tier, CAST(sum(abs(value)) AS DECIMAL(18,2)) AS total_financial_value
FROM (VALUES ('Gold Data (Validated Revenue)', true), ('Quarantine Data (Blocked Revenue)', false))
    AS tiers(data_tier, is_clean)
LEFT JOIN sales ON is_clean = (rejection_reason IS NULL)
GROUP BY data_tier
