SELECT min(domain) AS email_domain, count(*) AS customer_count,
       CAST(sum(value) AS DECIMAL(18,2)) AS total_revenue_by_domain
FROM (SELECT split_part(customer_email, '@', 2) AS domain, value FROM clean)
GROUP BY lower(domain)
ORDER BY customer_count DESC, email_domain
LIMIT 5
