SELECT list_price
FROM list_prices
JOIN product_catalog AS listed USING (product_id)
WHERE lower(rtrim(listed.product_name, ' ')) = folded
  AND valid_from <= transaction_date
  AND list_price IS NOT NULL
ORDER BY valid_from DESC, price_id DESC
LIMIT 1
