SELECT $SALE_FIELDS, rejection_reason FROM sales
