SELECT $SALE_FIELDS, $MASTER_DATA_REASON AS rejection_reason FROM raw_sales
