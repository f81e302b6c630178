"""DuckDB SQL equivalents of ``tillbook.plans.tables``."""

from tillbook.plans.inputs_sql import SALES_WITH_ENTRIES, fits_text_widths
from tillbook.plans.loads_sql import LOAD_FEATURES_FILE

STORED_STORE_LIST = f"""
SELECT store, left(store_type, 1) AS store_type, store_size
FROM stores WHERE {fits_text_widths("store_type")}"""

CREATE_STORE_LIST = f"""
WITH stored AS ({STORED_STORE_LIST})
SELECT 'store' AS column_name, 'bigint' AS data_type, count(store) AS filled_rows FROM stored
UNION ALL SELECT 'store_type', 'varchar(1)', count(store_type) FROM stored
UNION ALL SELECT 'store_size', 'bigint', count(store_size) FROM stored"""

DROP_ACCOUNTS = f"""
SELECT 'store_features' AS name, count(*) AS row_count FROM store_features WHERE {fits_text_widths("week_date")}
UNION ALL SELECT 'stores', count(*) FROM ({STORED_STORE_LIST})"""

APPEND_ENTRIES = f"SELECT * FROM {SALES_WITH_ENTRIES}"

FEATURES_WITH_DELIVERY = f"SELECT * FROM store_features UNION ALL {LOAD_FEATURES_FILE}"

FEATURES_OF_LISTED_STORES = """
SELECT * FROM store_features WHERE store IS NULL OR store IN (SELECT store FROM stores)"""

EXPORT_FEATURES_DELIMITED = "SELECT * FROM store_features"
