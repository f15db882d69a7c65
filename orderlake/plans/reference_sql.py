"""What jobs return, stated as DuckDB SQL over their input tables, for the jobs whose result SQL can
state exactly. Tests compare the jobs with it."""

from __future__ import annotations

MANDATORY_OK = ("client_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL "
                "AND product_price IS NOT NULL AND status IS NOT NULL")

STAGED = f"(SELECT * FROM feed_rows WHERE {MANDATORY_OK})"

STAGING_COLS = ("client_id, client_name, order_id, product_id, product_description, product_price, "
                "product_ccf, product_volume, point_of_sale_channel, status, note")

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

TOKENS = ", ".join("'" + t + "'" for t in [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])

FEED_COLS = ["client_id", "client_name", "order_id", "product_id", "product_description",
             "product_price", "product_ccf", "product_volume", "point_of_sale_channel", "status", "note"]

TOKENS_NULLED = ("SELECT source_file, " + ", ".join(
    f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in FEED_COLS) + " FROM feed_rows")

RUNS = """(SELECT * FROM upload_events
           WHERE starts_with(event_name, 'ObjectCreated:') AND bucket = 'orders-raw-landing-prd'
             AND suffix(object_key, '.csv'))"""

FIRST_COPY = """(SELECT * FROM {src} QUALIFY row_number() OVER (PARTITION BY event_id
        ORDER BY received_at, event_time NULLS FIRST, event_name NULLS FIRST, bucket NULLS FIRST,
                 object_key NULLS FIRST, object_size NULLS FIRST, etag NULLS FIRST) = 1)"""

DROP_NULL_REQUIRED = f"SELECT * FROM feed_rows WHERE {MANDATORY_OK}"

DROP_NULL_TOKENS_REQUIRED = f"SELECT * FROM ({TOKENS_NULLED}) t WHERE {MANDATORY_OK}"

QUARANTINE_INCOMPLETE_ROWS = (f"""
        SELECT *, list_sort(list_filter([
            CASE WHEN client_id IS NULL THEN 'client_id' END,
            CASE WHEN order_id IS NULL THEN 'order_id' END,
            CASE WHEN product_id IS NULL THEN 'product_id' END,
            CASE WHEN product_price IS NULL THEN 'product_price' END,
            CASE WHEN status IS NULL THEN 'status' END], lambda x: x IS NOT NULL)) AS missing_columns
        FROM feed_rows WHERE NOT ({MANDATORY_OK})""")

MODEL_CLIENTS = f"SELECT DISTINCT client_id, client_name, point_of_sale_channel FROM {STAGED} s"

MODEL_PRODUCTS = f"""SELECT DISTINCT product_id, product_description, product_price, product_ccf,
                          product_volume FROM {STAGED} s"""

MODEL_ORDERS = f"SELECT DISTINCT order_id, client_id, product_id, status FROM {STAGED} s"

MODEL_ORDERS_PER_CLIENT = f"""SELECT client_id, CAST(COUNT(DISTINCT order_id) AS VARCHAR) AS total_orders
                                   FROM {STAGED} s GROUP BY client_id"""

MODEL_SALES_PER_PRODUCT = (f"""
        SELECT product_id, CAST(SUM(CASE WHEN regexp_matches(trim(product_price), '{NUMBER}')
                                         THEN TRY_CAST(trim(product_price) AS DOUBLE) END) AS VARCHAR)
                           AS total_sales
        FROM {STAGED} s GROUP BY product_id""")

MODEL_ORDERS_STATUS_SUMMARY = f"""SELECT status, CAST(COUNT(*) AS VARCHAR) AS total
                                       FROM {STAGED} s GROUP BY status"""

STAGING_PARTITION_COUNTS = f"""SELECT status, point_of_sale_channel, COUNT(*) AS rows
                                    FROM {STAGED} s GROUP BY status, point_of_sale_channel"""

UNPARSEABLE_PRICES = (f"""
        SELECT product_id, product_price, COUNT(*) AS rows FROM {STAGED} s
        WHERE NOT regexp_matches(trim(product_price), '{NUMBER}')
        GROUP BY product_id, product_price""")

CONFLICTING_ATTRIBUTES_REPORT = (f"""
        SELECT 'client' AS entity, client_id AS id, COUNT(*) AS variants
        FROM (SELECT DISTINCT client_id, client_name, point_of_sale_channel FROM {STAGED} s) c
        GROUP BY client_id HAVING COUNT(*) >= 2
        UNION ALL
        SELECT 'product', product_id, COUNT(*)
        FROM (SELECT DISTINCT product_id, product_description, product_price, product_ccf, product_volume
              FROM {STAGED} s) p
        GROUP BY product_id HAVING COUNT(*) >= 2""")

PARQUET_SCAN_PARTITIONED = f"SELECT {STAGING_COLS} FROM {STAGED} s"

ROUTE_UPLOAD_EVENTS = (f"""
        SELECT event_id, received_at, object_key, object_size,
               CASE WHEN object_size < 524288000 THEN 'small' ELSE 'large' END AS job
        FROM {RUNS} r""")

SIZE_ROUTE = ("""
        SELECT event_id, object_key, object_size,
               CASE WHEN object_size < 524288000 THEN 'append' ELSE 'overwrite' END AS write_mode
        FROM upload_events WHERE object_size IS NOT NULL""")

DEDUPE_UPLOAD_EVENTS = ("SELECT event_id, event_time, received_at, event_name, bucket, object_key, "
                            "object_size, etag FROM " + FIRST_COPY.format(src="upload_events") + " d")

STREAM_UPLOAD_EVENT_ROUTING = ("""
        SELECT event_id, object_key, object_size,
               CASE WHEN object_size < 524288000 THEN 'small' ELSE 'large' END AS job
        FROM """ + FIRST_COPY.format(src=RUNS) + " d")

BY_SIZE_RETAINED_FILES = ("""
        WITH u AS (SELECT event_id, event_time, object_key, object_size FROM """
        + FIRST_COPY.format(src=RUNS) + """ d),
        last_large AS (SELECT event_time, object_key, event_id FROM u WHERE object_size >= 524288000
                       ORDER BY event_time DESC, object_key DESC, event_id DESC LIMIT 1)
        SELECT u.* FROM u
        WHERE NOT EXISTS (SELECT 1 FROM last_large)
           OR (u.event_time, u.object_key, u.event_id) >=
              (SELECT (event_time, object_key, event_id) FROM last_large)""")

LOOKUP_REQUEST_ERRORS = ("""
        SELECT request_id, path,
          CASE WHEN http_method <> 'GET' THEN 'bad_method'
               WHEN path NOT IN ('/clients', '/orders', '/orders_per_client', '/orders_status_summary',
                                 '/products', '/sales_per_product') THEN 'unknown_path'
               ELSE 'missing_parameter' END AS reason
        FROM lookup_requests
        WHERE http_method <> 'GET'
           OR path NOT IN ('/clients', '/orders', '/orders_per_client', '/orders_status_summary',
                           '/products', '/sales_per_product')
           OR query_params IS NULL
           OR len(list_filter(query_params, lambda p: p.name = CASE path
                WHEN '/clients' THEN 'client_id' WHEN '/orders_per_client' THEN 'client_id'
                WHEN '/orders' THEN 'order_id' WHEN '/products' THEN 'product_id'
                WHEN '/sales_per_product' THEN 'product_id' ELSE 'status_id' END)) = 0""")

CSV_FILE_MANIFEST = ("""
        SELECT file_path AS path, size_bytes AS length, modified_at AS modification_time
        FROM landed_files WHERE suffix(file_path, '.csv')
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC) = 1""")

STREAM_FILE_MANIFEST = ("""
        SELECT DISTINCT file_path AS path, size_bytes AS length, modified_at AS modification_time
        FROM landed_files WHERE suffix(file_path, '.csv')""")
