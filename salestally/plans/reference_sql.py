"""Reference SQL for the reports, written for DuckDB over the same tables.

Each constant states in plain SQL what one report returns, over views named
after the tables (``basket_lines``, ``stored_points``, ``item_catalog``,
``item_lookups``, ``request_log``). The test suite runs them with DuckDB and
compares the results with the Spark jobs. They are specifications, not the
implementation: they scan and re-parse freely and ignore scale.

DuckDB's JSON reader is more lenient than the basket contract in a few
corners (it accepts trailing commas and ``NaN``, and keeps the first of two
equal keys); the basket queries below add the checks that matter for the
data and otherwise follow the same rules as the Spark parser.
"""

from __future__ import annotations

# Accepted and rejected basket lines with the first failed test.
BASKET_LINES_CLASSIFIED = """
WITH named AS (
  SELECT source_file, value, landed_at, regexp_extract(source_file, '([^/]*)$', 1) AS base
  FROM basket_lines
), dated AS (
  SELECT *, CASE WHEN regexp_matches(base, '^[0-9]{8}_')
                 THEN CAST(try_strptime(substr(base, 1, 8), '%Y%m%d') AS DATE) END AS sale_date
  FROM named
), parsed AS (
  SELECT *, json_valid(value) AND NOT regexp_matches(value, '^[\\s]*$') AS json_ok FROM dated
), typed AS (
  SELECT *,
    CASE WHEN json_ok THEN json_type(value) END AS doc_type,
    CASE WHEN json_ok THEN json_type(value, '$.products') END AS products_type,
    CASE WHEN json_ok THEN json_type(value, '$.products[*]') END AS element_types,
    CASE WHEN json_ok THEN json_extract_string(value, '$.products[*]') END AS element_text,
    CASE WHEN json_ok THEN json_type(value, '$.id') END AS id_type,
    CASE WHEN json_ok THEN json_type(value, '$.Id') END AS cap_id_type
  FROM parsed
), checked AS (
  SELECT *,
    doc_type = 'OBJECT' AND products_type = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(
            list_zip(element_types, element_text),
            lambda e: e[1] IN ('UBIGINT', 'BIGINT') AND TRY_CAST(e[2] AS BIGINT) IS NOT NULL)), true)
      AS products_ok
  FROM typed
), classified AS (
  SELECT source_file, value, landed_at, sale_date,
    CASE WHEN sale_date IS NULL THEN 'bad_file_date'
         WHEN NOT json_ok THEN 'malformed_json'
         WHEN NOT coalesce(products_ok, false) THEN 'invalid_products' END AS reason,
    CASE WHEN id_type IS NOT NULL
         THEN CASE WHEN id_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) END
         ELSE CASE WHEN cap_id_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(value, '$.Id') AS BIGINT) END
    END AS customer_id,
    list_transform(element_text, lambda s: TRY_CAST(s AS BIGINT)) AS products
  FROM checked
), accepted AS (
  SELECT source_file, sale_date, customer_id, products FROM classified WHERE reason IS NULL
), units AS (
  SELECT sale_date, unnest(products) AS item_id FROM accepted
), daily AS (
  SELECT sale_date, item_id, CAST(count(*) AS BIGINT) AS quantity FROM units GROUP BY 1, 2
)
"""

# Live points: the sales_api measurement with an integer tag.
LIVE_POINTS = """
WITH live AS (
  SELECT TRY_CAST(regexp_extract(item, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS item_id,
         item, time, quantity, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day
  FROM stored_points
  WHERE measurement = 'sales_api' AND regexp_matches(item, '^\\s*[+-]?[0-9]+\\s*$')
), recent AS (
  SELECT * FROM live WHERE time >= TIMESTAMPTZ '2024-11-24 12:00:00+00'
), catalog_types AS (
  SELECT item_id, CASE WHEN lower(regexp_replace(item_type, '^\\s+|\\s+$', '', 'g')) <> ''
                       THEN lower(regexp_replace(item_type, '^\\s+|\\s+$', '', 'g')) END AS item_type
  FROM item_catalog
)
"""

# Distinct requests with the normalised client key.
REQUESTS = """
WITH requests AS (
  SELECT DISTINCT ON (request_id) request_id, ts, lower(regexp_replace(client, '^\\s+|\\s+$', '', 'g')) AS client,
         endpoint, path, received_at, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
         time_bucket(INTERVAL 1 MINUTE, ts) AS minute
  FROM request_log
)
"""

EXTRACT_TRANSACTIONS = BASKET_LINES_CLASSIFIED + "SELECT source_file, sale_date, customer_id, products FROM accepted"

REJECT_TRANSACTIONS = BASKET_LINES_CLASSIFIED + "SELECT source_file, value, reason FROM classified WHERE reason IS NOT NULL"

DAILY_ITEM_COUNTS = BASKET_LINES_CLASSIFIED + "SELECT sale_date, item_id, quantity FROM daily"

LOAD_FILE_REPORT = BASKET_LINES_CLASSIFIED + """
SELECT source_file, min(sale_date) AS sale_date, min(landed_at) AS landed_at,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_accepted,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_rejected,
       CAST(coalesce(sum(len(products)) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS n_units
FROM classified GROUP BY source_file
"""

BASKET_SIZE_BY_DAY = BASKET_LINES_CLASSIFIED + """
SELECT sale_date, CAST(count(*) AS BIGINT) AS n_baskets,
       CAST(count(*) FILTER (WHERE len(products) = 0) AS BIGINT) AS n_empty,
       CAST(sum(len(products)) AS BIGINT) AS n_units,
       CAST(max(len(products)) AS BIGINT) AS max_units,
       sum(len(products)) / count(*) AS mean_units
FROM accepted GROUP BY sale_date
"""

UNITS_BY_FEED_AND_DAY = BASKET_LINES_CLASSIFIED + """
SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS feed, sale_date,
       CAST(count(*) AS BIGINT) AS n_baskets, CAST(sum(len(products)) AS BIGINT) AS n_units
FROM accepted GROUP BY 1, 2
"""

UNITS_BY_ITEM_TYPE_AND_DAY = BASKET_LINES_CLASSIFIED + """
, catalog_types AS (
  SELECT item_id, CASE WHEN lower(regexp_replace(item_type, '^\\s+|\\s+$', '', 'g')) <> ''
                       THEN lower(regexp_replace(item_type, '^\\s+|\\s+$', '', 'g')) END AS item_type
  FROM item_catalog)
SELECT d.sale_date, c.item_type, CAST(sum(d.quantity) AS BIGINT) AS quantity
FROM daily d LEFT JOIN catalog_types c USING (item_id) GROUP BY 1, 2
"""

POINTS_AS_RECORDS = BASKET_LINES_CLASSIFIED + """
SELECT 'sales_api' AS measurement, {'item': CAST(item_id AS VARCHAR)} AS tags,
       strftime(sale_date, '%Y-%m-%d') AS time, {'quantity': quantity} AS fields
FROM daily
"""

LATE_FILES = """
WITH files AS (
  SELECT source_file, min(landed_at) AS landed_at,
         CASE WHEN regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^[0-9]{8}_')
              THEN CAST(try_strptime(substr(regexp_extract(source_file, '([^/]*)$', 1), 1, 8), '%Y%m%d') AS DATE) END AS sale_date
  FROM basket_lines GROUP BY source_file)
SELECT source_file, sale_date, landed_at,
       CAST(CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - sale_date - 1 AS INTEGER) AS days_late
FROM files
WHERE sale_date IS NOT NULL AND landed_at >= CAST(sale_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC'
"""

MISSING_DAILY_FILES = """
WITH files AS (
  SELECT DISTINCT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS feed,
         CASE WHEN regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^[0-9]{8}_')
              THEN CAST(try_strptime(substr(regexp_extract(source_file, '([^/]*)$', 1), 1, 8), '%Y%m%d') AS DATE) END AS sale_date
  FROM basket_lines),
feeds AS (SELECT DISTINCT feed FROM files),
days AS (SELECT CAST(d AS DATE) AS sale_date FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))
SELECT f.feed, d.sale_date FROM feeds f, days d
WHERE NOT EXISTS (SELECT 1 FROM files x WHERE x.feed = f.feed AND x.sale_date = d.sale_date)
"""

ITEM_PAIR_COUNTS = BASKET_LINES_CLASSIFIED + """
, baskets AS (SELECT row_number() OVER () AS basket, list_distinct(products) AS items FROM accepted),
members AS (SELECT basket, unnest(items) AS item FROM baskets)
SELECT a.item AS item_a, b.item AS item_b, CAST(count(*) AS BIGINT) AS n_baskets
FROM members a JOIN members b ON a.basket = b.basket AND a.item < b.item
GROUP BY 1, 2 HAVING count(*) >= 20
"""

SCAN_MEASUREMENT = "SELECT measurement, item, time, quantity FROM stored_points WHERE measurement = 'sales_api'"

COUNT_POINTS = "SELECT measurement, CAST(count(*) AS BIGINT) AS n_points FROM stored_points GROUP BY 1"

INVALID_POINTS = """
SELECT measurement, item, time, quantity,
  CASE WHEN NOT regexp_matches(item, '^\\s*[+-]?[0-9]+\\s*$')
            OR TRY_CAST(regexp_extract(item, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) IS NULL THEN 'bad_item'
       WHEN regexp_matches(item, '^\\s|\\s$') THEN 'untrimmed_item'
       WHEN epoch_us(time) % 86400000000 <> 0 THEN 'not_midnight'
       WHEN quantity < 1 THEN 'bad_quantity' END AS reason
FROM stored_points
WHERE reason IS NOT NULL
"""

QUANTITY_LAST_N_DAYS = LIVE_POINTS + "SELECT item_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM recent GROUP BY 1"

QUANTITY_LAST_N_MONTHS = LIVE_POINTS + """
SELECT item_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM live
WHERE time >= TIMESTAMPTZ '2024-09-24 12:00:00+00' GROUP BY 1
"""

QUANTITY_LAST_N_YEARS = LIVE_POINTS + """
SELECT item_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM live
WHERE time >= TIMESTAMPTZ '2023-12-24 12:00:00+00' GROUP BY 1
"""

QUANTITY_BETWEEN = LIVE_POINTS + """
SELECT item_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM live
WHERE time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND time < TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY 1
"""

_BEST_ITEM = "(SELECT item_id FROM live GROUP BY 1 ORDER BY sum(quantity) DESC, item_id LIMIT 1)"

ITEM_QUANTITY = LIVE_POINTS + f"""
SELECT item_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM recent
WHERE item_id = {_BEST_ITEM} GROUP BY 1
"""

ITEM_STATUS = LIVE_POINTS + f"""
SELECT {_BEST_ITEM} AS item_id, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) > 0 AS found
FROM recent WHERE item_id = {_BEST_ITEM}
"""

ITEM_LIST = LIVE_POINTS + "SELECT item_id FROM live"

ITEMS_SOLD = LIVE_POINTS + "SELECT DISTINCT item_id FROM recent"

ITEMS_EVER_SOLD = LIVE_POINTS + "SELECT DISTINCT item_id FROM live"

ITEM_LOOKUP_BATCH = LIVE_POINTS + """
, totals AS (SELECT item_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM recent GROUP BY 1)
SELECT l.lookup_id, l.item_id, t.quantity, t.quantity IS NOT NULL AS found
FROM item_lookups l LEFT JOIN totals t USING (item_id)
"""

ITEM_LOOKUP_AT_REQUEST_TIME = LIVE_POINTS + """
SELECT l.lookup_id, l.item_id, l.requested_at, CAST(sum(p.quantity) AS BIGINT) AS quantity,
       sum(p.quantity) IS NOT NULL AS found
FROM item_lookups l LEFT JOIN live p
  ON p.item_id = l.item_id AND p.time >= l.requested_at - INTERVAL 30 DAY AND p.time <= l.requested_at
GROUP BY 1, 2, 3
"""

QUANTITY_BY_ITEM_TYPE = LIVE_POINTS + """
SELECT c.item_type, CAST(sum(r.quantity) AS BIGINT) AS quantity
FROM recent r LEFT JOIN catalog_types c USING (item_id) GROUP BY 1
"""

QUANTITY_BY_ITEM_TYPE_BETWEEN = LIVE_POINTS + """
SELECT c.item_type, CAST(sum(r.quantity) AS BIGINT) AS quantity
FROM live r LEFT JOIN catalog_types c USING (item_id)
WHERE r.time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND r.time < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1
"""

QUANTITY_SHARE_BY_ITEM_TYPE = LIVE_POINTS + """
, groups AS (SELECT c.item_type, CAST(sum(r.quantity) AS BIGINT) AS quantity
             FROM recent r LEFT JOIN catalog_types c USING (item_id) GROUP BY 1)
SELECT item_type, quantity, quantity / sum(quantity) OVER () AS share FROM groups
"""

DAILY_TOTALS = LIVE_POINTS + """
SELECT day, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(count(DISTINCT item_id) AS BIGINT) AS n_items
FROM live GROUP BY 1
"""

MONTHLY_QUANTITY_BY_ITEM = LIVE_POINTS + """
SELECT item_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(count(DISTINCT day) AS BIGINT) AS n_days
FROM live GROUP BY 1, 2
"""

WEEKLY_QUANTITY_BY_ITEM_TYPE = LIVE_POINTS + """
SELECT c.item_type, CAST(date_trunc('week', l.day) AS DATE) AS week_start, CAST(sum(l.quantity) AS BIGINT) AS quantity
FROM live l LEFT JOIN catalog_types c USING (item_id) GROUP BY 1, 2
"""

DAILY_QUANTITY_SERIES = LIVE_POINTS + """
, items AS (SELECT DISTINCT item_id FROM live WHERE day BETWEEN DATE '2024-11-25' AND DATE '2024-12-24'),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-11-25', DATE '2024-12-25', INTERVAL 1 DAY) t(d)),
sums AS (SELECT item_id, day, sum(quantity) AS q FROM live GROUP BY 1, 2)
SELECT i.item_id, d.day, CAST(coalesce(s.q, 0) AS BIGINT) AS quantity
FROM items i CROSS JOIN days d LEFT JOIN sums s ON s.item_id = i.item_id AND s.day = d.day
"""

TOP_ITEMS_LAST_N_DAYS = LIVE_POINTS + """
, totals AS (SELECT item_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM recent GROUP BY 1),
ranked AS (SELECT item_id, quantity, CAST(rank() OVER (ORDER BY quantity DESC) AS INTEGER) AS rank FROM totals)
SELECT * FROM ranked WHERE rank <= 10
"""

TOP_ITEMS_PER_ITEM_TYPE = LIVE_POINTS + """
, totals AS (SELECT item_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM recent GROUP BY 1),
typed AS (SELECT c.item_type, t.item_id, t.quantity FROM totals t LEFT JOIN catalog_types c USING (item_id)),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY item_type ORDER BY quantity DESC) AS INTEGER) AS rank FROM typed)
SELECT item_type, item_id, quantity, rank FROM ranked WHERE rank <= 3
"""

ITEM_SALES_TREND = LIVE_POINTS + """
SELECT item_id,
  CAST(coalesce(sum(quantity) FILTER (WHERE time >= TIMESTAMPTZ '2024-11-24 12:00:00+00'), 0) AS BIGINT) AS recent,
  CAST(coalesce(sum(quantity) FILTER (WHERE time < TIMESTAMPTZ '2024-11-24 12:00:00+00'), 0) AS BIGINT) AS previous,
  CAST(coalesce(sum(quantity) FILTER (WHERE time >= TIMESTAMPTZ '2024-11-24 12:00:00+00'), 0)
     - coalesce(sum(quantity) FILTER (WHERE time < TIMESTAMPTZ '2024-11-24 12:00:00+00'), 0) AS BIGINT) AS change
FROM live WHERE time >= TIMESTAMPTZ '2024-10-25 12:00:00+00' GROUP BY 1
"""

ROLLING_7_DAY_QUANTITY = LIVE_POINTS + """
, d AS (SELECT item_id, day, sum(quantity) AS quantity FROM live GROUP BY 1, 2)
SELECT a.item_id, a.day, CAST(a.quantity AS BIGINT) AS quantity, CAST(sum(b.quantity) AS BIGINT) AS quantity_7d
FROM d a JOIN d b ON a.item_id = b.item_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.item_id, a.day, a.quantity
"""

CUMULATIVE_QUANTITY_BY_ITEM = LIVE_POINTS + """
, d AS (SELECT item_id, day, sum(quantity) AS quantity FROM live GROUP BY 1, 2)
SELECT item_id, day, CAST(quantity AS BIGINT) AS quantity,
       CAST(sum(quantity) OVER (PARTITION BY item_id ORDER BY day) AS BIGINT) AS cumulative
FROM d
"""

ITEM_FIRST_LAST_SALE = LIVE_POINTS + """
SELECT item_id, min(time) AS first_time, max(time) AS last_time, CAST(count(*) AS BIGINT) AS n_points,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM live GROUP BY 1
"""

STALE_CATALOG_ITEMS = LIVE_POINTS + """
SELECT c.item_id, c.item_type, (SELECT max(time) FROM live l WHERE l.item_id = c.item_id) AS last_time
FROM item_catalog c
WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.item_id = c.item_id AND l.time >= TIMESTAMPTZ '2024-09-25 12:00:00+00')
"""

UNKNOWN_SOLD_ITEMS = LIVE_POINTS + """
SELECT item_id, CAST(count(*) AS BIGINT) AS n_points, CAST(sum(quantity) AS BIGINT) AS quantity,
       min(time) AS first_time, max(time) AS last_time
FROM live WHERE item_id NOT IN (SELECT item_id FROM item_catalog WHERE item_id IS NOT NULL) GROUP BY 1
"""

NEW_ITEMS_BY_MONTH = LIVE_POINTS + """
SELECT CAST(date_trunc('month', first_day) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_new_items
FROM (SELECT item_id, min(day) AS first_day FROM live GROUP BY 1) GROUP BY 1
"""

SALES_STREAKS = LIVE_POINTS + """
, days AS (SELECT DISTINCT item_id, day FROM live),
runs AS (SELECT item_id, day, day - CAST(row_number() OVER (PARTITION BY item_id ORDER BY day) AS INTEGER) AS grp FROM days),
streaks AS (SELECT item_id, min(day) AS streak_start, CAST(count(*) AS INTEGER) AS streak_days FROM runs GROUP BY item_id, grp)
SELECT item_id, streak_start, streak_days FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY streak_days DESC, streak_start) AS r FROM streaks)
WHERE r = 1
"""

SALES_ANOMALIES = LIVE_POINTS + """
, d AS (SELECT item_id, day, sum(quantity) AS q FROM live GROUP BY 1, 2),
firsts AS (SELECT item_id, min(day) AS first_day FROM d GROUP BY 1),
stats AS (
  SELECT a.item_id, a.day, a.q,
         coalesce(sum(b.q), 0) / 28.0 AS mean,
         coalesce(sum(b.q * b.q), 0) / 28.0 - (coalesce(sum(b.q), 0) / 28.0) ^ 2 AS var
  FROM d a JOIN firsts f ON f.item_id = a.item_id
  LEFT JOIN d b ON b.item_id = a.item_id AND b.day BETWEEN a.day - 28 AND a.day - 1
  WHERE a.day >= f.first_day + 28
  GROUP BY a.item_id, a.day, a.q)
SELECT item_id, day, CAST(q AS BIGINT) AS quantity, mean, sqrt(greatest(var, 0)) AS sd
FROM stats WHERE q >= 10 AND q > mean + 3 * sqrt(greatest(var, 0))
"""

REQUEST_QUOTA = REQUESTS + """
SELECT request_id, row_number() OVER (PARTITION BY client, endpoint, minute ORDER BY ts, request_id) <= 60 AS allowed
FROM requests
"""

THROTTLED_CLIENTS = REQUESTS + """
, m AS (SELECT client, endpoint, minute, count(*) AS n FROM requests GROUP BY 1, 2, 3)
SELECT client, endpoint, CAST(sum(n) AS BIGINT) AS n_requests, CAST(sum(greatest(n - 60, 0)) AS BIGINT) AS n_rejected,
       CAST(count(*) FILTER (WHERE n > 60) AS BIGINT) AS n_minutes_over
FROM m GROUP BY 1, 2 HAVING sum(greatest(n - 60, 0)) > 0
"""

REQUESTS_PER_ENDPOINT_DAILY = REQUESTS + """
SELECT day, endpoint, CAST(count(*) AS BIGINT) AS n_requests, CAST(count(DISTINCT client) AS BIGINT) AS n_clients
FROM requests GROUP BY 1, 2
"""

CLIENT_SESSIONS = REQUESTS + """
, ordered AS (
  SELECT client, ts, lag(ts) OVER (PARTITION BY client ORDER BY ts) AS prev FROM requests WHERE client IS NOT NULL),
flagged AS (
  SELECT client, ts, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
         OVER (PARTITION BY client ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM ordered)
SELECT client, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS n_requests
FROM flagged GROUP BY client, session
"""

PEAK_MINUTE_PER_ENDPOINT = REQUESTS + """
, m AS (SELECT day, endpoint, minute, count(*) AS n FROM requests GROUP BY 1, 2, 3)
SELECT day, endpoint, minute AS minute_start, CAST(n AS BIGINT) AS n_requests FROM (
  SELECT *, row_number() OVER (PARTITION BY day, endpoint ORDER BY n DESC, minute) AS r FROM m)
WHERE r = 1
"""

LOOKUP_DEMAND = """
SELECT item_id, CAST(count(*) AS BIGINT) AS n_lookups,
       CAST(count(DISTINCT lower(regexp_replace(client, '^\\s+|\\s+$', '', 'g'))) AS BIGINT) AS n_clients,
       min(requested_at) AS first_requested, max(requested_at) AS last_requested
FROM item_lookups GROUP BY 1
"""

REQUESTED_ITEMS_FROM_PATHS = REQUESTS + """
SELECT TRY_CAST(regexp_extract(path, '^/item/([0-9]+)$', 1) AS BIGINT) AS item_id,
       CAST(count(*) AS BIGINT) AS n_requests, CAST(count(DISTINCT day) AS BIGINT) AS n_days
FROM requests
WHERE endpoint = 'item' AND regexp_matches(path, '^/item/[0-9]+$')
  AND TRY_CAST(regexp_extract(path, '^/item/([0-9]+)$', 1) AS BIGINT) IS NOT NULL
GROUP BY 1
"""

LATE_LOG_ROWS = REQUESTS + """
SELECT request_id, ts, received_at, CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM requests WHERE epoch_us(received_at) - epoch_us(ts) > 600000000
"""

REQUEST_QUOTA_STREAM = REQUESTS + """
SELECT client, endpoint, minute AS window_start, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(greatest(count(*) - 60, 0) AS BIGINT) AS n_over
FROM requests WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000
GROUP BY 1, 2, 3
"""

# The store after loading every landed basket line: incoming points replace
# stored points with the same key; every other stored point stays.
LOAD_DAILY_SALES = BASKET_LINES_CLASSIFIED + """
, incoming AS (
  SELECT 'sales_api' AS measurement, CAST(item_id AS VARCHAR) AS item,
         CAST(sale_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS time, quantity FROM daily)
SELECT s.measurement, s.item, s.time, s.quantity FROM stored_points s
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.measurement = s.measurement AND i.item = s.item AND i.time = s.time)
UNION ALL
SELECT measurement, item, time, quantity FROM incoming
"""

LOAD_SINGLE_FILE = BASKET_LINES_CLASSIFIED.replace(
    "FROM basket_lines\n",
    "FROM basket_lines WHERE source_file = (SELECT source_file FROM basket_lines GROUP BY 1 "
    "ORDER BY count(*) DESC, source_file LIMIT 1)\n",
    1,
) + LOAD_DAILY_SALES[len(BASKET_LINES_CLASSIFIED):]

STORE_FRESHNESS = """
SELECT measurement, CAST(count(*) AS BIGINT) AS n_points, max(time) AS last_time,
       CAST(date_diff('day', CAST(max(time) AT TIME ZONE 'UTC' AS DATE), DATE '2024-12-24') AS INTEGER) AS days_since_last
FROM stored_points GROUP BY 1
"""

REPEAT_CUSTOMERS_BY_MONTH = BASKET_LINES_CLASSIFIED + """
, per_day AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, customer_id, sale_date,
         sum(len(products)) AS units
  FROM accepted GROUP BY 1, 2, 3
), per_customer AS (
  SELECT month, customer_id, count(*) AS n_days, sum(units) AS units,
         customer_id IS NOT NULL AND count(*) >= 2 AS is_repeat
  FROM per_day GROUP BY 1, 2
)
SELECT month, CAST(count(customer_id) AS BIGINT) AS n_customers,
       CAST(count(*) FILTER (WHERE is_repeat) AS BIGINT) AS n_repeat_customers,
       CAST(sum(units) AS BIGINT) AS units,
       CAST(coalesce(sum(units) FILTER (WHERE is_repeat), 0) AS BIGINT) AS repeat_units,
       CASE WHEN sum(units) > 0 THEN coalesce(sum(units) FILTER (WHERE is_repeat), 0) / sum(units) END AS repeat_share
FROM per_customer GROUP BY 1
"""

ITEM_TYPE_MIX_BY_FEED = BASKET_LINES_CLASSIFIED + """
, catalog_types AS (
  SELECT item_id, CASE WHEN lower(regexp_replace(item_type, '^\\s+|\\s+$', '', 'g')) <> ''
                       THEN lower(regexp_replace(item_type, '^\\s+|\\s+$', '', 'g')) END AS item_type
  FROM item_catalog
), feed_units AS (
  SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS feed, unnest(products) AS item_id FROM accepted
)
SELECT f.feed, c.item_type, CAST(count(*) AS BIGINT) AS quantity
FROM feed_units f LEFT JOIN catalog_types c USING (item_id) GROUP BY 1, 2
"""

LOOKUP_HIT_RATE_BY_DAY = LIVE_POINTS + """
, answers AS (
  SELECT l.lookup_id, l.requested_at, sum(p.quantity) IS NOT NULL AS found
  FROM item_lookups l LEFT JOIN live p
    ON p.item_id = l.item_id AND p.time >= l.requested_at - INTERVAL 30 DAY AND p.time <= l.requested_at
  GROUP BY 1, 2
)
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_lookups,
       CAST(count(*) FILTER (WHERE found) AS BIGINT) AS n_found,
       count(*) FILTER (WHERE found) / count(*) AS hit_rate
FROM answers GROUP BY 1
"""

LATE_UNITS_BY_DAY = BASKET_LINES_CLASSIFIED + """
, late AS (
  SELECT sale_date, len(products) AS n,
         landed_at >= CAST(sale_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC' AS is_late
  FROM classified WHERE reason IS NULL
)
SELECT sale_date, CAST(sum(n) AS BIGINT) AS units,
       CAST(coalesce(sum(n) FILTER (WHERE is_late), 0) AS BIGINT) AS late_units,
       CASE WHEN sum(n) > 0 THEN coalesce(sum(n) FILTER (WHERE is_late), 0) / sum(n) END AS late_share
FROM late GROUP BY 1
"""

ANSWER_FROM_LOADED_STORE = BASKET_LINES_CLASSIFIED + """
, incoming AS (
  SELECT CAST(item_id AS VARCHAR) AS item, timezone('UTC', CAST(sale_date AS TIMESTAMP)) AS time, quantity FROM daily
), loaded AS (
  SELECT item, time, quantity FROM incoming
  UNION ALL
  SELECT item, time, quantity FROM stored_points s
  WHERE measurement = 'sales_api_test' AND NOT EXISTS (SELECT 1 FROM incoming i WHERE i.item = s.item AND i.time = s.time)
)
SELECT CAST(regexp_extract(item, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS item_id, CAST(sum(quantity) AS BIGINT) AS quantity
FROM loaded
WHERE regexp_matches(item, '^\\s*[+-]?[0-9]+\\s*$') AND time >= TIMESTAMPTZ '2024-11-24 12:00:00+00'
GROUP BY 1
"""

# All distinct requests, with their place in the client's minute and the item they ask for.
REPLAY_API_REQUESTS = LIVE_POINTS + "," + REQUESTS.strip().removeprefix("WITH") + """
, asked AS (
  SELECT *, row_number() OVER (PARTITION BY client, endpoint, minute ORDER BY ts, request_id) <= 60 AS allowed,
         CASE WHEN endpoint = 'item' THEN TRY_CAST(regexp_extract(path, '^/item/([0-9]+)$', 1) AS BIGINT) END AS wanted
  FROM requests
), sold AS (
  SELECT request_id, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM asked JOIN live ON wanted = item_id AND time <= ts AND epoch_us(time) >= epoch_us(ts) - 30 * 86400000000
  GROUP BY 1
), instants AS (
  SELECT time AS instant, sum(count(*)) OVER (ORDER BY time) AS n FROM live GROUP BY time
), listed AS (
  SELECT request_id, n FROM asked ASOF LEFT JOIN instants ON ts >= instant
)
SELECT request_id,
       CASE WHEN NOT allowed THEN 429 WHEN endpoint = 'itemlist' OR s.quantity IS NOT NULL THEN 200 ELSE 404 END AS status,
       CASE WHEN allowed THEN s.quantity END AS quantity,
       CASE WHEN allowed AND endpoint = 'itemlist' THEN CAST(coalesce(n, 0) AS BIGINT) END AS n_items
FROM asked LEFT JOIN sold s USING (request_id) LEFT JOIN listed USING (request_id)
"""

ITEM_PRICE_REVENUE = LIVE_POINTS + """
, sold AS (SELECT item_id, day, CAST(sum(quantity) AS BIGINT) AS quantity FROM live GROUP BY 1, 2),
prices AS (SELECT DISTINCT item_id, valid_from, price_cents FROM item_prices)
SELECT s.item_id, day, quantity, price_cents, quantity * price_cents AS revenue_cents
FROM sold s ASOF LEFT JOIN prices p ON s.item_id = p.item_id AND s.day >= p.valid_from
"""

PRICE_CHANGE_EFFECT = LIVE_POINTS + """
, prices AS (SELECT DISTINCT item_id, valid_from, price_cents FROM item_prices),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(price_cents) OVER w IS DISTINCT FROM price_cents AS starts
  FROM prices WINDOW w AS (PARTITION BY item_id ORDER BY valid_from)
), periods AS (
  SELECT item_id, valid_from, price_cents,
         greatest(valid_from, DATE '2022-07-01') AS first_day,
         least(coalesce(lead(valid_from) OVER (PARTITION BY item_id ORDER BY valid_from) - 1, DATE '2024-12-31'), DATE '2024-12-31') AS last_day
  FROM marked WHERE starts
), rated AS (
  SELECT p.*, CASE WHEN last_day >= first_day THEN
         (SELECT coalesce(sum(quantity), 0) FROM live l WHERE l.item_id = p.item_id AND l.day BETWEEN first_day AND last_day) / (last_day - first_day + 1) END AS units
  FROM periods p
), pairs AS (
  SELECT item_id, valid_from, lag(price_cents) OVER w AS old_price_cents, price_cents AS new_price_cents,
         CAST(lag(units) OVER w AS DOUBLE) AS old_daily_units, CAST(units AS DOUBLE) AS new_daily_units
  FROM rated WINDOW w AS (PARTITION BY item_id ORDER BY valid_from)
)
SELECT * FROM pairs
WHERE old_price_cents IS NOT NULL AND new_price_cents IS NOT NULL AND old_daily_units IS NOT NULL AND new_daily_units IS NOT NULL
"""

CUSTOMER_RFM_SCORES = BASKET_LINES_CLASSIFIED + """
, visits AS (
  SELECT row_number() OVER () AS visit, customer_id, sale_date, products FROM accepted WHERE customer_id IS NOT NULL AND len(products) > 0
), bought AS (SELECT customer_id, sale_date, unnest(products) AS item_id FROM visits),
prices AS (SELECT DISTINCT item_id, valid_from, price_cents FROM item_prices),
spent AS (
  SELECT customer_id, coalesce(sum(price_cents), 0) AS cents
  FROM bought b ASOF LEFT JOIN prices p ON b.item_id = p.item_id AND b.sale_date >= p.valid_from GROUP BY 1
), customers AS (
  SELECT customer_id, max(sale_date) AS last_sale, count(*) AS n_baskets, CAST(any_value(cents) AS BIGINT) AS spend_cents
  FROM visits JOIN spent USING (customer_id) GROUP BY 1
)
SELECT customer_id, last_sale, n_baskets, spend_cents,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER () AS INT) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_baskets) - 1) // count(*) OVER () AS INT) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER () AS INT) AS m_score
FROM customers
"""

REPAIR_STORED_POINTS = """
SELECT measurement, CAST(TRY_CAST(regexp_extract(item, '^\\s*([+-]?[0-9]+)(\\.0+)?\\s*$', 1) AS BIGINT) AS VARCHAR) AS item,
       timezone('UTC', CAST(CAST(time AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP)) AS time, CAST(sum(quantity) AS BIGINT) AS quantity
FROM stored_points WHERE regexp_matches(item, '^\\s*[+-]?[0-9]+(\\.0+)?\\s*$')
GROUP BY 1, 2, 3
"""

MAINTAIN_PERIOD_TOTALS = BASKET_LINES_CLASSIFIED + """
, incoming AS (
  SELECT CAST(item_id AS VARCHAR) AS item, timezone('UTC', CAST(sale_date AS TIMESTAMP)) AS time, quantity FROM daily
), loaded AS (
  SELECT item, time, quantity FROM incoming
  UNION ALL
  SELECT item, time, quantity FROM stored_points s
  WHERE measurement = 'sales_api' AND NOT EXISTS (SELECT 1 FROM incoming i WHERE i.item = s.item AND i.time = s.time)
), live AS (
  SELECT CAST(regexp_extract(item, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS item_id,
         CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, quantity
  FROM loaded WHERE regexp_matches(item, '^\\s*[+-]?[0-9]+\\s*$')
), periods AS (SELECT unnest(['day', 'month', 'year']) AS period)
SELECT item_id, period, CAST(date_trunc(period, day) AS DATE) AS period_start, CAST(sum(quantity) AS BIGINT) AS quantity
FROM live, periods GROUP BY 1, 2, 3
"""

CUSTOMER_RETENTION = BASKET_LINES_CLASSIFIED + """
, bought AS (
  SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, len(products) AS n
  FROM accepted WHERE customer_id IS NOT NULL AND len(products) > 0
), placed AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM bought),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM placed GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_later, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT customer_id) / any_value(size) AS share, CAST(sum(n) AS BIGINT) AS n_units
FROM placed JOIN sizes USING (cohort) GROUP BY 1, 2
"""

INCOMPLETE_ANSWERS = BASKET_LINES_CLASSIFIED + """
, landed AS (
  SELECT item_id, sale_date, timezone('UTC', CAST(sale_date AS TIMESTAMP)) AS start, landed_at, count(*) AS n
  FROM (SELECT unnest(products) AS item_id, sale_date, landed_at FROM classified WHERE reason IS NULL) GROUP BY ALL
)
SELECT lookup_id, l.item_id, requested_at, CAST(sum(n) FILTER (WHERE landed_at <= requested_at) AS BIGINT) AS answered,
       CAST(sum(n) AS BIGINT) AS complete, max(landed_at) AS complete_at
FROM item_lookups l JOIN landed u ON l.item_id = u.item_id AND sale_date < CAST(requested_at AT TIME ZONE 'UTC' AS DATE)
 AND epoch_us(start) >= epoch_us(requested_at) - 30 * 86400000000
GROUP BY 1, 2, 3 HAVING max(landed_at) > requested_at
"""

WITHDRAW_FILE = BASKET_LINES_CLASSIFIED + """
, withdrawn AS (SELECT source_file AS f FROM basket_lines GROUP BY 1 ORDER BY count(*) DESC, f LIMIT 1),
others AS (
  SELECT 'sales_api' AS measurement, CAST(item_id AS VARCHAR) AS item, timezone('UTC', CAST(sale_date AS TIMESTAMP)) AS time, count(*) AS quantity
  FROM (SELECT sale_date, unnest(products) AS item_id FROM accepted WHERE source_file <> (SELECT f FROM withdrawn)) GROUP BY ALL
)
SELECT * FROM others
UNION ALL
SELECT measurement, item, time, quantity FROM stored_points s
WHERE NOT EXISTS (SELECT 1 FROM others o WHERE o.measurement = s.measurement AND o.item = s.item AND o.time = s.time)
"""

EXPIRE_CUSTOMER_IDS = (
    BASKET_LINES_CLASSIFIED
    + """
, expired AS (
  SELECT customer_id FROM accepted WHERE customer_id IS NOT NULL
  GROUP BY 1 HAVING max(sale_date) < DATE '2023-12-24'
), contents AS (
  SELECT source_file, value, landed_at, coalesce(json_ok AND products_ok, false) AS readable,
    CASE WHEN id_type IS NOT NULL
         THEN CASE WHEN id_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) END
         ELSE CASE WHEN cap_id_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(value, '$.Id') AS BIGINT) END
    END AS customer_id,
    list_transform(element_text, lambda s: CAST(TRY_CAST(s AS BIGINT) AS VARCHAR)) AS products
  FROM checked
), naming AS (
  SELECT DISTINCT value
  FROM (SELECT value, unnest(regexp_extract_all(value, '[0-9]+')) AS digits
        FROM (SELECT DISTINCT value FROM contents WHERE NOT readable))
  WHERE digits IN (SELECT ltrim(CAST(customer_id AS VARCHAR), '-') FROM expired)
)
SELECT source_file,
  CASE WHEN readable AND customer_id IN (SELECT customer_id FROM expired)
       THEN '{"products":[' || array_to_string(products, ',') || ']}'
       WHEN NOT readable AND value IN (SELECT value FROM naming) THEN ''
       ELSE value END AS value,
  landed_at
FROM contents
"""
)

BY_NAME = {
    "expire_customer_ids": EXPIRE_CUSTOMER_IDS,
    "extract_transactions": EXTRACT_TRANSACTIONS,
    "daily_item_counts": DAILY_ITEM_COUNTS,
    "load_file_report": LOAD_FILE_REPORT,
    "basket_size_by_day": BASKET_SIZE_BY_DAY,
    "units_by_feed_and_day": UNITS_BY_FEED_AND_DAY,
    "units_by_item_type_and_day": UNITS_BY_ITEM_TYPE_AND_DAY,
    "points_as_records": POINTS_AS_RECORDS,
    "late_files": LATE_FILES,
    "missing_daily_files": MISSING_DAILY_FILES,
    "item_pair_counts": ITEM_PAIR_COUNTS,
    "scan_measurement": SCAN_MEASUREMENT,
    "count_points": COUNT_POINTS,
    "invalid_points": INVALID_POINTS,
    "quantity_last_n_days": QUANTITY_LAST_N_DAYS,
    "quantity_last_n_months": QUANTITY_LAST_N_MONTHS,
    "quantity_last_n_years": QUANTITY_LAST_N_YEARS,
    "quantity_between": QUANTITY_BETWEEN,
    "item_quantity": ITEM_QUANTITY,
    "item_status": ITEM_STATUS,
    "item_list": ITEM_LIST,
    "items_sold": ITEMS_SOLD,
    "items_ever_sold": ITEMS_EVER_SOLD,
    "item_lookup_batch": ITEM_LOOKUP_BATCH,
    "item_lookup_at_request_time": ITEM_LOOKUP_AT_REQUEST_TIME,
    "quantity_by_item_type": QUANTITY_BY_ITEM_TYPE,
    "quantity_by_item_type_between": QUANTITY_BY_ITEM_TYPE_BETWEEN,
    "quantity_share_by_item_type": QUANTITY_SHARE_BY_ITEM_TYPE,
    "daily_totals": DAILY_TOTALS,
    "monthly_quantity_by_item": MONTHLY_QUANTITY_BY_ITEM,
    "weekly_quantity_by_item_type": WEEKLY_QUANTITY_BY_ITEM_TYPE,
    "daily_quantity_series": DAILY_QUANTITY_SERIES,
    "top_items_last_n_days": TOP_ITEMS_LAST_N_DAYS,
    "top_items_per_item_type": TOP_ITEMS_PER_ITEM_TYPE,
    "item_sales_trend": ITEM_SALES_TREND,
    "rolling_7_day_quantity": ROLLING_7_DAY_QUANTITY,
    "cumulative_quantity_by_item": CUMULATIVE_QUANTITY_BY_ITEM,
    "item_first_last_sale": ITEM_FIRST_LAST_SALE,
    "stale_catalog_items": STALE_CATALOG_ITEMS,
    "unknown_sold_items": UNKNOWN_SOLD_ITEMS,
    "new_items_by_month": NEW_ITEMS_BY_MONTH,
    "sales_streaks": SALES_STREAKS,
    "sales_anomalies": SALES_ANOMALIES,
    "request_quota": REQUEST_QUOTA,
    "throttled_clients": THROTTLED_CLIENTS,
    "requests_per_endpoint_daily": REQUESTS_PER_ENDPOINT_DAILY,
    "client_sessions": CLIENT_SESSIONS,
    "peak_minute_per_endpoint": PEAK_MINUTE_PER_ENDPOINT,
    "lookup_demand": LOOKUP_DEMAND,
    "requested_items_from_paths": REQUESTED_ITEMS_FROM_PATHS,
    "late_log_rows": LATE_LOG_ROWS,
    "store_freshness": STORE_FRESHNESS,
    "repeat_customers_by_month": REPEAT_CUSTOMERS_BY_MONTH,
    "item_type_mix_by_feed": ITEM_TYPE_MIX_BY_FEED,
    "lookup_hit_rate_by_day": LOOKUP_HIT_RATE_BY_DAY,
    "late_units_by_day": LATE_UNITS_BY_DAY,
    "replay_api_requests": REPLAY_API_REQUESTS,
    "item_price_revenue": ITEM_PRICE_REVENUE,
    "price_change_effect": PRICE_CHANGE_EFFECT,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES,
    "maintain_period_totals": MAINTAIN_PERIOD_TOTALS,
    "customer_retention": CUSTOMER_RETENTION,
    "incomplete_answers": INCOMPLETE_ANSWERS,
    "withdraw_file": WITHDRAW_FILE,
}
