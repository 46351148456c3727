"""Reference SQL for the batch jobs, in the DuckDB dialect.

Each statement restates what a job returns, over the landed tables
registered as views under their own names (``app_events``,
``order_changes``, ...). Tests run both and compare the results.
"""

from __future__ import annotations

# Curated-event cast and file selection shared by the event statements.
_EVENTS_TYPED = r"""
raw_events AS (
  SELECT * FROM app_events
  WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^app_events_[^/][^/]\.json$')
),
typed_events AS (
  SELECT event_id,
         CASE WHEN regexp_matches(event_ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
              THEN try_cast(replace(event_ts, ' ', 'T') AS TIMESTAMP) END AS event_ts,
         session_id, customer_id, event_type, product_id, channel,
         event_ts AS raw_event_ts, source_file
  FROM raw_events
),
curated_events AS (
  SELECT * FROM typed_events WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
)"""

_ORDERS_TYPED = r"""
typed_orders AS (
  SELECT order_id, customer_id, order_status, sales_channel,
         try_cast(trim(order_total_eur) AS DECIMAL(12,2)) AS order_total_eur,
         item_count, op_type, op_ts, sequence_num, is_deleted,
         order_total_eur AS raw_order_total_eur, source_file, landed_at
  FROM order_changes
),
checked_orders AS (
  SELECT *,
         coalesce(order_id IS NOT NULL, false) AS r1,
         coalesce(order_total_eur IS NOT NULL AND order_total_eur >= 0, false) AS r2,
         coalesce(op_type IN ('I', 'U', 'D') AND op_ts IS NOT NULL AND sequence_num IS NOT NULL, false) AS r3
  FROM typed_orders
),
clean_orders AS (SELECT * FROM checked_orders WHERE r1 AND r2 AND r3)"""

_ORDER_HISTORY = (
    _ORDERS_TYPED
    + r""",
ranked_changes AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY order_id, sequence_num
           ORDER BY (op_type = 'D') DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
                    sales_channel DESC NULLS LAST, order_total_eur DESC NULLS LAST,
                    item_count DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn,
         min(landed_at) OVER (PARTITION BY order_id, sequence_num) AS arrival
  FROM clean_orders
),
kept_changes AS (
  SELECT *,
         lead(sequence_num) OVER (PARTITION BY order_id ORDER BY sequence_num) AS end_at,
         lead(arrival) OVER (PARTITION BY order_id ORDER BY sequence_num) AS end_arrival
  FROM ranked_changes WHERE rn = 1
),
history AS (
  SELECT order_id, customer_id, order_status, sales_channel, order_total_eur, item_count, op_ts,
         sequence_num AS __START_AT, end_at AS __END_AT, arrival, end_arrival
  FROM kept_changes WHERE op_type <> 'D'
),
current_orders AS (SELECT * FROM history WHERE __END_AT IS NULL)"""
)

_HISTORY_COLUMNS = (
    "order_id, customer_id, order_status, sales_channel, order_total_eur, item_count, op_ts, "
    "__START_AT, __END_AT"
)

# Mean of cents rounded half up to 6 places, exactly (totals are never negative).
_MEAN_MONEY = (
    "CAST(CAST((sum(CAST(order_total_eur * 100 AS HUGEINT)) * 20000 + count(*)) // (2 * count(*)) "
    "AS DECIMAL(38,0)) / 1000000 AS DECIMAL(16,6))"
)

CURATED_EVENTS_SQL = f"""
WITH {_EVENTS_TYPED}
SELECT event_id, event_ts, session_id, customer_id, event_type, product_id, channel
FROM curated_events
"""

QUARANTINED_EVENTS_SQL = f"""
WITH {_EVENTS_TYPED}
SELECT event_id, event_ts, session_id, customer_id, event_type, product_id, channel, raw_event_ts
FROM typed_events WHERE customer_id IS NULL OR event_ts IS NULL
"""

DUPLICATE_EVENTS_SQL = f"""
WITH {_EVENTS_TYPED}
SELECT event_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM raw_events GROUP BY event_id HAVING count(*) >= 2
"""

CLEAN_ORDER_CHANGES_SQL = f"""
WITH {_ORDERS_TYPED}
SELECT order_id, customer_id, order_status, sales_channel, order_total_eur, item_count, op_type,
       op_ts, sequence_num, is_deleted
FROM clean_orders
"""

QUARANTINED_ORDER_CHANGES_SQL = f"""
WITH {_ORDERS_TYPED}
SELECT order_id, customer_id, order_status, sales_channel, order_total_eur, item_count, op_type,
       op_ts, sequence_num, is_deleted, raw_order_total_eur,
       list_filter([CASE WHEN NOT r1 THEN 'valid_order_id' END,
                    CASE WHEN NOT r2 THEN 'valid_order_total' END,
                    CASE WHEN NOT r3 THEN 'valid_cdc_operation' END], lambda x: x IS NOT NULL) AS failed_rules
FROM checked_orders WHERE NOT (r1 AND r2 AND r3)
"""

ORDER_HISTORY_SQL = f"""
WITH {_ORDER_HISTORY}
SELECT {_HISTORY_COLUMNS} FROM history
"""

CURRENT_ORDERS_SQL = f"""
WITH {_ORDER_HISTORY}
SELECT {_HISTORY_COLUMNS} FROM current_orders
"""

ORDERS_UPSERT_SQL = f"""
WITH {_ORDER_HISTORY}
SELECT order_id, customer_id, order_status, sales_channel, order_total_eur, item_count, op_ts
FROM current_orders
"""

ORDERS_AS_OF_SQL = f"""
WITH {_ORDER_HISTORY}
SELECT {_HISTORY_COLUMNS} FROM history
WHERE __START_AT <= 17710000000000000 AND (__END_AT IS NULL OR 17710000000000000 < __END_AT)
"""

LATE_ORDER_CHANGES_SQL = f"""
WITH {_ORDER_HISTORY}
SELECT order_id, __START_AT, __END_AT, arrival AS start_landed_at, end_arrival AS end_landed_at
FROM history WHERE __END_AT IS NOT NULL AND end_arrival < arrival
"""

RULE_COUNTS_SQL = f"""
WITH {_EVENTS_TYPED}, {_ORDERS_TYPED.strip()}
SELECT 'events' AS dataset, 'valid_events_record' AS rule_name,
       count(*) FILTER (WHERE customer_id IS NULL OR event_ts IS NULL) AS failed_rows,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL) AS passed_rows
FROM typed_events
UNION ALL SELECT 'orders', 'valid_order_id', count(*) FILTER (WHERE NOT r1), count(*) FILTER (WHERE r1) FROM checked_orders
UNION ALL SELECT 'orders', 'valid_order_total', count(*) FILTER (WHERE NOT r2), count(*) FILTER (WHERE r2) FROM checked_orders
UNION ALL SELECT 'orders', 'valid_cdc_operation', count(*) FILTER (WHERE NOT r3), count(*) FILTER (WHERE r3) FROM checked_orders
"""

FAILURES_BY_FILE_SQL = f"""
WITH {_EVENTS_TYPED}, {_ORDERS_TYPED.strip()},
failures AS (
  SELECT 'events' AS dataset, source_file, 'valid_events_record' AS rule_name
  FROM typed_events WHERE customer_id IS NULL OR event_ts IS NULL
  UNION ALL SELECT 'orders', source_file, 'valid_order_id' FROM checked_orders WHERE NOT r1
  UNION ALL SELECT 'orders', source_file, 'valid_order_total' FROM checked_orders WHERE NOT r2
  UNION ALL SELECT 'orders', source_file, 'valid_cdc_operation' FROM checked_orders WHERE NOT r3
)
SELECT dataset, source_file, rule_name, count(*) AS failed_rows
FROM failures GROUP BY dataset, source_file, rule_name
"""

CUSTOMER_360_SQL = f"""
WITH {_EVENTS_TYPED}, {_ORDER_HISTORY.strip()},
o AS (
  SELECT customer_id, count(DISTINCT order_id) AS total_orders,
         CAST(sum(order_total_eur) AS DECIMAL(22,2)) AS total_spent_eur,
         {_MEAN_MONEY} AS avg_order_value_eur,
         max(op_ts) AS last_order_ts
  FROM current_orders GROUP BY customer_id
),
e AS (
  SELECT customer_id, count(*) AS total_events, max(event_ts) AS last_event_ts
  FROM curated_events GROUP BY customer_id
)
SELECT coalesce(o.customer_id, e.customer_id) AS customer_id,
       coalesce(o.total_orders, 0) AS total_orders,
       coalesce(o.total_spent_eur, 0) AS total_spent_eur,
       coalesce(o.avg_order_value_eur, 0) AS avg_order_value_eur,
       o.last_order_ts,
       coalesce(e.total_events, 0) AS total_events,
       e.last_event_ts
FROM o FULL OUTER JOIN e ON o.customer_id = e.customer_id
"""

DAILY_SALES_SQL = f"""
WITH {_ORDER_HISTORY}
SELECT CAST(op_ts AS DATE) AS sales_date, sales_channel,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(order_total_eur) AS DECIMAL(22,2)) AS total_revenue_eur,
       {_MEAN_MONEY} AS avg_order_value_eur,
       sum(item_count) AS total_items
FROM current_orders GROUP BY 1, 2
"""

DAILY_ACTIVE_CUSTOMERS_EXACT_SQL = f"""
WITH {_EVENTS_TYPED}
SELECT CAST(event_ts AS DATE) AS event_date, channel, count(*) AS events,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS exact_customers
FROM curated_events GROUP BY 1, 2
"""

_SENSORS_TYPED = """
checked_sensors AS (
  SELECT *,
         coalesce(event_ts IS NOT NULL, false) AS s1,
         coalesce(temperature_c BETWEEN -40 AND 60 AND NOT isnan(temperature_c), false) AS s2,
         coalesce(humidity_pct BETWEEN 0 AND 100 AND NOT isnan(humidity_pct), false) AS s3,
         coalesce(soil_ph BETWEEN 3 AND 10 AND NOT isnan(soil_ph), false) AS s4
  FROM sensor_readings
),
curated_sensors AS (SELECT * FROM checked_sensors WHERE s1 AND s2 AND s3 AND s4)"""

_SENSOR_COLUMNS = (
    "reading_id, device_id, field_id, customer_id, event_ts, received_at, temperature_c, "
    "humidity_pct, soil_ph, battery_pct"
)

CURATED_SENSORS_SQL = f"""
WITH {_SENSORS_TYPED}
SELECT {_SENSOR_COLUMNS} FROM curated_sensors
"""

QUARANTINED_SENSORS_SQL = f"""
WITH {_SENSORS_TYPED}
SELECT {_SENSOR_COLUMNS},
       list_filter([CASE WHEN NOT s1 THEN 'valid_reading_time' END,
                    CASE WHEN NOT s2 THEN 'valid_temperature' END,
                    CASE WHEN NOT s3 THEN 'valid_humidity' END,
                    CASE WHEN NOT s4 THEN 'valid_soil_ph' END], lambda x: x IS NOT NULL) AS failed_rules
FROM checked_sensors WHERE NOT (s1 AND s2 AND s3 AND s4)
"""

CURATED_WEATHER_SQL = """
SELECT field_id, forecast_ts, fetched_at, provider, temp_c, humidity_pct, precip_mm, wind_kph, conditions
FROM weather_forecasts
"""

CURATED_INVENTORY_SQL = """
SELECT warehouse_id, product_id, snapshot_ts, quantity, unit FROM stock_snapshots
"""

_PRODUCT_HISTORY = """
export_dates AS (
  SELECT export_date, row_number() OVER (ORDER BY export_date) AS idx,
         lead(export_date) OVER (ORDER BY export_date) AS next_date
  FROM (SELECT DISTINCT export_date FROM product_exports)
),
listings AS (
  SELECT DISTINCT p.product_id, p.product_name, p.category, p.supplier_id, p.supplier_name,
         p.unit_price_eur, p.description, d.export_date, d.idx, d.next_date
  FROM product_exports p JOIN export_dates d USING (export_date)
),
walked AS (
  SELECT *,
         lag(idx) OVER w AS prev_idx,
         lag(product_name) OVER w AS prev_name, lag(category) OVER w AS prev_category,
         lag(supplier_id) OVER w AS prev_supplier_id, lag(supplier_name) OVER w AS prev_supplier_name,
         lag(unit_price_eur) OVER w AS prev_price, lag(description) OVER w AS prev_description
  FROM listings WINDOW w AS (PARTITION BY product_id ORDER BY idx)
),
flagged AS (
  SELECT *,
         CASE WHEN prev_idx IS NULL OR prev_idx <> idx - 1
                   OR product_name IS DISTINCT FROM prev_name OR category IS DISTINCT FROM prev_category
                   OR supplier_id IS DISTINCT FROM prev_supplier_id
                   OR supplier_name IS DISTINCT FROM prev_supplier_name
                   OR unit_price_eur IS DISTINCT FROM prev_price
                   OR description IS DISTINCT FROM prev_description
              THEN 1 ELSE 0 END AS starts
  FROM walked
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS version
  FROM flagged
),
versions AS (
  SELECT product_id, min(product_name) AS product_name, min(category) AS category,
         min(supplier_id) AS supplier_id, min(supplier_name) AS supplier_name,
         min(unit_price_eur) AS unit_price_eur, min(description) AS description,
         min(export_date) AS __START_AT, max(idx) AS last_idx
  FROM numbered GROUP BY product_id, version
),
product_history AS (
  SELECT v.product_id, v.product_name, v.category, v.supplier_id, v.supplier_name,
         v.unit_price_eur, v.description, v.__START_AT, d.next_date AS __END_AT
  FROM versions v JOIN export_dates d ON d.idx = v.last_idx
)"""

PRODUCT_HISTORY_SQL = f"""
WITH {_PRODUCT_HISTORY}
SELECT * FROM product_history
"""

CURRENT_PRODUCTS_SQL = f"""
WITH {_PRODUCT_HISTORY}
SELECT * FROM product_history WHERE __END_AT IS NULL
"""

CURRENT_STOCK_SQL = f"""
WITH {_PRODUCT_HISTORY},
latest AS (
  SELECT warehouse_id, product_id, snapshot_ts, quantity, unit,
         row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_ts DESC) AS rn
  FROM stock_snapshots
)
SELECT l.warehouse_id, l.product_id, l.snapshot_ts, l.quantity, l.unit,
       p.product_name, p.category, p.unit_price_eur,
       CAST(l.quantity * p.unit_price_eur AS DECIMAL(21,2)) AS stock_value_eur
FROM latest l LEFT JOIN (SELECT * FROM product_history WHERE __END_AT IS NULL) p
  ON l.product_id = p.product_id
WHERE l.rn = 1
"""

STOCK_VALUE_AS_OF_SQL = f"""
WITH {_PRODUCT_HISTORY},
snaps AS (
  SELECT DISTINCT warehouse_id, product_id, snapshot_ts, quantity FROM stock_snapshots
)
SELECT s.warehouse_id, s.product_id, s.snapshot_ts, s.quantity, h.unit_price_eur,
       CAST(s.quantity * h.unit_price_eur AS DECIMAL(21,2)) AS stock_value_eur
FROM snaps s LEFT JOIN product_history h
  ON s.product_id = h.product_id AND h.__START_AT <= CAST(s.snapshot_ts AS DATE)
 AND (h.__END_AT IS NULL OR CAST(s.snapshot_ts AS DATE) < h.__END_AT)
"""

FIELD_CONDITIONS_SQL = f"""
WITH {_SENSORS_TYPED},
readings AS (SELECT DISTINCT ON (reading_id) * FROM curated_sensors),
sensor_side AS (
  SELECT field_id, CAST(event_ts AS DATE) AS day, count(*) AS sensor_readings,
         avg(temperature_c) AS avg_temperature_c, avg(humidity_pct) AS avg_humidity_pct,
         avg(soil_ph) AS avg_soil_ph
  FROM readings GROUP BY 1, 2
),
latest_fetch AS (
  SELECT * FROM (
    SELECT *, max(fetched_at) OVER (PARTITION BY field_id, forecast_ts) AS last_fetch
    FROM weather_forecasts)
  WHERE fetched_at = last_fetch
),
slots AS (
  SELECT field_id, forecast_ts, avg(temp_c) AS slot_temp, avg(precip_mm) AS slot_precip
  FROM latest_fetch GROUP BY 1, 2
),
forecast_side AS (
  SELECT field_id, CAST(forecast_ts AS DATE) AS day, avg(slot_temp) AS forecast_temp_c,
         sum(slot_precip) AS forecast_precip_mm
  FROM slots GROUP BY 1, 2
)
SELECT coalesce(s.field_id, f.field_id) AS field_id, coalesce(s.day, f.day) AS day,
       coalesce(s.sensor_readings, 0) AS sensor_readings,
       s.avg_temperature_c, s.avg_humidity_pct, s.avg_soil_ph,
       f.forecast_temp_c, f.forecast_precip_mm
FROM sensor_side s FULL OUTER JOIN forecast_side f ON s.field_id = f.field_id AND s.day = f.day
"""

SENSOR_RULE_COUNTS_SQL = f"""
WITH {_SENSORS_TYPED}
SELECT 'sensors' AS dataset, 'valid_reading_time' AS rule_name, count(*) FILTER (WHERE NOT s1) AS failed_rows,
       count(*) FILTER (WHERE s1) AS passed_rows FROM checked_sensors
UNION ALL SELECT 'sensors', 'valid_temperature', count(*) FILTER (WHERE NOT s2), count(*) FILTER (WHERE s2) FROM checked_sensors
UNION ALL SELECT 'sensors', 'valid_humidity', count(*) FILTER (WHERE NOT s3), count(*) FILTER (WHERE s3) FROM checked_sensors
UNION ALL SELECT 'sensors', 'valid_soil_ph', count(*) FILTER (WHERE NOT s4), count(*) FILTER (WHERE s4) FROM checked_sensors
"""

FORECAST_ERROR_SQL = f"""
WITH conditions AS ({FIELD_CONDITIONS_SQL})
SELECT field_id, count(*) AS days, avg(forecast_temp_c - avg_temperature_c) AS mean_error_c,
       avg(abs(forecast_temp_c - avg_temperature_c)) AS mean_abs_error_c,
       max(abs(forecast_temp_c - avg_temperature_c)) AS max_abs_error_c
FROM conditions WHERE avg_temperature_c IS NOT NULL AND forecast_temp_c IS NOT NULL
GROUP BY field_id
"""

SESSION_FUNNEL_SQL = f"""
WITH {_EVENTS_TYPED},
s1 AS (SELECT session_id, min(event_ts) AS reached_at FROM curated_events WHERE event_type = 'session_start' GROUP BY 1),
s2 AS (SELECT session_id, min(event_ts) AS reached_at FROM curated_events e JOIN s1 USING (session_id) WHERE event_type = 'view_product' AND event_ts >= reached_at GROUP BY 1),
s3 AS (SELECT session_id, min(event_ts) AS reached_at FROM curated_events e JOIN s2 USING (session_id) WHERE event_type = 'add_to_cart' AND event_ts >= reached_at GROUP BY 1),
s4 AS (SELECT session_id, min(event_ts) AS reached_at FROM curated_events e JOIN s3 USING (session_id) WHERE event_type = 'checkout' AND event_ts >= reached_at GROUP BY 1),
s5 AS (SELECT session_id, min(event_ts) AS reached_at FROM curated_events e JOIN s4 USING (session_id) WHERE event_type = 'purchase' AND event_ts >= reached_at GROUP BY 1),
reached AS (
  SELECT 1 AS step, session_id FROM s1 UNION ALL SELECT 2, session_id FROM s2 UNION ALL SELECT 3, session_id FROM s3
  UNION ALL SELECT 4, session_id FROM s4 UNION ALL SELECT 5, session_id FROM s5),
steps(step, event_type) AS (VALUES (1, 'session_start'), (2, 'view_product'), (3, 'add_to_cart'), (4, 'checkout'), (5, 'purchase'))
SELECT day, step, event_type, (SELECT count(*) FROM reached r JOIN s1 USING (session_id) WHERE r.step = steps.step AND CAST(s1.reached_at AS DATE) = day) AS sessions
FROM (SELECT DISTINCT CAST(reached_at AS DATE) AS day FROM s1), steps
"""

LAST_TOUCH_SQL = f"""
WITH {_EVENTS_TYPED}, {_ORDER_HISTORY},
placed AS (SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY __START_AT) = 1),
touches AS (
  SELECT p.order_id, p.customer_id, p.op_ts AS ordered_at, p.order_total_eur, e.event_id AS touch_event_id, e.event_ts AS touch_ts,
         e.session_id, e.event_type, e.channel,
         row_number() OVER (PARTITION BY p.order_id ORDER BY e.event_ts DESC NULLS LAST, e.event_id DESC NULLS LAST, e.session_id DESC NULLS LAST,
                            e.event_type DESC NULLS LAST, e.product_id DESC NULLS LAST, e.channel DESC NULLS LAST) AS rn
  FROM placed p LEFT JOIN curated_events e ON e.customer_id = p.customer_id AND e.event_ts <= p.op_ts)
SELECT * EXCLUDE (rn) FROM touches WHERE rn = 1
"""

ORDER_FUNNEL_SQL = f"""
WITH {_ORDER_HISTORY},
days AS (SELECT CAST(unnest(generate_series(min(CAST(op_ts AS DATE)), max(CAST(op_ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM kept_changes),
states AS (
  SELECT d.day, c.order_id, c.sales_channel, c.order_status, c.op_type FROM days d JOIN kept_changes c ON CAST(c.op_ts AS DATE) <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, c.order_id ORDER BY c.sequence_num DESC) = 1),
live AS (SELECT * FROM states WHERE op_type <> 'D'),
moves AS (
  SELECT day, sales_channel, order_status, 1 AS there, 0 AS went,
         CAST(NOT EXISTS (SELECT 1 FROM live y WHERE y.day = x.day - 1 AND y.order_id = x.order_id AND y.sales_channel = x.sales_channel AND y.order_status = x.order_status) AS INT) AS came
  FROM live x
  UNION ALL
  SELECT day + 1, sales_channel, order_status, 0, 1, 0 FROM live x
  WHERE day < (SELECT max(day) FROM days)
    AND NOT EXISTS (SELECT 1 FROM live y WHERE y.day = x.day + 1 AND y.order_id = x.order_id AND y.sales_channel = x.sales_channel AND y.order_status = x.order_status))
SELECT day, sales_channel, order_status, sum(there) AS orders_in_status, sum(came) AS orders_entered, sum(went) AS orders_left
FROM moves GROUP BY ALL
"""

DEVICE_HEALTH_SQL = """
WITH readings AS (
  SELECT *, CAST(received_at AS DATE) AS day, epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY device_id ORDER BY received_at)) AS gap
  FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_readings)),
daily AS (
  SELECT device_id, day, count(*) AS readings,
         avg(CAST(event_ts IS NULL AS INT)) AS failed_reading_time,
         avg(CAST(NOT coalesce(temperature_c BETWEEN -40 AND 60, false) AS INT)) AS failed_temperature,
         avg(CAST(NOT coalesce(humidity_pct BETWEEN 0 AND 100, false) AS INT)) AS failed_humidity,
         avg(CAST(NOT coalesce(soil_ph BETWEEN 3 AND 10, false) AS INT)) AS failed_soil_ph,
         min(battery_pct) AS lowest_battery_pct, max(gap) / 1e6 AS longest_gap_seconds
  FROM readings GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM readings),
silent AS (
  SELECT device_id, day FROM sensor_devices, days
  WHERE (installed_on IS NULL OR day >= installed_on) AND (retired_on IS NULL OR day < retired_on)
    AND NOT EXISTS (SELECT 1 FROM daily x WHERE x.device_id = sensor_devices.device_id AND x.day = days.day)),
rows AS (SELECT * FROM daily UNION ALL BY NAME SELECT device_id, day, 0 AS readings FROM silent)
SELECT r.device_id, r.day, d.model, d.installed_on, r.readings, r.failed_reading_time, r.failed_temperature, r.failed_humidity,
       r.failed_soil_ph, r.lowest_battery_pct, r.longest_gap_seconds
FROM rows r LEFT JOIN sensor_devices d USING (device_id)
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
FROM event_messages GROUP BY topic, "partition"
"""


BASKET_ABANDONMENT_SQL = f"""
WITH {_EVENTS_TYPED},
{_PRODUCT_HISTORY},
added AS (SELECT * FROM curated_events WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL),
purchases AS (SELECT * FROM curated_events WHERE event_type = 'purchase'),
carts AS (SELECT session_id, product_id, max(event_ts) AS t FROM added GROUP BY ALL),
judged AS (
  SELECT CAST(t AS DATE) AS day, product_id,
         NOT EXISTS (SELECT 1 FROM purchases p WHERE p.session_id = c.session_id AND p.event_ts >= c.t)
         AND NOT EXISTS (
           SELECT 1 FROM purchases p JOIN added a ON a.customer_id = p.customer_id
           WHERE a.session_id = c.session_id AND a.product_id = c.product_id
             AND p.event_ts BETWEEN c.t AND c.t + INTERVAL 24 HOUR) AS abandoned
  FROM carts c
),
days AS (SELECT day, product_id, count(*) AS carts, count(*) FILTER (abandoned) AS abandoned_carts FROM judged GROUP BY ALL)
SELECT day, d.product_id, carts, abandoned_carts,
       CAST(abandoned_carts * h.unit_price_eur AS DECIMAL(22,2)) AS value_left_eur
FROM days d LEFT JOIN product_history h
  ON h.product_id = d.product_id AND h.__START_AT <= day AND (h.__END_AT IS NULL OR h.__END_AT > day)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH contained AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0),
sizes AS (SELECT product_id, count(*) AS n FROM contained GROUP BY ALL),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
  FROM contained a JOIN contained b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
),
ranked AS (
  SELECT p.product_id, companion_id, together, together / sqrt(a.n * b.n) AS similarity,
         row_number() OVER (
           PARTITION BY p.product_id
           ORDER BY CAST(together * together AS HUGEINT) * 1000000000000000000 // b.n DESC, companion_id) AS rank
  FROM pairs p JOIN sizes a ON a.product_id = p.product_id JOIN sizes b ON b.product_id = companion_id
)
SELECT product_id, rank, companion_id, together AS orders_together, similarity FROM ranked WHERE rank <= 10
"""

STOCK_OUT_DAYS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
bounds AS (SELECT min(CAST(ordered_at AS DATE)) AS first, max(CAST(ordered_at AS DATE)) AS last FROM lines),
snaps AS (SELECT DISTINCT warehouse_id, product_id, snapshot_ts, quantity FROM stock_snapshots WHERE quantity IS NOT NULL),
stocked AS (SELECT * FROM snaps WHERE quantity > 0),
empty AS (
  SELECT e.*, (SELECT min(s.snapshot_ts) FROM stocked s
               WHERE s.warehouse_id = e.warehouse_id AND s.product_id = e.product_id AND s.snapshot_ts > e.snapshot_ts) AS back_at
  FROM snaps e WHERE quantity <= 0
),
outs AS (SELECT warehouse_id, product_id, min(snapshot_ts) AS out_from, back_at FROM empty GROUP BY warehouse_id, product_id, back_at),
dated AS (
  SELECT o.*, greatest(CAST(out_from AS DATE) - 28, first) AS since, least(CAST(out_from AS DATE) - 1, last) AS until
  FROM outs o, bounds
)
SELECT warehouse_id, product_id, out_from, back_at,
       epoch_us(coalesce(back_at, (SELECT max(snapshot_ts) FROM snaps s WHERE s.warehouse_id = d.warehouse_id)) - out_from)
         / 86400000000.0 AS days_without_stock,
       CASE WHEN until >= since THEN coalesce((
         SELECT sum(quantity) FROM lines l
         WHERE l.warehouse_id = d.warehouse_id AND l.product_id = d.product_id
           AND CAST(ordered_at AS DATE) BETWEEN since AND until), 0) / (until - since + 1) END AS avg_daily_sales
FROM dated d
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name, for the jobs whose result SQL can state."""
    return {
        "curate_app_events": CURATED_EVENTS_SQL,
        "quarantine_app_events": QUARANTINED_EVENTS_SQL,
        "duplicate_app_events": DUPLICATE_EVENTS_SQL,
        "curate_order_changes": CLEAN_ORDER_CHANGES_SQL,
        "quarantine_order_changes": QUARANTINED_ORDER_CHANGES_SQL,
        "orders_scd2_history": ORDER_HISTORY_SQL,
        "orders_current": CURRENT_ORDERS_SQL,
        "orders_scd1_upsert": ORDERS_UPSERT_SQL,
        "orders_as_of_sequence": ORDERS_AS_OF_SQL,
        "late_order_changes": LATE_ORDER_CHANGES_SQL,
        "session_purchase_funnel": SESSION_FUNNEL_SQL,
        "order_last_touch": LAST_TOUCH_SQL,
        "order_status_funnel": ORDER_FUNNEL_SQL,
        "sensor_device_health": DEVICE_HEALTH_SQL,
        "products_scd2_incremental": PRODUCT_HISTORY_SQL,
        "data_quality_rule_counts": RULE_COUNTS_SQL,
        "quarantine_by_rule_and_file": FAILURES_BY_FILE_SQL,
        "sensor_curated": CURATED_SENSORS_SQL,
        "sensor_quarantine": QUARANTINED_SENSORS_SQL,
        "weather_curated": CURATED_WEATHER_SQL,
        "inventory_curated": CURATED_INVENTORY_SQL,
        "products_scd2_history": PRODUCT_HISTORY_SQL,
        "products_current": CURRENT_PRODUCTS_SQL,
        "sensor_rule_counts": SENSOR_RULE_COUNTS_SQL,
        "basket_abandonment": BASKET_ABANDONMENT_SQL,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
        "stock_out_days": STOCK_OUT_DAYS_SQL,
    }
