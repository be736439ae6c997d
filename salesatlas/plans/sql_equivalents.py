"""The results of the relational jobs, stated as plain SQL (DuckDB dialect).

Each constant computes what one Spark job returns, over views named after
the raw extracts. They are written independently of the Spark code, without
its pre-aggregation or partitioning tricks, and the tests compare the two.
Market segments are stated through their defining property on these
tables: every located point belongs to the market of its nearest anchor.
Jobs whose result is statistical (k-means costs, ARIMA fits, approximate
aggregates) have no SQL statement here.
"""

from __future__ import annotations

# Building blocks (common table expressions) ------------------------------------

_NUMERIC = r"regexp_matches(amount_required, '^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$')"
_DIRTY = "(regexp_matches(amount_required, '[0-9]') AND regexp_matches(amount_required, '[A-Za-z]'))"
_VALUE = f"CASE WHEN {_NUMERIC} THEN TRY_CAST(trim(replace(amount_required, chr(9), ' ')) AS DOUBLE) END"
_EXACT = f"CASE WHEN {_NUMERIC} THEN TRY_CAST(trim(replace(amount_required, chr(9), ' ')) AS DECIMAL(38,12)) END"

_CLEANED_BOM = f"""
amount_mean AS (
    SELECT CAST(sum({_EXACT}) * 1000000000000 AS HUGEINT) AS u,
           count({_EXACT}) * 10000000000 AS q
    FROM product_mat
),
amount_text AS (
    SELECT CASE WHEN q = 0 THEN NULL
                ELSE (CAST(CASE WHEN u >= 0 THEN (2 * u + q) // (2 * q) ELSE -((2 * (-u) + q) // (2 * q)) END
                           AS DECIMAL(38,0)) * 0.01)::DECIMAL(38,2)::VARCHAR END AS m
    FROM amount_mean
),
cleaned_bom AS (
    SELECT product_id, mat_id, lot_size,
           CASE WHEN {_DIRTY} THEN (SELECT m FROM amount_text) ELSE amount_required END AS amount_required
    FROM product_mat
)"""

_CURRENT_ORDERS = """
current_orders AS (
    SELECT order_number, customer_id, order_date, changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY changed_at DESC) AS rn
        FROM sales_orders) WHERE rn = 1
)"""

_CURRENT_ITEMS = """
current_items AS (
    SELECT order_number, item_number, product_id, sales_quantity, revenue_usd, changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY order_number, item_number ORDER BY changed_at DESC) AS rn
        FROM order_items) WHERE rn = 1
)"""

_REPAIRED = """
repaired AS (
    SELECT customer_id,
           CASE city WHEN 'KŸhlbrunn' THEN 'Kühlbrunn' WHEN 'MŸrzfeld' THEN 'Mürzfeld'
                     WHEN 'MŸhlhofen' THEN 'Mühlhofen' WHEN 'Gšttrup' THEN 'Göttrup'
                     WHEN 'Neuhausen-SŸd' THEN 'Neuhausen-Süd' ELSE city END AS city,
           sales_org, country, currency
    FROM customer_attr
)"""

_BEST_MATCH = """
best_match AS (
    SELECT city, country, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY city, country ORDER BY match_rank, latitude, longitude) AS rn
        FROM gazetteer) WHERE rn = 1
)"""

_COORDS = f"""{_REPAIRED},{_BEST_MATCH},
places AS (
    SELECT DISTINCT city || ', ' || country AS place FROM repaired WHERE city IS NOT NULL AND country IS NOT NULL
),
coords AS (
    SELECT p.city, p.country, b.latitude, b.longitude
    FROM (SELECT split_part(place, ',', 1) AS city,
                 CASE WHEN strpos(place, ',') > 0 THEN trim(split_part(place, ',', 2)) END AS country
          FROM places) p
    JOIN best_match b ON p.city = b.city AND p.country = b.country
)"""

_ENRICHED = f"""{_COORDS},
enriched AS (
    SELECT r.customer_id, r.city, r.sales_org, r.country, r.currency, c.latitude, c.longitude, t.cust_descr
    FROM repaired r
    LEFT JOIN coords c ON r.city = c.city
    LEFT JOIN customer_text t ON r.customer_id = t.customer_id
)"""

_SEGMENTS = f"""{_ENRICHED},
points AS (
    SELECT DISTINCT customer_id, latitude, longitude FROM enriched
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
anchors(cluster_name, a_lat, a_lon) AS (
    VALUES ('Europe', 50.0, 10.0), ('North America', 40.0, -100.0),
           ('South America', -15.0, -60.0), ('Asia', 35.0, 105.0)
),
segments AS (
    SELECT customer_id, latitude, longitude, cluster_name FROM (
        SELECT p.*, a.cluster_name,
               row_number() OVER (PARTITION BY p.customer_id, p.latitude, p.longitude
                                  ORDER BY (p.latitude - a.a_lat) ^ 2 + (p.longitude - a.a_lon) ^ 2, a.cluster_name) AS rn
        FROM points p, anchors a) WHERE rn = 1
)"""

_MARKET_BASE = f"""{_SEGMENTS},{_CURRENT_ORDERS},{_CURRENT_ITEMS},
joined_lines AS (
    SELECT s.cluster_name AS region, s.customer_id, i.product_id, i.revenue_usd, i.sales_quantity, o.order_date,
           o.order_number
    FROM current_items i
    JOIN current_orders o ON i.order_number = o.order_number
    JOIN segments s ON s.customer_id = o.customer_id
),
region_customers AS (
    SELECT s.cluster_name AS region, count(DISTINCT s.customer_id) AS total_customers
    FROM segments s WHERE s.customer_id IN (SELECT customer_id FROM current_orders)
    GROUP BY 1
),
region_revenue AS (
    SELECT region, CAST(sum(revenue_usd) AS DECIMAL(28,2)) AS total_revenue FROM joined_lines GROUP BY 1
),
primary_region AS (
    SELECT r.region, CAST(coalesce(c.total_customers, 0) AS BIGINT) AS total_customers, r.total_revenue
    FROM region_revenue r LEFT JOIN region_customers c ON r.region = c.region
    ORDER BY r.total_revenue DESC NULLS LAST, total_customers DESC, r.region
    LIMIT 1
)"""

_SALES_FACTS = f"""{_CURRENT_ORDERS},{_CURRENT_ITEMS},
sales_facts AS (
    SELECT c.customer_id, c.country, o.order_number, o.order_date, i.product_id, i.sales_quantity, p.prod_descr
    FROM customer_attr c
    JOIN current_orders o ON c.customer_id = o.customer_id
    JOIN current_items i ON o.order_number = i.order_number
    JOIN product_text p ON i.product_id = p.product_id
    WHERE c.country IN ('DE', 'FR')
)"""

_MATERIAL_FACTS = f"""{_SALES_FACTS},{_CLEANED_BOM},
material_facts AS (
    SELECT s.order_date, s.product_id, s.prod_descr, b.mat_id,
           b.lot_size * ({_VALUE.replace('amount_required', 'b.amount_required')}) AS total_materials_required
    FROM sales_facts s JOIN cleaned_bom b ON s.product_id = b.product_id
)"""

_YEARLY_SALES = """
yearly_sales AS (
    SELECT CAST(date_trunc('year', order_date) AS DATE) AS year, CAST(sum(sales_quantity) AS BIGINT) AS total_sales,
           prod_descr
    FROM sales_facts
    WHERE order_date >= DATE '2015-01-01' AND order_date < DATE '2024-01-01'
    GROUP BY 1, 3
)"""

_YEARLY_MATERIALS = """
yearly_materials AS (
    SELECT CAST(date_trunc('year', order_date) AS DATE) AS year,
           sum(total_materials_required) AS total_materials_required, mat_id
    FROM material_facts
    WHERE order_date >= DATE '2015-01-01' AND order_date < DATE '2024-01-01'
    GROUP BY 1, 3
)"""


def _gap_filled(name: str, source: str, id_col: str, value_col: str) -> str:
    value_type = "BIGINT" if value_col == "total_sales" else "DOUBLE"
    return f"""
{name} AS (
    SELECT year, {value_col}, {id_col} FROM {source}
    UNION ALL
    SELECT make_date(CAST(y AS INTEGER), 1, 1) AS year, CAST(0 AS {value_type}) AS {value_col}, {id_col}
    FROM (SELECT {id_col}, unnest(range(year(min(year)), year(max(year)) + 1)) AS y
          FROM {source} GROUP BY {id_col}) span
    WHERE NOT EXISTS (SELECT 1 FROM {source} s
                      WHERE s.{id_col} IS NOT DISTINCT FROM span.{id_col} AND year(s.year) = span.y)
)"""


def _drift(name: str, source: str, id_col: str, value_col: str, horizon: int, time_col: str,
           out_value: str) -> str:
    return f"""
{name}_steps AS (
    SELECT {id_col}, year, CAST({value_col} AS DOUBLE) AS v,
           CAST({value_col} AS DOUBLE) - lag(CAST({value_col} AS DOUBLE)) OVER (PARTITION BY {id_col} ORDER BY year) AS d
    FROM {source}
),
{name}_models AS (
    SELECT {id_col}, count(*) AS n, count(v) AS filled, max(year) AS last_year, arg_max(v, year) AS last_value,
           avg(d) AS drift, var_pop(d) AS variance
    FROM {name}_steps GROUP BY {id_col}
    HAVING count(*) >= 2 AND count(*) = count(v)
),
{name} AS (
    SELECT {id_col},
           make_timestamp(CAST(year(last_year) + h AS BIGINT), 1, 1, 0, 0, 0) AS {time_col},
           last_value + h * drift AS {out_value},
           sqrt(h * variance) AS standard_error,
           0.99 AS confidence_level,
           last_value + h * drift - 2.5758293035489 * sqrt(h * variance) AS prediction_interval_lower_bound,
           last_value + h * drift + 2.5758293035489 * sqrt(h * variance) AS prediction_interval_upper_bound,
           last_value + h * drift - 2.5758293035489 * sqrt(h * variance) AS confidence_interval_lower_bound,
           last_value + h * drift + 2.5758293035489 * sqrt(h * variance) AS confidence_interval_upper_bound
    FROM {name}_models, (SELECT unnest(range(1, {horizon + 1})) AS h) steps
)"""


# Cleaning ------------------------------------------------------------------------

CLEANED_BILL_OF_MATERIALS = f"WITH {_CLEANED_BOM.strip()} SELECT * FROM cleaned_bom"

REPAIRED_CUSTOMERS = f"WITH {_REPAIRED.strip()} SELECT * FROM repaired"

DIRTY_AMOUNT_ROWS = f"SELECT * FROM product_mat WHERE {_DIRTY}"

PARSED_AMOUNTS = f"SELECT *, {_VALUE} AS amount_value FROM product_mat"

MEAN_AMOUNT = f"""
SELECT avg({_VALUE}) AS mean_amount, count({_VALUE}) AS numeric_rows,
       count(CASE WHEN {_DIRTY} THEN 1 END) AS dirty_rows
FROM product_mat"""

UNPARSEABLE_AMOUNTS = f"""
WITH {_CLEANED_BOM.strip()}
SELECT * FROM cleaned_bom WHERE amount_required IS NOT NULL AND NOT {_NUMERIC}"""

SHARED_DESCRIPTIONS = """
SELECT prod_descr, count(DISTINCT product_id) AS products FROM product_text
WHERE prod_descr IS NOT NULL GROUP BY prod_descr HAVING count(DISTINCT product_id) >= 2"""

MATERIAL_USAGE = """
SELECT mat_id, count(DISTINCT product_id) AS products, count(*) AS bom_rows FROM product_mat GROUP BY mat_id"""

CONFLICTING_CUSTOMER_TEXTS = """
SELECT customer_id, count(*) AS text_rows,
       count(DISTINCT cust_descr) + max(CASE WHEN cust_descr IS NULL THEN 1 ELSE 0 END) AS distinct_texts
FROM customer_text GROUP BY customer_id HAVING count(*) >= 2"""

EXTRACT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_loaded FROM {t}"
    for t in ["customer_attr", "customer_text", "sales_orders", "order_items", "product_text", "product_mat",
              "gazetteer", "geocode_replies"]
)

DUPLICATE_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in ["customer_attr", "customer_text", "sales_orders", "order_items", "product_text", "product_mat",
              "gazetteer", "geocode_replies"]
)

# Change logs ---------------------------------------------------------------------

CURRENT_ORDERS = f"WITH {_CURRENT_ORDERS.strip()} SELECT * FROM current_orders"

CURRENT_ORDER_ITEMS = f"WITH {_CURRENT_ITEMS.strip()} SELECT * FROM current_items"

ORPHAN_ORDER_LINES = f"""
WITH {_CURRENT_ITEMS.strip()}
SELECT * FROM current_items i
WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_number = i.order_number)"""

ORDERS_WITH_UNKNOWN_CUSTOMER = f"""
WITH {_CURRENT_ORDERS.strip()}
SELECT *, 'missing' AS reason FROM current_orders WHERE customer_id IS NULL
UNION ALL
SELECT *, 'unknown' AS reason FROM current_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_attr c WHERE c.customer_id = o.customer_id)"""

LATE_ORDER_LINES = f"""
WITH {_CURRENT_ORDERS.strip()},
delays AS (
    SELECT o.order_date,
           CAST(CAST(timezone('UTC', i.changed_at) AS DATE) - o.order_date AS INTEGER) AS delay
    FROM order_items i JOIN current_orders o ON i.order_number = o.order_number
    WHERE o.order_date IS NOT NULL
)
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS line_rows,
       count(CASE WHEN delay > 7 THEN 1 END) AS late_rows, max(delay) AS max_delay_days
FROM delays GROUP BY 1"""

# Geocoding and segments ------------------------------------------------------------

PARSED_PLACES = """
SELECT place, split_part(place, ',', 1) AS city,
       CASE WHEN strpos(place, ',') > 0 THEN trim(split_part(place, ',', 2)) END AS country
FROM geocode_replies"""

FLATTENED_REPLIES = """
WITH parsed AS (
    SELECT place, fetched_at, CASE WHEN json_valid(reply) THEN CAST(reply AS JSON) END AS j FROM geocode_replies
),
first AS (
    SELECT place, fetched_at, j -> '$[0]' AS c FROM parsed WHERE json_type(j) = 'ARRAY'
)
SELECT place, fetched_at,
       CAST(c -> '$.geometry.location.lat' AS DOUBLE) AS latitude,
       CAST(c -> '$.geometry.location.lng' AS DOUBLE) AS longitude
FROM first
WHERE json_type(c -> '$.geometry.location.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(c -> '$.geometry.location.lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"""

BEST_GAZETTEER_MATCH = f"WITH {_BEST_MATCH.strip()} SELECT * FROM best_match"

GEOCODED_PLACES = f"WITH {_COORDS.strip()} SELECT * FROM coords"

ENRICHED_CUSTOMERS = f"WITH {_ENRICHED.strip()} SELECT * FROM enriched"

CUSTOMERS_WITHOUT_COORDINATES = f"""
WITH {_ENRICHED.strip()}
SELECT city, country, count(DISTINCT customer_id) AS customers FROM enriched WHERE latitude IS NULL GROUP BY 1, 2"""

STANDARDIZED_POINTS = f"""
WITH {_SEGMENTS.strip()},
stats AS (SELECT avg(latitude) AS ma, stddev_samp(latitude) AS sa, avg(longitude) AS mo, stddev_samp(longitude) AS so
          FROM points)
SELECT customer_id, latitude, longitude, (latitude - ma) / sa AS z_latitude, (longitude - mo) / so AS z_longitude
FROM points, stats"""

SEGMENTED_POINTS = f"WITH {_SEGMENTS.strip()} SELECT * FROM segments"

SEGMENT_CENTROIDS = f"""
WITH {_SEGMENTS.strip()}
SELECT cluster_name, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS points
FROM segments GROUP BY 1"""

# Markets ---------------------------------------------------------------------------

CUSTOMERS_PER_REGION = f"WITH {_MARKET_BASE.strip()} SELECT * FROM region_customers"

REVENUE_PER_REGION = f"WITH {_MARKET_BASE.strip()} SELECT * FROM region_revenue"

PRIMARY_MARKET = f"WITH {_MARKET_BASE.strip()} SELECT * FROM primary_region"

MARKET_SUMMARY = f"""
WITH {_MARKET_BASE.strip()},
located AS (SELECT cluster_name AS region, count(DISTINCT customer_id) AS located_customers FROM segments GROUP BY 1),
summary AS (
    SELECT l.region, l.located_customers, CAST(coalesce(c.total_customers, 0) AS BIGINT) AS ordering_customers,
           CAST(coalesce(r.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue
    FROM located l LEFT JOIN region_customers c ON l.region = c.region LEFT JOIN region_revenue r ON l.region = r.region
)
SELECT *, CASE WHEN sum(total_revenue) OVER () <> 0
               THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS revenue_share
FROM summary"""

SEGMENT_REPORT = f"""
WITH {_MARKET_BASE.strip()},
customer_revenue AS (
    SELECT o.customer_id, sum(i.revenue_usd) AS revenue
    FROM current_items i JOIN current_orders o ON i.order_number = o.order_number GROUP BY 1
)
SELECT s.cluster_name AS region, r.city, s.latitude, s.longitude, count(DISTINCT s.customer_id) AS customers,
       CAST(coalesce(sum(cr.revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM segments s JOIN repaired r ON s.customer_id = r.customer_id
LEFT JOIN customer_revenue cr ON cr.customer_id = s.customer_id
GROUP BY 1, 2, 3, 4"""

REVENUE_PER_REGION_YEAR = f"""
WITH {_MARKET_BASE.strip()}
SELECT region, CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(revenue_usd) AS DECIMAL(28,2)) AS total_revenue
FROM joined_lines WHERE order_date IS NOT NULL GROUP BY 1, 2"""

REVENUE_PER_COUNTRY_YEAR = f"""
WITH {_CURRENT_ORDERS.strip()},{_CURRENT_ITEMS}
SELECT c.country, CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(sum(i.revenue_usd) AS DECIMAL(28,2)) AS total_revenue, count(*) AS lines
FROM current_items i JOIN current_orders o ON i.order_number = o.order_number
JOIN customer_attr c ON c.customer_id = o.customer_id
GROUP BY 1, 2"""

TOP_PRODUCTS_PER_REGION = f"""
WITH {_MARKET_BASE.strip()},
product_revenue AS (
    SELECT region, product_id, CAST(sum(revenue_usd) AS DECIMAL(28,2)) AS revenue
    FROM joined_lines WHERE product_id IS NOT NULL GROUP BY 1, 2 HAVING sum(revenue_usd) IS NOT NULL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
    FROM product_revenue
)
SELECT r.region, r.rank, r.product_id, p.prod_descr, r.revenue
FROM ranked r LEFT JOIN product_text p ON r.product_id = p.product_id WHERE r.rank <= 10"""

REVENUE_DEPENDING_ON_MATERIALS = f"""
WITH {_MARKET_BASE.strip()},
needs AS (SELECT DISTINCT product_id, mat_id FROM product_mat),
dependent AS (
    SELECT j.region, n.mat_id, count(DISTINCT j.product_id) AS products, CAST(sum(j.revenue_usd) AS DECIMAL(28,2)) AS revenue_usd
    FROM joined_lines j JOIN needs n ON j.product_id = n.product_id GROUP BY 1, 2
)
SELECT d.*, CASE WHEN r.total_revenue <> 0 THEN CAST(d.revenue_usd AS DOUBLE) / CAST(r.total_revenue AS DOUBLE) END AS revenue_share
FROM dependent d JOIN region_revenue r ON d.region = r.region"""

# Each order once in every market of its customer: what the monthly summaries cover.
PLACED_ORDERS = f"""
WITH {_MARKET_BASE.strip()},
worth AS (SELECT order_number, CAST(sum(revenue_usd) AS DOUBLE) AS value FROM current_items GROUP BY 1)
SELECT DISTINCT s.cluster_name AS region, o.order_number, o.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, w.value
FROM current_orders o JOIN segments s ON s.customer_id = o.customer_id LEFT JOIN worth w ON w.order_number = o.order_number"""

TOP_CUSTOMERS_IN_PRIMARY_MARKET = f"""
WITH {_MARKET_BASE.strip()},
customer_revenue AS (
    SELECT customer_id, CAST(sum(revenue_usd) AS DECIMAL(28,2)) AS revenue
    FROM joined_lines WHERE region = (SELECT region FROM primary_region)
    GROUP BY 1 HAVING sum(revenue_usd) IS NOT NULL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank FROM customer_revenue
)
SELECT r.rank, r.customer_id, c.city, r.revenue
FROM ranked r LEFT JOIN repaired c ON r.customer_id = c.customer_id WHERE r.rank <= 20"""

# Demand ----------------------------------------------------------------------------

SALES_FACTS = f"WITH {_SALES_FACTS.strip()} SELECT * FROM sales_facts"

MATERIAL_FACTS = f"WITH {_MATERIAL_FACTS.strip()} SELECT * FROM material_facts"

YEARLY_SALES = f"WITH {_SALES_FACTS.strip()},{_YEARLY_SALES} SELECT * FROM yearly_sales"

YEARLY_MATERIALS = f"WITH {_MATERIAL_FACTS.strip()},{_YEARLY_MATERIALS} SELECT * FROM yearly_materials"

MATERIAL_PRODUCTS = f"WITH {_MATERIAL_FACTS.strip()} SELECT DISTINCT mat_id, prod_descr FROM material_facts"

SALES_SERIES_PROFILE = f"""
WITH {_SALES_FACTS.strip()},{_YEARLY_SALES}
SELECT prod_descr, CAST(min(year(year)) AS INTEGER) AS first_year, CAST(max(year(year)) AS INTEGER) AS last_year,
       CAST(count(*) AS INTEGER) AS years_present,
       CAST(max(year(year)) - min(year(year)) + 1 - count(*) AS INTEGER) AS years_missing
FROM yearly_sales GROUP BY prod_descr"""

YEARLY_SALES_GAP_FILLED = (
    f"WITH {_SALES_FACTS.strip()},{_YEARLY_SALES},"
    f"{_gap_filled('filled', 'yearly_sales', 'prod_descr', 'total_sales')} SELECT * FROM filled"
)

YEARLY_MATERIALS_GAP_FILLED = (
    f"WITH {_MATERIAL_FACTS.strip()},{_YEARLY_MATERIALS},"
    f"{_gap_filled('filled', 'yearly_materials', 'mat_id', 'total_materials_required')} SELECT * FROM filled"
)

# Drift baseline ----------------------------------------------------------------------

_SALES_DRIFT = (
    f"{_SALES_FACTS.strip()},{_YEARLY_SALES},{_gap_filled('filled', 'yearly_sales', 'prod_descr', 'total_sales')},"
    f"{_drift('fc', 'filled', 'prod_descr', 'total_sales', 5, 'forecast_timestamp', 'forecast_value')}"
)

SALES_DRIFT_FORECAST = f"WITH {_SALES_DRIFT} SELECT * FROM fc"

_MATERIAL_DRIFT = (
    f"{_MATERIAL_FACTS.strip()},{_YEARLY_MATERIALS},"
    f"{_gap_filled('filled', 'yearly_materials', 'mat_id', 'total_materials_required')},"
    f"{_drift('fc', 'filled', 'mat_id', 'total_materials_required', 5, 'year', 'total_materials_required')}"
)

MATERIAL_DRIFT_FORECAST = f"WITH {_MATERIAL_DRIFT} SELECT * FROM fc"

SALES_DRIFT_FORECAST_FOR_YEAR = (
    f"WITH {_SALES_FACTS.strip()},{_YEARLY_SALES},"
    f"{_gap_filled('filled', 'yearly_sales', 'prod_descr', 'total_sales')},"
    f"{_drift('fc', 'filled', 'prod_descr', 'total_sales', 4, 'forecast_timestamp', 'forecast_value')} "
    "SELECT * FROM fc WHERE year(forecast_timestamp) = 2026"
)

MATERIAL_DRIFT_FORECAST_BY_PRODUCT = f"""
WITH {_MATERIAL_DRIFT}
SELECT p.prod_descr, f.* FROM fc f JOIN (SELECT DISTINCT mat_id, prod_descr FROM material_facts) p ON f.mat_id = p.mat_id
ORDER BY p.prod_descr NULLS FIRST, f.mat_id, f.year"""

SALES_DRIFT_BACKTEST = f"""
WITH {_SALES_FACTS.strip()},{_YEARLY_SALES},{_gap_filled('filled', 'yearly_sales', 'prod_descr', 'total_sales')},
train AS (SELECT * FROM filled WHERE year < DATE '2023-01-01'),
{_drift('fc', 'train', 'prod_descr', 'total_sales', 1, 'forecast_timestamp', 'forecast_value').strip()},
actual AS (SELECT prod_descr, total_sales AS actual FROM filled WHERE year = DATE '2023-01-01' AND total_sales IS NOT NULL)
SELECT a.prod_descr, a.actual, f.forecast_value AS forecast, abs(a.actual - f.forecast_value) AS abs_error,
       a.actual >= f.prediction_interval_lower_bound AND a.actual <= f.prediction_interval_upper_bound AS inside
FROM fc f JOIN actual a ON f.prod_descr IS NOT DISTINCT FROM a.prod_descr
WHERE year(f.forecast_timestamp) = 2023"""

# Columns of the drift baseline alone; the models' numbers have no statement.
MATERIAL_NEEDS_BY_DRIFT = f"""
WITH {_MATERIAL_FACTS.strip()}, {_YEARLY_SALES}, {_YEARLY_MATERIALS},
sales_fc AS ({SALES_DRIFT_FORECAST}),
material_fc AS ({MATERIAL_DRIFT_FORECAST}),
units AS (SELECT prod_descr, sum(total_sales) AS units FROM yearly_sales GROUP BY ALL HAVING sum(total_sales) > 0),
rates AS (
    SELECT f.prod_descr, f.mat_id, sum(f.total_materials_required) / any_value(u.units) AS rate
    FROM material_facts f JOIN units u ON f.prod_descr IS NOT DISTINCT FROM u.prod_descr
    WHERE year(f.order_date) BETWEEN 2015 AND 2023 GROUP BY ALL
),
implied AS (
    SELECT r.mat_id, year(s.forecast_timestamp) AS y, sum(r.rate * s.forecast_value) AS need
    FROM rates r JOIN sales_fc s ON r.prod_descr IS NOT DISTINCT FROM s.prod_descr GROUP BY ALL
),
years AS (SELECT mat_id, max(year(year)) + h AS y FROM yearly_materials, range(1, 6) t(h) GROUP BY mat_id, h)
SELECT y.mat_id, make_date(y.y, 1, 1) AS year, i.need AS drift_implied_need,
       f.total_materials_required AS drift_forecast
FROM years y LEFT JOIN implied i USING (mat_id, y)
LEFT JOIN material_fc f ON f.mat_id = y.mat_id AND year(f.year) = y.y
"""
