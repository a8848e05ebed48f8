"""Reference SQL (DuckDB dialect) stating the expected results of queries, for tests.

Each constant is one query over views named after the landed tables
(``order_lines``, ``order_csv_records``, ``landing_files``).  They restate the
job's rules independently of the Spark code: typing by text shape, the winner
order of re-sent lines, title case, the star's dense keys and exact rounding.
Ratios are rounded with integer arithmetic because DuckDB divides decimals as
doubles.
"""

from __future__ import annotations

from orderlens.schema import RAW_COLUMNS

_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}"


def _int(c: str, t: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_INT}') THEN TRY_CAST(trim({c}, ' ') AS {t}) END"


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_DEC}') THEN TRY_CAST(trim({c}, ' ') AS DECIMAL(18,8)) END"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_DATE}') "
            f"THEN CAST(try_strptime(trim({c}, ' '), '%m/%d/%Y %H:%M') AS DATE) END")


def _title(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(trim({c}, ' '), "
            r"'([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'), lambda p: upper(p[1]) || lower(p[2:])), '') END")


def _ratio(num: str, den: str, places: int, factor: int = 1) -> str:
    """Integers num/den times factor, rounded half away from zero to ``places``."""
    scale = 10 ** places
    return (f"CASE WHEN {den} > 0 THEN CAST(sign({num}) * ((2 * abs(CAST({num} AS HUGEINT)) * {factor * scale} + {den})"
            f" // (2 * CAST({den} AS HUGEINT))) AS DECIMAL(38,0)) / {scale} END")


_TIE = ", ".join(f"{c} ASC NULLS LAST" for c in RAW_COLUMNS)

WINNING_ROWS = f"""
keyed AS (
  SELECT *, {_int('order_item_id')} AS _item
  FROM order_lines WHERE order_id IS NOT NULL AND order_id <> ''
),
winners AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _item ORDER BY shipping_date_dateorders DESC NULLS LAST,
      landed_at DESC NULLS LAST, source_file DESC NULLS LAST, {_TIE}) AS _rn
    FROM keyed) WHERE _rn = 1
)"""

SILVER_CTE = WINNING_ROWS + f""",
typed AS (
  SELECT {_int('order_id')} AS order_id, _item AS order_item_id, {_int('customer_id')} AS customer_id,
    {_int('product_card_id')} AS product_id, {_int('category_id')} AS category_id,
    {_date('order_date_dateorders')} AS order_date, {_date('shipping_date_dateorders')} AS shipping_date,
    {_dec('days_for_shipping_real')} AS days_ship_real, {_dec('days_for_shipment_scheduled')} AS days_ship_sched,
    {_int('late_delivery_risk', 'INTEGER')} AS late_delivery_risk,
    trim(delivery_status, ' ') AS delivery_status, trim(shipping_mode, ' ') AS shipping_mode,
    {_dec('sales')} AS sales, {_dec('order_item_total')} AS order_item_total,
    {_dec('order_item_quantity')} AS quantity, {_dec('order_item_discount')} AS discount,
    {_dec('order_profit_per_order')} AS profit, {_dec('order_item_product_price')} AS unit_price,
    {_title('customer_segment')} AS customer_segment, {_title('category_name')} AS category_name,
    trim(product_name, ' ') AS product_name, {_title('department_name')} AS department_name,
    upper(trim(market, ' ')) AS market, {_title('order_region')} AS order_region,
    {_title('order_country')} AS order_country, {_title('order_city')} AS order_city,
    trim(order_status, ' ') AS order_status
  FROM winners
),
silver AS (
  SELECT *,
    CAST(coalesce(greatest(datediff('day', order_date, shipping_date), 0), 0) AS INTEGER) AS delivery_days,
    coalesce(days_ship_real > days_ship_sched, false) AS is_late,
    CAST(CASE WHEN order_item_total > 0 THEN
      {_ratio('CAST(CAST(profit AS DECIMAL(38,8)) * 100000000 AS HUGEINT)', 'CAST(CAST(order_item_total AS DECIMAL(38,8)) * 100000000 AS HUGEINT)', 4)}
      ELSE 0 END AS DECIMAL(18,4)) AS profit_margin
  FROM typed WHERE order_date IS NOT NULL AND sales IS NOT NULL
)"""

STAR_CTE = SILVER_CTE + """,
dim_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS LAST, customer_segment ASC NULLS LAST) AS customer_key, *
  FROM (SELECT DISTINCT customer_id, customer_segment FROM silver)
),
dim_products AS (
  SELECT row_number() OVER (ORDER BY product_id ASC NULLS LAST, product_name ASC NULLS LAST,
    category_name ASC NULLS LAST, department_name ASC NULLS LAST) AS product_key, *
  FROM (SELECT DISTINCT product_id, product_name, category_name, department_name FROM silver)
),
dim_geography AS (
  SELECT row_number() OVER (ORDER BY market ASC NULLS LAST, order_region ASC NULLS LAST,
    order_country ASC NULLS LAST) AS geo_key, *
  FROM (SELECT DISTINCT market, order_region, order_country FROM silver)
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
    strftime(d, '%b') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week, strftime(d, '%a') AS day_name,
    isodow(d) IN (6, 7) AS is_weekend
  FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d FROM silver
        HAVING min(order_date) IS NOT NULL)
),
fact_sales AS (
  SELECT s.order_item_id, s.order_id, c.customer_key, p.product_key, g.geo_key,
    CAST(strftime(s.order_date, '%Y%m%d') AS INTEGER) AS date_key,
    s.quantity, s.sales, s.order_item_total, s.discount, s.profit, s.profit_margin, s.delivery_days,
    s.days_ship_real, s.days_ship_sched, s.late_delivery_risk, s.is_late, s.delivery_status, s.shipping_mode
  FROM silver s
  LEFT JOIN dim_customers c ON s.customer_id = c.customer_id AND s.customer_segment = c.customer_segment
  LEFT JOIN dim_products p ON s.product_id = p.product_id AND s.product_name = p.product_name
  LEFT JOIN dim_geography g ON s.market = g.market AND s.order_region = g.order_region
    AND s.order_country = g.order_country
)"""

DEDUP_LATEST_SQL = "WITH " + WINNING_ROWS + "\nSELECT * EXCLUDE (_item) FROM winners"

SILVER_ORDERS_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM silver"

DIM_CUSTOMERS_SQL = "WITH " + STAR_CTE + "\nSELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = "WITH " + STAR_CTE + "\nSELECT * FROM dim_products"
DIM_GEOGRAPHY_SQL = "WITH " + STAR_CTE + "\nSELECT * FROM dim_geography"
DIM_DATE_SQL = "WITH " + STAR_CTE + "\nSELECT * FROM dim_date"
FACT_SALES_SQL = "WITH " + STAR_CTE + "\nSELECT * FROM fact_sales"

REGION_ON_TIME_SQL = "WITH " + STAR_CTE + f"""
SELECT g.order_region, count(*) AS orders,
  CAST({_ratio('count(*) FILTER (WHERE NOT f.is_late)', 'count(*)', 1, 100)} AS DECIMAL(10,1)) AS on_time_pct,
  CAST({_ratio('sum(f.late_delivery_risk)', 'count(f.late_delivery_risk)', 1, 100)} AS DECIMAL(10,1)) AS late_risk_pct
FROM fact_sales f JOIN dim_geography g ON f.geo_key = g.geo_key
GROUP BY g.order_region ORDER BY on_time_pct ASC NULLS LAST, g.order_region ASC NULLS LAST"""

REGION_REVENUE_SQL = "WITH " + STAR_CTE + f"""
SELECT g.order_region, CAST(round(sum(f.sales), 0) AS DECIMAL(21,0)) AS total_sales,
  CAST(round(sum(f.profit), 0) AS DECIMAL(21,0)) AS total_profit,
  CAST({_ratio('CAST(CAST(sum(f.profit_margin) AS DECIMAL(38,4)) * 10000 AS HUGEINT)', 'count(f.profit_margin) * 10000', 1, 100)}
    AS DECIMAL(10,1)) AS avg_margin_pct
FROM fact_sales f JOIN dim_geography g ON f.geo_key = g.geo_key
GROUP BY g.order_region ORDER BY total_sales DESC NULLS LAST, g.order_region ASC NULLS LAST"""

SEGMENT_VALUE_SQL = "WITH " + STAR_CTE + f"""
SELECT c.customer_segment, count(DISTINCT f.order_id) AS orders,
  CAST(round(sum(f.sales), 0) AS DECIMAL(21,0)) AS total_sales,
  CAST({_ratio('CAST(CAST(sum(f.sales) AS DECIMAL(38,8)) * 100000000 AS HUGEINT)', 'count(DISTINCT f.order_id) * 100000000', 2)}
    AS DECIMAL(20,2)) AS avg_order_value
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_segment ORDER BY total_sales DESC NULLS LAST"""

MONTHLY_SALES_SQL = "WITH " + STAR_CTE + """
SELECT d.year, d.month, d.month_name, CAST(round(sum(f.sales), 0) AS DECIMAL(21,0)) AS monthly_sales
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month, d.month_name ORDER BY d.year, d.month"""

SHIPPING_MODE_LATENESS_SQL = "WITH " + STAR_CTE + f"""
SELECT shipping_mode, count(*) AS orders,
  CAST({_ratio('sum(delivery_days)', 'count(delivery_days)', 1)} AS DECIMAL(10,1)) AS avg_delivery_days,
  CAST({_ratio('count(*) FILTER (WHERE is_late)', 'count(*)', 1, 100)} AS DECIMAL(10,1)) AS late_pct
FROM fact_sales GROUP BY shipping_mode ORDER BY late_pct DESC NULLS LAST, shipping_mode ASC NULLS LAST"""

TOP_PRODUCTS_SQL = "WITH " + STAR_CTE + """
SELECT p.product_name, p.category_name, CAST(round(sum(f.profit), 0) AS DECIMAL(21,0)) AS total_profit,
  CAST(sum(f.quantity) AS DECIMAL(28,8)) AS units
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_name, p.category_name
ORDER BY total_profit DESC NULLS LAST, p.product_name ASC NULLS LAST, p.category_name ASC NULLS LAST LIMIT 10"""

ON_TIME_RATE_SQL = "WITH " + STAR_CTE + """
SELECT g.order_region, coalesce(count(*) FILTER (WHERE NOT f.is_late) / count(*), 0.0) AS value
FROM fact_sales f LEFT JOIN dim_geography g ON f.geo_key = g.geo_key GROUP BY g.order_region"""

TOTAL_ORDERS_SQL = "WITH " + STAR_CTE + """
SELECT g.market, count(DISTINCT f.order_id) AS value
FROM fact_sales f LEFT JOIN dim_geography g ON f.geo_key = g.geo_key GROUP BY g.market"""

TOTAL_PROFIT_SQL = "WITH " + STAR_CTE + """
SELECT p.category_name, CAST(sum(f.profit) AS DECIMAL(28,8)) AS value
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category_name"""

SALES_LAST_MONTH_SQL = "WITH " + STAR_CTE + """,
months AS (SELECT DISTINCT year, month FROM dim_date),
totals AS (SELECT d.year, d.month, sum(f.sales) AS s FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
           GROUP BY d.year, d.month)
SELECT m.year, m.month, CAST(lag(t.s) OVER (ORDER BY m.year, m.month) AS DECIMAL(28,8)) AS value
FROM months m LEFT JOIN totals t USING (year, month) ORDER BY m.year, m.month"""

TYPING_ERRORS_SQL = f"""
WITH keyed AS (SELECT * FROM order_lines WHERE order_id IS NOT NULL AND order_id <> ''),
cells AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{src}' AS column_name, {src} AS raw_value, {expr} IS NULL AND trim({src}, ' ') <> '' AS bad FROM keyed"
    for src, expr in [
        ("order_id", _int("order_id")), ("order_item_id", _int("order_item_id")),
        ("customer_id", _int("customer_id")), ("product_card_id", _int("product_card_id")),
        ("category_id", _int("category_id")), ("late_delivery_risk", _int("late_delivery_risk", "INTEGER")),
        ("days_for_shipping_real", _dec("days_for_shipping_real")),
        ("days_for_shipment_scheduled", _dec("days_for_shipment_scheduled")),
        ("sales", _dec("sales")), ("order_item_total", _dec("order_item_total")),
        ("order_item_quantity", _dec("order_item_quantity")), ("order_item_discount", _dec("order_item_discount")),
        ("order_profit_per_order", _dec("order_profit_per_order")),
        ("order_item_product_price", _dec("order_item_product_price")),
        ("order_date_dateorders", _date("order_date_dateorders")),
        ("shipping_date_dateorders", _date("shipping_date_dateorders")),
    ]
) + """
)
SELECT column_name, count(*) FILTER (WHERE bad) AS bad_values,
  count(DISTINCT raw_value) FILTER (WHERE bad) AS distinct_bad
FROM cells GROUP BY column_name"""

PROFILE_DUPLICATE_KEYS_SQL = """
SELECT 'order_item_id' AS key_column, count(*) - count(DISTINCT order_item_id)
  - CASE WHEN count(*) > count(order_item_id) THEN 1 ELSE 0 END AS duplicates FROM order_lines
UNION ALL
SELECT 'order_id', count(*) - count(DISTINCT order_id)
  - CASE WHEN count(*) > count(order_id) THEN 1 ELSE 0 END FROM order_lines"""

MANIFEST_RECONCILIATION_SQL = """
WITH declared AS (
  SELECT source_file, max(declared_rows) AS declared_rows FROM (
    SELECT *, max(landed_at) OVER (PARTITION BY source_file) AS latest FROM landing_files)
  WHERE landed_at = latest GROUP BY source_file
),
arrived AS (
  SELECT source_file, sum(n) AS arrived_rows FROM (
    SELECT source_file, count(*) AS n FROM order_lines GROUP BY source_file
    UNION ALL
    SELECT source_file, count(*) FROM order_csv_records
    WHERE record_no <> 0 AND NOT regexp_full_match(record_text, '\\s*') GROUP BY source_file)
  GROUP BY source_file
),
files AS (
  SELECT source_file FROM landing_files UNION SELECT source_file FROM order_lines
  UNION SELECT source_file FROM order_csv_records
)
SELECT f.source_file, d.declared_rows, CAST(coalesce(a.arrived_rows, 0) AS BIGINT) AS arrived_rows,
  CASE WHEN f.source_file NOT IN (SELECT source_file FROM landing_files) THEN 'unannounced'
       WHEN coalesce(a.arrived_rows, 0) = 0 THEN 'missing'
       WHEN d.declared_rows IS NULL THEN 'unknown'
       WHEN a.arrived_rows = d.declared_rows THEN 'ok'
       WHEN a.arrived_rows < d.declared_rows THEN 'short'
       ELSE 'extra' END AS status
FROM files f LEFT JOIN declared d USING (source_file) LEFT JOIN arrived a USING (source_file)"""


# --- cleaning steps over every landed line ---------------------------------------------------

DROP_KEYLESS_ROWS_SQL = "SELECT * FROM order_lines WHERE order_id IS NOT NULL AND order_id <> ''"

REQUIRE_FIELDS_SQL = f"""
SELECT * FROM order_lines
WHERE ({_date('order_date_dateorders')}) IS NOT NULL AND ({_dec('sales')}) IS NOT NULL"""

CAST_COLUMNS_SQL = f"""
SELECT order_item_id AS item_text, {_int('order_id')} AS order_id, {_int('order_item_id')} AS order_item_id,
  {_int('customer_id')} AS customer_id, {_int('product_card_id')} AS product_id, {_int('category_id')} AS category_id,
  {_int('late_delivery_risk', 'INTEGER')} AS late_delivery_risk,
  {_dec('days_for_shipping_real')} AS days_ship_real, {_dec('days_for_shipment_scheduled')} AS days_ship_sched,
  {_dec('sales')} AS sales, {_dec('order_item_total')} AS order_item_total, {_dec('order_item_quantity')} AS quantity,
  {_dec('order_item_discount')} AS discount, {_dec('order_profit_per_order')} AS profit,
  {_dec('order_item_product_price')} AS unit_price
FROM order_lines"""

PARSE_DATES_SQL = f"""
SELECT order_item_id AS item_text, {_date('order_date_dateorders')} AS order_date,
  {_date('shipping_date_dateorders')} AS shipping_date
FROM order_lines"""

DELIVERY_DAYS_SQL = f"""
SELECT *, CAST(coalesce(greatest(datediff('day', order_date, shipping_date), 0), 0) AS INTEGER) AS delivery_days
FROM ({PARSE_DATES_SQL})"""

LATE_FLAG_SQL = f"""
SELECT *, coalesce(days_ship_real > days_ship_sched, false) AS is_late FROM (
  SELECT order_item_id AS item_text, {_dec('days_for_shipping_real')} AS days_ship_real,
    {_dec('days_for_shipment_scheduled')} AS days_ship_sched FROM order_lines)"""

LINE_MARGIN_SQL = f"""
SELECT item_text, profit, order_item_total,
  CAST(CASE WHEN order_item_total > 0 THEN
    {_ratio('CAST(CAST(profit AS DECIMAL(38,8)) * 100000000 AS HUGEINT)', 'CAST(CAST(order_item_total AS DECIMAL(38,8)) * 100000000 AS HUGEINT)', 4)}
    ELSE 0 END AS DECIMAL(18,4)) AS profit_margin
FROM (SELECT order_item_id AS item_text, {_dec('order_profit_per_order')} AS profit,
        {_dec('order_item_total')} AS order_item_total FROM order_lines)"""

HARMONIZE_TEXT_SQL = f"""
SELECT order_item_id AS item_text, trim(delivery_status, ' ') AS delivery_status,
  trim(shipping_mode, ' ') AS shipping_mode, {_title('customer_segment')} AS customer_segment,
  {_title('category_name')} AS category_name, trim(product_name, ' ') AS product_name,
  {_title('department_name')} AS department_name, upper(trim(market, ' ')) AS market,
  {_title('order_region')} AS order_region, {_title('order_country')} AS order_country,
  {_title('order_city')} AS order_city, trim(order_status, ' ') AS order_status
FROM order_lines"""

# --- profiles ------------------------------------------------------------------------------------

PROFILE_SHAPE_SQL = "SELECT count(*) AS n_rows, 55 AS n_columns FROM order_lines"



def _cells(columns) -> str:
    """Long form (column_name, v) of the landed lines, one SELECT per column."""
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS v FROM order_lines" for c in columns)


PROFILE_NULLS_SQL = f"""
WITH cells AS ({_cells([*RAW_COLUMNS, "source_file", "landed_at"])}),
per_col AS (SELECT column_name, count(*) FILTER (WHERE v IS NULL OR v = '') AS nulls FROM cells GROUP BY column_name)
SELECT column_name, nulls,
  CAST({_ratio('nulls', '(SELECT count(*) FROM order_lines)', 2, 100)} AS DOUBLE) AS null_pct
FROM per_col WHERE nulls > 0 ORDER BY nulls DESC, column_name LIMIT 15"""

PROFILE_TYPES_SQL = f"""
WITH cells AS ({_cells(RAW_COLUMNS)}),
flagged AS (
  SELECT column_name, v IS NULL OR v IN ('', 'nan', 'NaN', 'NULL', 'null', 'NA', 'N/A') AS missing,
    coalesce(regexp_full_match(v, '{_INT}') AND TRY_CAST(v AS BIGINT) IS NOT NULL, false) AS is_int,
    coalesce(regexp_full_match(v, '{_DEC}'), false) AS is_num
  FROM cells)
SELECT column_name,
  CASE WHEN count(*) FILTER (WHERE missing) = 0 AND count(*) FILTER (WHERE NOT is_int) = 0 THEN 'long'
       WHEN count(*) FILTER (WHERE NOT missing AND NOT is_num) = 0 THEN 'double' ELSE 'string' END AS inferred_type
FROM flagged GROUP BY column_name"""

NORMALIZE_HEADERS_SQL = r"""
WITH headers AS (
  SELECT header_text AS header FROM landing_files WHERE header_text IS NOT NULL
  UNION ALL SELECT record_text FROM order_csv_records WHERE record_no = 0
),
numbered AS (SELECT row_number() OVER () AS hid, header FROM headers),
cells AS (
  SELECT hid, generate_subscripts(string_split(header, ','), 1) AS position,
    unnest(string_split(header, ',')) AS raw_name FROM numbered
),
named AS (
  SELECT *, lower(regexp_replace(regexp_replace(raw_name, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'))
    AS column_name FROM cells
),
clash AS (SELECT *, count(*) OVER (PARTITION BY hid, column_name) > 1 AS c FROM named)
SELECT CAST(position AS INTEGER) AS position, raw_name, any_value(column_name) AS column_name,
  count(*) AS n_headers, bool_or(c) AS collides
FROM clash GROUP BY position, raw_name"""

# --- quality -------------------------------------------------------------------------------------

SILVER_SUMMARY_SQL = "WITH " + SILVER_CTE + f"""
SELECT count(*) AS n_rows, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  CAST({_ratio('count(*) FILTER (WHERE is_late)', 'count(*)', 1, 100)} AS DECIMAL(10,1)) AS late_pct,
  CAST({_ratio('CAST(CAST(sum(profit_margin) AS DECIMAL(38,4)) * 10000 AS HUGEINT)', 'count(profit_margin) * 10000', 1, 100)}
    AS DECIMAL(10,1)) AS avg_margin_pct,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customers, count(*) FILTER (WHERE sales IS NULL) AS null_sales,
  count(DISTINCT order_id) AS distinct_orders, count(DISTINCT customer_id) AS distinct_customers,
  count(DISTINCT product_id) AS distinct_products
FROM silver"""

ROW_RECONCILIATION_SQL = "WITH " + STAR_CTE + """
SELECT 'bronze' AS layer, (SELECT count(*) FROM order_lines) AS n_rows, CAST(NULL AS BIGINT) AS removed
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver),
  (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM silver)
UNION ALL SELECT 'fact', (SELECT count(*) FROM fact_sales),
  (SELECT count(*) FROM silver) - (SELECT count(*) FROM fact_sales)"""

STATUS_DISTRIBUTION_SQL = "WITH " + SILVER_CTE + """
SELECT delivery_status AS value, count(*) AS n FROM silver GROUP BY delivery_status"""

PRIMARY_KEY_CHECK_SQL = "WITH " + STAR_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column,
  (SELECT count(*) FROM {t} WHERE {k} IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1))
    AS duplicate_keys"""
    for t, k in [("dim_customers", "customer_key"), ("dim_products", "product_key"), ("dim_geography", "geo_key"),
                 ("dim_date", "date_key"), ("fact_sales", "order_item_id")]
)

ORPHAN_KEY_CHECK_SQL = "WITH " + STAR_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dimension, (SELECT count(*) FROM fact_sales f
  WHERE f.{k} IS NULL OR f.{k} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL)) AS orphans"""
    for d, k in [("dim_customers", "customer_key"), ("dim_products", "product_key"), ("dim_geography", "geo_key"),
                 ("dim_date", "date_key")]
)

CALENDAR_COVERAGE_SQL = "WITH " + STAR_CTE + """
SELECT count(*) AS days, count(DISTINCT full_date) AS distinct_days,
  coalesce(datediff('day', min(full_date), max(full_date)) + 1, 0) AS expected_days FROM dim_date"""

STAR_SLICE_SQL = "WITH " + STAR_CTE + """
SELECT f.order_item_id, g.market, g.order_region, p.category_name, f.sales, f.profit
FROM fact_sales f JOIN dim_geography g ON f.geo_key = g.geo_key JOIN dim_products p ON f.product_key = p.product_key
WHERE g.market = 'EUROPE'"""

# --- analysis ------------------------------------------------------------------------------------

CATEGORY_PROFIT_SQL = "WITH " + STAR_CTE + """
SELECT category_name, total_profit, CAST(rank() OVER (ORDER BY total_profit DESC NULLS LAST) AS INTEGER) AS profit_rank
FROM (SELECT p.category_name, CAST(sum(f.profit) AS DECIMAL(28,8)) AS total_profit
      FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category_name)"""

REVENUE_CONCENTRATION_SQL = "WITH " + STAR_CTE + """
SELECT order_region, sales,
  CASE WHEN sum(sales) OVER () <> 0 THEN CAST(sales AS DOUBLE) / CAST(sum(sales) OVER () AS DOUBLE) END AS share,
  CASE WHEN sum(sales) OVER () <> 0 THEN CAST(sum(sales) OVER (ORDER BY sales DESC NULLS LAST,
    order_region ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
    / CAST(sum(sales) OVER () AS DOUBLE) END AS cumulative_share
FROM (SELECT g.order_region, CAST(sum(f.sales) AS DECIMAL(28,8)) AS sales
      FROM fact_sales f JOIN dim_geography g ON f.geo_key = g.geo_key GROUP BY g.order_region)"""

MARGIN_SPREAD_SQL = f"""
SELECT min(avg_margin_pct) AS lowest, max(avg_margin_pct) AS highest,
  CAST(max(avg_margin_pct) - min(avg_margin_pct) AS DECIMAL(10,1)) AS spread
FROM ({REGION_REVENUE_SQL})"""

MONTHLY_MOVING_AVG_SQL = "WITH " + STAR_CTE + f""",
m AS (SELECT d.year, d.month, sum(f.sales) AS s FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
      GROUP BY d.year, d.month),
w AS (SELECT year, month, s,
        sum(s) OVER (ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ws,
        count(s) OVER (ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS wn FROM m)
SELECT year, month, CAST(round(s, 0) AS DECIMAL(21,0)) AS sales,
  CAST({_ratio('CAST(CAST(ws AS DECIMAL(38,8)) * 100000000 AS HUGEINT)', 'wn * 100000000', 0)} AS DECIMAL(21,0))
    AS sales_3mo_avg
FROM w ORDER BY year, month"""

TOP_PRODUCT_LEAD_SQL = "WITH " + STAR_CTE + """,
pairs AS (SELECT p.product_name, p.category_name, sum(f.profit) AS profit
          FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
          GROUP BY p.product_name, p.category_name),
ranked AS (SELECT *, row_number() OVER (ORDER BY round(profit, 0) DESC NULLS LAST, product_name ASC NULLS LAST,
             category_name ASC NULLS LAST) AS r FROM pairs)
SELECT max(product_name) FILTER (WHERE r = 1) AS product_name, max(category_name) FILTER (WHERE r = 1) AS category_name,
  CAST(max(profit) FILTER (WHERE r = 1) AS DECIMAL(28,8)) AS top_profit,
  CAST(max(profit) FILTER (WHERE r = 2) AS DECIMAL(28,8)) AS second_profit,
  CAST(max(profit) FILTER (WHERE r = 3) AS DECIMAL(28,8)) AS third_profit,
  CASE WHEN max(profit) FILTER (WHERE r = 2) <> 0 THEN CAST(max(profit) FILTER (WHERE r = 1) AS DOUBLE)
    / CAST(max(profit) FILTER (WHERE r = 2) AS DOUBLE) END AS lead_vs_second,
  CASE WHEN max(profit) FILTER (WHERE r = 2) + max(profit) FILTER (WHERE r = 3) <> 0
    THEN CAST(max(profit) FILTER (WHERE r = 1) AS DOUBLE) / CAST(max(profit) FILTER (WHERE r = 2)
      + max(profit) FILTER (WHERE r = 3) AS DOUBLE) END AS lead_vs_next_two
FROM ranked WHERE r <= 3"""

# --- measures ------------------------------------------------------------------------------------

_BY_REGION = "FROM fact_sales f LEFT JOIN dim_geography g ON f.geo_key = g.geo_key GROUP BY g.order_region"

TOTAL_SALES_SQL = "WITH " + STAR_CTE + f"\nSELECT g.order_region, CAST(sum(f.sales) AS DECIMAL(28,8)) AS value {_BY_REGION}"
PROFIT_MARGIN_RATIO_SQL = "WITH " + STAR_CTE + f"""
SELECT g.order_region, CASE WHEN sum(f.sales) <> 0 THEN CAST(sum(f.profit) AS DOUBLE) / CAST(sum(f.sales) AS DOUBLE)
  END AS value {_BY_REGION}"""
ON_TIME_ORDERS_SQL = "WITH " + STAR_CTE + f"""
SELECT g.order_region, count(*) FILTER (WHERE NOT f.is_late) AS value {_BY_REGION}"""
LATE_ORDERS_SQL = "WITH " + STAR_CTE + f"""
SELECT g.order_region, count(*) FILTER (WHERE f.is_late) AS value {_BY_REGION}"""
LATE_RATE_SQL = "WITH " + STAR_CTE + f"""
SELECT g.order_region, 1.0 - count(*) FILTER (WHERE NOT f.is_late) / count(*) AS value {_BY_REGION}"""
LATE_RISK_RATE_SQL = "WITH " + STAR_CTE + f"""
SELECT g.order_region, avg(f.late_delivery_risk) AS value {_BY_REGION}"""
AVG_DELIVERY_DAYS_SQL = "WITH " + STAR_CTE + f"""
SELECT g.order_region, avg(f.delivery_days) AS value {_BY_REGION}"""
ON_TIME_STATUS_SQL = "WITH " + STAR_CTE + f""",
r AS (SELECT g.order_region, count(*) FILTER (WHERE NOT f.is_late) / count(*) AS on_time_rate {_BY_REGION})
SELECT order_region, on_time_rate, CASE WHEN on_time_rate < 0.90 THEN '#D64550'
  WHEN on_time_rate < 0.95 THEN '#E9C46A' ELSE '#2A9D8F' END AS status FROM r"""
WORST_REGION_FLAG_SQL = "WITH " + STAR_CTE + f""",
r AS (SELECT g.order_region, count(DISTINCT f.order_id) AS orders,
        count(*) FILTER (WHERE NOT f.is_late) / count(*) AS on_time_rate {_BY_REGION})
SELECT order_region, orders, on_time_rate,
  CASE WHEN on_time_rate = (SELECT min(on_time_rate) FROM r WHERE orders > 100) THEN 1 ELSE 0 END AS flag FROM r"""
TOTAL_UNITS_SQL = "WITH " + STAR_CTE + """
SELECT shipping_mode, CAST(sum(quantity) AS DECIMAL(28,8)) AS value FROM fact_sales GROUP BY shipping_mode"""
AVG_ORDER_VALUE_SQL = "WITH " + STAR_CTE + """
SELECT c.customer_segment, CASE WHEN count(DISTINCT f.order_id) > 0 THEN CAST(sum(f.sales) AS DOUBLE)
  / count(DISTINCT f.order_id) END AS value
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY c.customer_segment"""
MEASURES_BY_SQL = "WITH " + STAR_CTE + """,
lines AS (SELECT f.*, g.market FROM fact_sales f LEFT JOIN dim_geography g ON f.geo_key = g.geo_key)
SELECT market, false AS is_total, CAST(sum(sales) AS DECIMAL(28,8)) AS total_sales,
  count(DISTINCT order_id) AS total_orders,
  CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END AS profit_margin_ratio,
  count(*) FILTER (WHERE NOT is_late) / count(*) AS on_time_rate
FROM lines GROUP BY market
UNION ALL
SELECT NULL, true, CAST(sum(sales) AS DECIMAL(28,8)), count(DISTINCT order_id),
  CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END,
  count(*) FILTER (WHERE NOT is_late) / count(*)
FROM lines"""

# --- time intelligence ---------------------------------------------------------------------------

_MONTHS = """,
months AS (SELECT year, month, max(full_date) AS anchor FROM dim_date GROUP BY year, month),
totals AS (SELECT d.year, d.month, sum(f.sales) AS s FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
           GROUP BY d.year, d.month),
spine AS (SELECT m.*, t.s FROM months m LEFT JOIN totals t USING (year, month))"""

SALES_YTD_SQL = "WITH " + STAR_CTE + _MONTHS + """
SELECT year, month, CAST(sum(s) OVER (PARTITION BY year ORDER BY month) AS DECIMAL(28,8)) AS value FROM spine"""

SALES_MOM_SQL = "WITH " + STAR_CTE + _MONTHS + """,
prev AS (SELECT year, month, coalesce(s, 0) AS cur, lag(s) OVER (ORDER BY year, month) AS p FROM spine)
SELECT year, month, CASE WHEN p IS NOT NULL AND p <> 0 THEN CAST(cur - p AS DOUBLE) / CAST(p AS DOUBLE) END AS value
FROM prev"""

SALES_ROLLING_DAILY_AVG_SQL = "WITH " + STAR_CTE + _MONTHS + """,
daily AS (SELECT date_key, sum(sales) AS ds FROM fact_sales GROUP BY date_key),
days AS (SELECT d.full_date, x.ds FROM dim_date d JOIN daily x USING (date_key)),
windows AS (SELECT year, month, anchor,
  CASE WHEN anchor = last_day(anchor) THEN last_day(anchor - INTERVAL 3 MONTH)
       ELSE CAST(anchor - INTERVAL 3 MONTH AS DATE) END AS start_excl FROM months)
SELECT w.year, w.month, CAST(sum(d.ds) AS DOUBLE) / count(d.ds) AS value
FROM windows w LEFT JOIN days d ON d.full_date > w.start_excl AND d.full_date <= w.anchor
GROUP BY w.year, w.month"""

# --- dashboard pages -----------------------------------------------------------------------------

EXECUTIVE_PAGE_SQL = "WITH " + STAR_CTE + """
SELECT CAST(sum(sales) AS DECIMAL(28,8)) AS total_sales, CAST(sum(profit) AS DECIMAL(28,8)) AS total_profit,
  CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END AS profit_margin_ratio,
  count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS DECIMAL(28,8)) AS total_units,
  CASE WHEN count(DISTINCT order_id) > 0 THEN CAST(sum(sales) AS DOUBLE) / count(DISTINCT order_id) END
    AS avg_order_value
FROM fact_sales"""

DELIVERY_PAGE_SQL = "WITH " + STAR_CTE + """,
r AS (SELECT g.order_region, count(*) AS lines, count(DISTINCT f.order_id) AS orders,
        count(*) FILTER (WHERE NOT f.is_late) / count(*) AS on_time_rate, avg(f.delivery_days) AS avg_delivery_days
      FROM fact_sales f JOIN dim_geography g ON f.geo_key = g.geo_key GROUP BY g.order_region)
SELECT order_region, lines, orders, on_time_rate, 1 - on_time_rate AS late_rate, avg_delivery_days,
  CASE WHEN on_time_rate < 0.90 THEN '#D64550' WHEN on_time_rate < 0.95 THEN '#E9C46A' ELSE '#2A9D8F' END
    AS on_time_status,
  CASE WHEN on_time_rate = (SELECT min(on_time_rate) FROM r WHERE orders > 100) THEN 1 ELSE 0 END
    AS worst_region_flag
FROM r"""

CUSTOMER_PRODUCT_PAGE_SQL = "WITH " + STAR_CTE + """
SELECT c.customer_segment, p.category_name, count(DISTINCT f.order_id) AS orders,
  CAST(sum(f.sales) AS DECIMAL(28,8)) AS total_sales, CAST(sum(f.profit) AS DECIMAL(28,8)) AS total_profit,
  CAST(sum(f.quantity) AS DECIMAL(28,8)) AS units,
  CASE WHEN count(DISTINCT f.order_id) > 0 THEN CAST(sum(f.sales) AS DOUBLE) / count(DISTINCT f.order_id) END
    AS avg_order_value
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
  JOIN dim_products p ON f.product_key = p.product_key
GROUP BY c.customer_segment, p.category_name"""

REGION_MONTH_ON_TIME_SQL = "WITH " + STAR_CTE + """,
r AS (SELECT g.order_region, d.year, d.month, count(*) AS lines,
        count(*) FILTER (WHERE NOT f.is_late) / count(*) AS on_time_rate
      FROM fact_sales f JOIN dim_geography g ON f.geo_key = g.geo_key JOIN dim_date d ON f.date_key = d.date_key
      GROUP BY g.order_region, d.year, d.month)
SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY on_time_rate) AS INTEGER) AS worst_rank FROM r"""

CUSTOMER_REPEAT_RATE_SQL = "WITH " + STAR_CTE + """,
pc AS (SELECT c.customer_segment, c.customer_id, count(DISTINCT f.order_id) AS orders
       FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
       WHERE c.customer_id IS NOT NULL GROUP BY c.customer_segment, c.customer_id)
SELECT customer_segment, count(*) AS customers, count(*) FILTER (WHERE orders > 1) AS repeat_customers,
  count(*) FILTER (WHERE orders > 1) / count(*) AS repeat_rate
FROM pc GROUP BY customer_segment"""

LATE_RATE_BY_WEEKDAY_SQL = "WITH " + STAR_CTE + """
SELECT d.day_name, f.shipping_mode, count(*) AS lines, count(*) FILTER (WHERE f.is_late) / count(*) AS late_rate
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.day_name, f.shipping_mode"""

SEGMENT_MONTH_VALUE_SQL = "WITH " + STAR_CTE + """
SELECT c.customer_segment, d.year, d.month, count(DISTINCT f.order_id) AS orders,
  CAST(sum(f.sales) AS DECIMAL(28,8)) AS sales,
  CASE WHEN count(DISTINCT f.order_id) > 0 THEN CAST(sum(f.sales) AS DOUBLE) / count(DISTINCT f.order_id) END
    AS avg_order_value
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key JOIN dim_date d ON f.date_key = d.date_key
GROUP BY c.customer_segment, d.year, d.month"""

DISCOUNT_MARGIN_BANDS_SQL = "WITH " + STAR_CTE + """,
rated AS (SELECT *, CASE WHEN sales > 0 THEN CAST(discount AS DOUBLE) / CAST(sales AS DOUBLE) END AS rate FROM fact_sales),
banded AS (SELECT *, CASE WHEN rate IS NULL THEN NULL WHEN rate < 0.05 THEN 0 WHEN rate < 0.10 THEN 1
  WHEN rate < 0.15 THEN 2 WHEN rate < 0.20 THEN 3 ELSE 4 END AS band FROM rated)
SELECT CASE band WHEN 0 THEN '< 0.05' WHEN 1 THEN '0.05 - 0.10' WHEN 2 THEN '0.10 - 0.15' WHEN 3 THEN '0.15 - 0.20'
  WHEN 4 THEN '>= 0.20' END AS discount_band, CAST(band AS INTEGER) AS band, count(*) AS lines,
  CAST(sum(sales) AS DECIMAL(28,8)) AS sales, avg(CAST(profit_margin AS DOUBLE)) AS mean_margin
FROM banded GROUP BY band"""

# --- measures by group over time, the caller's own measures, baskets ------------------------------

TIME_MEASURES_BY_SQL = "WITH " + STAR_CTE + _MONTHS + """,
lines AS (SELECT g.order_region AS r, d.full_date, f.sales FROM fact_sales f
  JOIN dim_date d USING (date_key) LEFT JOIN dim_geography g ON f.geo_key = g.geo_key),
days AS (SELECT r, full_date, sum(sales) AS ds FROM lines GROUP BY r, full_date),
group_months AS (SELECT r, year, month, anchor,
  CASE WHEN anchor = last_day(anchor) THEN last_day(anchor - INTERVAL 3 MONTH)
       ELSE CAST(anchor - INTERVAL 3 MONTH AS DATE) END AS start_excl FROM (SELECT DISTINCT r FROM lines), months),
summed AS (SELECT s.r, s.year, s.month,
    sum(ds) FILTER (WHERE year(full_date) = s.year AND month(full_date) = s.month) AS total,
    sum(ds) FILTER (WHERE year(full_date) = s.year AND month(full_date) <= s.month) AS ytd,
    sum(ds) FILTER (WHERE year(full_date) * 12 + month(full_date) = s.year * 12 + s.month - 1) AS last,
    sum(ds) FILTER (WHERE full_date > start_excl AND full_date <= anchor) AS rolling,
    count(ds) FILTER (WHERE full_date > start_excl AND full_date <= anchor) AS n
  FROM group_months s LEFT JOIN days d ON s.r IS NOT DISTINCT FROM d.r GROUP BY s.r, s.year, s.month)
SELECT r AS order_region, year, month, CAST(total AS DECIMAL(28,8)) AS total_sales, CAST(ytd AS DECIMAL(28,8)) AS sales_ytd,
  CAST(last AS DECIMAL(28,8)) AS sales_last_month,
  CASE WHEN last <> 0 THEN CAST(coalesce(total, 0) - last AS DOUBLE) / CAST(last AS DOUBLE) END AS sales_mom,
  CASE WHEN n > 0 THEN CAST(rolling AS DOUBLE) / n END AS sales_rolling_daily_avg
FROM summed"""

USER_DEFINED_MEASURES_SQL = "WITH " + STAR_CTE + """,
lines AS (SELECT p.department_name, f.* FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key),
groups AS (SELECT department_name, false AS is_total, * EXCLUDE (department_name) FROM lines
  UNION ALL SELECT NULL, true, * EXCLUDE (department_name) FROM lines)
SELECT department_name, is_total, CAST(coalesce(sum(sales) FILTER (WHERE is_late), 0) AS DECIMAL(28,8)) AS late_sales,
  CAST(coalesce(sum(sales) FILTER (WHERE is_late), 0) AS DOUBLE) / nullif(CAST(sum(sales) AS DOUBLE), 0) AS late_sales_share,
  CAST(sum(discount) AS DOUBLE) / nullif(CAST(sum(sales) AS DOUBLE), 0) AS discount_rate,
  CAST(sum(profit) AS DOUBLE) / nullif(CAST(sum(quantity) AS DOUBLE), 0) AS profit_per_unit
FROM groups GROUP BY department_name, is_total"""

BOUGHT_TOGETHER_SQL = "WITH " + SILVER_CTE + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM silver WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
  count(*) AS orders_together,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n x ON x.product_id = a.product_id JOIN n y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""

PROMISE_CALIBRATION_SQL = "WITH " + SILVER_CTE + """,
l AS (SELECT shipping_mode, order_region, days_ship_real - days_ship_sched AS late FROM silver
  WHERE days_ship_real IS NOT NULL AND days_ship_sched IS NOT NULL),
g AS (SELECT shipping_mode, order_region, false AS is_total, late FROM l UNION ALL SELECT shipping_mode, NULL, true, late FROM l)
SELECT shipping_mode, order_region, is_total, count(*) AS lines, avg(CASE WHEN late <= 0 THEN 1.0 ELSE 0.0 END) AS on_time_rate,
  CAST(ceil(list_sort(list(late))[CAST((count(*) * 19 + 19) // 20 AS BIGINT)]) AS BIGINT) AS extra_days
FROM g GROUP BY shipping_mode, order_region, is_total"""

CUSTOMER_VALUE_SCORES_SQL = "WITH " + SILVER_CTE + """,
c AS (SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(sales) AS DECIMAL(28,8)) AS total_sales,
  CAST(sum(profit) AS DECIMAL(28,8)) AS total_profit, max(order_date) AS last_order_date
  FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // (count(*) OVER ()) AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // (count(*) OVER ()) AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // (count(*) OVER ()) AS INTEGER) AS value_score
FROM c"""

CATEGORY_RETURN_RISK_SQL = "WITH " + STAR_CTE + """,
l AS (SELECT p.category_name AS c, g.market AS m, f.is_late, f.profit_margin FROM fact_sales f
  JOIN dim_products p ON f.product_key = p.product_key JOIN dim_geography g ON f.geo_key = g.geo_key),
k AS (SELECT c, m, count(*) AS lines, count(*) FILTER (WHERE is_late) AS late, CAST(sum(profit_margin) AS DOUBLE) / nullif(count(profit_margin), 0) AS margin FROM l GROUP BY c, m)
SELECT c AS category_name, m AS market, lines, late / lines AS late_share,
  (SELECT sum(o.late) / nullif(sum(o.lines), 0) FROM k o WHERE o.c IS NOT DISTINCT FROM k.c AND o.m IS DISTINCT FROM k.m) AS late_share_elsewhere,
  margin AS avg_margin
FROM k"""

ORDER_BASKET_SIZE_SQL = "WITH " + STAR_CTE + """
SELECT c.customer_segment, d.year, d.month, count(DISTINCT f.order_id) AS orders, count(*) AS lines,
  CAST(sum(f.quantity) AS DECIMAL(28,8)) AS units, count(*) / count(DISTINCT f.order_id) AS lines_per_order,
  CAST(sum(f.quantity) AS DOUBLE) / count(DISTINCT f.order_id) AS units_per_order
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key JOIN dim_date d ON f.date_key = d.date_key
WHERE f.order_id IS NOT NULL GROUP BY c.customer_segment, d.year, d.month"""

LATENESS_DEFINITIONS_SQL = "WITH " + SILVER_CTE + """,
l AS (SELECT *, CASE WHEN shipping_date IS NOT NULL THEN delivery_days > days_ship_sched END AS late_by_dates FROM silver),
g AS (SELECT shipping_mode, is_late, late_delivery_risk, delivery_status, late_by_dates, count(*) AS lines,
  count(DISTINCT order_id) AS orders FROM l GROUP BY ALL)
SELECT g.*, g.lines / (SELECT count(*) FROM l WHERE l.shipping_mode IS NOT DISTINCT FROM g.shipping_mode) AS mode_share FROM g"""

LATE_SHARE_DRIVERS_SQL = "WITH " + SILVER_CTE + """,
l AS (SELECT shipping_mode AS m, order_region AS r, year(order_date) AS y, is_late FROM silver WHERE year(order_date) IN (2016, 2017)),
t AS (SELECT count(*) FILTER (WHERE y = 2016) AS n0, count(*) FILTER (WHERE y = 2017) AS n1,
  avg(is_late::INT) FILTER (WHERE y = 2016) AS s0, avg(is_late::INT) FILTER (WHERE y = 2017) AS s1 FROM l),
g AS (SELECT m, r, count(*) FILTER (WHERE y = 2016) AS a, count(*) FILTER (WHERE y = 2017) AS b,
  avg(is_late::INT) FILTER (WHERE y = 2016) AS x, avg(is_late::INT) FILTER (WHERE y = 2017) AS z FROM l GROUP BY m, r)
SELECT m AS shipping_mode, r AS order_region, a AS lines_before, b AS lines_after, x AS late_share_before, z AS late_share_after,
  (coalesce(z, x) - coalesce(x, z)) * (a / nullif(n0, 0) + b / nullif(n1, 0)) / 2 AS performance_effect,
  (b / nullif(n1, 0) - a / nullif(n0, 0)) * ((coalesce(z, x) + coalesce(x, z)) / 2 - (s0 + s1) / 2) AS mix_effect
FROM g, t"""

STRUCTURAL_LATENESS_SQL = "WITH " + SILVER_CTE + """,
s AS (SELECT *, avg(is_late::INT) OVER (PARTITION BY shipping_mode) AS share, date_trunc('quarter', order_date) AS q FROM silver),
l AS (SELECT order_region AS r, order_country AS c, false AS t, order_id, is_late, share, q FROM s
  UNION ALL SELECT order_region, NULL, true, order_id, is_late, share, q FROM s),
w AS (SELECT r, c, t, q, count(*) FILTER (WHERE is_late) - sum(share) > 0.000001 AS worse FROM l GROUP BY r, c, t, q),
k AS (SELECT r, c, t, count(*) AS quarters, count(*) FILTER (WHERE worse) AS worse_quarters FROM w GROUP BY r, c, t),
g AS (SELECT r, c, t, count(DISTINCT order_id) AS orders, count(*) AS lines, count(*) FILTER (WHERE is_late) AS late, sum(share) AS expected
  FROM l GROUP BY r, c, t)
SELECT g.r AS order_region, g.c AS order_country, g.t AS is_total, orders, lines, late AS late_lines, expected AS expected_late_lines,
  late / nullif(expected, 0) AS late_ratio, quarters, worse_quarters
FROM g JOIN k ON g.r IS NOT DISTINCT FROM k.r AND g.c IS NOT DISTINCT FROM k.c AND g.t = k.t"""

SEGMENT_PRICE_RESPONSE_SQL = "WITH " + SILVER_CTE + """,
l AS (SELECT customer_segment AS s, product_id AS p, CAST(discount AS DOUBLE) / CAST(sales AS DOUBLE) AS x, CAST(quantity AS DOUBLE) AS y
  FROM silver WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL AND sales > 0),
d AS (SELECT s, p, CASE WHEN min(x) OVER k = max(x) OVER k THEN 0 ELSE x - avg(x) OVER k END AS dx, y - avg(y) OVER k AS dy
  FROM l WINDOW k AS (PARTITION BY s, p)),
b AS (SELECT s, count(*) AS n, count(DISTINCT p) AS products, sum(dx * dy) / nullif(sum(dx * dx), 0) AS response, sum(dx * dx) AS xx
  FROM d GROUP BY s),
e AS (SELECT d.s, sum((dy - response * dx) ** 2) AS left_over FROM d JOIN b ON d.s IS NOT DISTINCT FROM b.s GROUP BY d.s)
SELECT b.s AS customer_segment, n AS lines, products, response,
  CASE WHEN n - products - 1 >= 1 AND xx > 0 THEN sqrt(left_over / (n - products - 1) / xx) END AS std_error
FROM b JOIN e ON b.s IS NOT DISTINCT FROM e.s"""

_FIXED = {
    "order_id": "customer_id order_date shipping_mode order_status market order_region order_country order_city",
    "customer_id": "customer_segment",
    "product_id": "product_name category_name department_name",
    "category_id": "category_name",
    "order_region": "market",
}
_FIXED_VALUES = " UNION ALL ".join(
    f"SELECT '{i}' AS i, CAST({i} AS VARCHAR) AS k, '{a}' AS a, CAST({a} AS VARCHAR) AS v FROM silver WHERE {i} IS NOT NULL"
    for i, names in _FIXED.items()
    for a in names.split()
)

ATTRIBUTE_CONFLICTS_SQL = "WITH " + SILVER_CTE + f""",
n AS (SELECT i, k, a, v, count(*) AS n FROM ({_FIXED_VALUES}) GROUP BY i, k, a, v),
o AS (SELECT *, row_number() OVER w AS place, sum(n) OVER (PARTITION BY i, k, a) AS lines, count(*) OVER (PARTITION BY i, k, a) AS vs
  FROM n WINDOW w AS (PARTITION BY i, k, a ORDER BY n DESC, v ASC NULLS LAST))
SELECT i AS id_column, k AS id_value, a AS attribute, lines, vs AS distinct_values, v AS common_value, lines - n AS other_lines
FROM o WHERE place = 1 AND vs > 1"""

ORACLE_SQL: dict[str, str] = {
    "lateness_definitions": LATENESS_DEFINITIONS_SQL,
    "late_share_drivers": LATE_SHARE_DRIVERS_SQL,
    "structural_lateness": STRUCTURAL_LATENESS_SQL,
    "segment_price_response": SEGMENT_PRICE_RESPONSE_SQL,
    "attribute_conflicts": ATTRIBUTE_CONFLICTS_SQL,
    "category_return_risk": CATEGORY_RETURN_RISK_SQL,
    "order_basket_size": ORDER_BASKET_SIZE_SQL,
    "sla_calibration": PROMISE_CALIBRATION_SQL,
    "customer_value_scores": CUSTOMER_VALUE_SCORES_SQL,
    "time_measures_by": TIME_MEASURES_BY_SQL,
    "user_defined_measures": USER_DEFINED_MEASURES_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
    "dedup_latest": DEDUP_LATEST_SQL,
    "silver_orders": SILVER_ORDERS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_geography": DIM_GEOGRAPHY_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_sales": FACT_SALES_SQL,
    "region_on_time": REGION_ON_TIME_SQL,
    "region_revenue": REGION_REVENUE_SQL,
    "segment_value": SEGMENT_VALUE_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "shipping_mode_lateness": SHIPPING_MODE_LATENESS_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "on_time_rate": ON_TIME_RATE_SQL,
    "total_orders": TOTAL_ORDERS_SQL,
    "total_profit": TOTAL_PROFIT_SQL,
    "sales_last_month": SALES_LAST_MONTH_SQL,
    "typing_errors": TYPING_ERRORS_SQL,
    "profile_duplicate_keys": PROFILE_DUPLICATE_KEYS_SQL,
    "manifest_reconciliation": MANIFEST_RECONCILIATION_SQL,
    "drop_keyless_rows": DROP_KEYLESS_ROWS_SQL,
    "require_fields": REQUIRE_FIELDS_SQL,
    "cast_columns": CAST_COLUMNS_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "delivery_days": DELIVERY_DAYS_SQL,
    "late_flag": LATE_FLAG_SQL,
    "line_margin": LINE_MARGIN_SQL,
    "harmonize_text": HARMONIZE_TEXT_SQL,
    "profile_shape": PROFILE_SHAPE_SQL,
    "profile_nulls": PROFILE_NULLS_SQL,
    "profile_types": PROFILE_TYPES_SQL,
    "normalize_headers": NORMALIZE_HEADERS_SQL,
    "silver_summary": SILVER_SUMMARY_SQL,
    "row_reconciliation": ROW_RECONCILIATION_SQL,
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "primary_key_check": PRIMARY_KEY_CHECK_SQL,
    "orphan_key_check": ORPHAN_KEY_CHECK_SQL,
    "calendar_coverage": CALENDAR_COVERAGE_SQL,
    "star_slice": STAR_SLICE_SQL,
    "category_profit": CATEGORY_PROFIT_SQL,
    "revenue_concentration": REVENUE_CONCENTRATION_SQL,
    "margin_spread": MARGIN_SPREAD_SQL,
    "monthly_moving_avg": MONTHLY_MOVING_AVG_SQL,
    "top_product_lead": TOP_PRODUCT_LEAD_SQL,
    "total_sales": TOTAL_SALES_SQL,
    "profit_margin_ratio": PROFIT_MARGIN_RATIO_SQL,
    "on_time_orders": ON_TIME_ORDERS_SQL,
    "late_orders": LATE_ORDERS_SQL,
    "late_rate": LATE_RATE_SQL,
    "late_risk_rate": LATE_RISK_RATE_SQL,
    "avg_delivery_days": AVG_DELIVERY_DAYS_SQL,
    "on_time_status": ON_TIME_STATUS_SQL,
    "worst_region_flag": WORST_REGION_FLAG_SQL,
    "total_units": TOTAL_UNITS_SQL,
    "avg_order_value": AVG_ORDER_VALUE_SQL,
    "measures_by": MEASURES_BY_SQL,
    "sales_ytd": SALES_YTD_SQL,
    "sales_mom": SALES_MOM_SQL,
    "sales_rolling_daily_avg": SALES_ROLLING_DAILY_AVG_SQL,
    "executive_page": EXECUTIVE_PAGE_SQL,
    "delivery_page": DELIVERY_PAGE_SQL,
    "customer_product_page": CUSTOMER_PRODUCT_PAGE_SQL,
    "region_month_on_time": REGION_MONTH_ON_TIME_SQL,
    "customer_repeat_rate": CUSTOMER_REPEAT_RATE_SQL,
    "late_rate_by_weekday": LATE_RATE_BY_WEEKDAY_SQL,
    "segment_month_value": SEGMENT_MONTH_VALUE_SQL,
    "discount_margin_bands": DISCOUNT_MARGIN_BANDS_SQL,
}
