"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can
state, over the tables registered as views under their own names.  The
tests compare each job with its SQL; the jobs themselves never use it."""

from __future__ import annotations


def _number(col: str) -> str:
    """Number text to DOUBLE as the cleaning rules read it."""
    t = f"trim({col}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN coalesce(TRY_CAST({t} AS DOUBLE), CASE WHEN {t} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) "
        f"WHEN regexp_full_match(lower({t}), '[+]?(inf|infinity)') THEN 'inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '-(inf|infinity)') THEN '-inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN 'nan'::DOUBLE END)"
    )


_ISO = r"([0-9]{4})-([0-9]{2})-([0-9]{2})([ T]([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?"
_SLASH = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?"
_DASH = r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})( ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?"


def _date(col: str) -> str:
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"

    def g(p: str, i: int) -> str:
        return f"regexp_extract({s}, '^{p}$', {i})"

    def stamp(y, mo, d, h, mi, se) -> str:
        hh = f"coalesce(TRY_CAST(nullif({h}, '') AS INTEGER), 0)"
        mm = f"coalesce(TRY_CAST(nullif({mi}, '') AS INTEGER), 0)"
        ss = f"coalesce(TRY_CAST(nullif({se}, '') AS INTEGER), 0)"
        text = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {y}::INTEGER, {mo}::INTEGER, {d}::INTEGER, {hh}, {mm}, {ss})"
        return f"(CASE WHEN {hh} < 24 AND {mm} < 60 AND {ss} < 60 AND {mo}::INTEGER BETWEEN 1 AND 12 THEN TRY_CAST({text} AS TIMESTAMP) END)"

    def slash(p: str) -> str:
        a, b = f"{g(p, 1)}::INTEGER", f"{g(p, 2)}::INTEGER"
        return stamp(
            g(p, 3),
            f"(CASE WHEN {a} <= 12 THEN {a} ELSE {b} END)",
            f"(CASE WHEN {a} <= 12 THEN {b} ELSE {a} END)",
            g(p, 5),
            g(p, 6),
            g(p, 8),
        )

    return (
        f"(CASE WHEN regexp_full_match({s}, '{_ISO}') THEN {stamp(g(_ISO, 1), g(_ISO, 2), g(_ISO, 3), g(_ISO, 5), g(_ISO, 6), g(_ISO, 8))} "
        f"WHEN regexp_full_match({s}, '{_SLASH}') THEN {slash(_SLASH)} "
        f"WHEN regexp_full_match({s}, '{_DASH}') THEN {slash(_DASH)} END)"
    )


_COLS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, category, source_file"

# Distinct lines, typed, with their first rejection reason; then clean lines.
CLASSIFIED = f"""
distinct_lines AS (
  SELECT {_COLS}, count(*) AS copies FROM invoice_lines GROUP BY ALL
),
typed AS (
  SELECT *, {_number('quantity')} AS q, {_number('unit_price')} AS p,
         {_number('customer_id')} AS c, {_date('invoice_date')} AS ts
  FROM distinct_lines
),
classified AS (
  SELECT *, CASE
    WHEN c IS NULL OR NOT isfinite(c) THEN 'missing_customer_id'
    WHEN ts IS NULL THEN 'invalid_invoice_date'
    WHEN invoice_no IS NULL OR stock_code IS NULL THEN 'missing_invoice_or_product'
    WHEN q IS NULL OR NOT isfinite(q) OR p IS NULL OR NOT isfinite(p) OR NOT isfinite(q * p) THEN 'invalid_numeric'
    WHEN invoice_no LIKE 'C%' OR invoice_no LIKE 'c%' THEN 'cancelled'
    WHEN q <= 0 OR p <= 0 THEN 'nonpositive'
  END AS reject_reason
  FROM typed
),
clean AS (
  SELECT invoice_no, stock_code, description, q AS quantity, ts AS invoice_date, p AS unit_price,
         CAST(trunc(c) AS HUGEINT)::VARCHAR AS customer_id, country, category, source_file, q * p AS revenue
  FROM classified WHERE reject_reason IS NULL
)"""

FEATURES = """,
snap AS (SELECT max(invoice_date) + INTERVAL 24 HOUR AS s FROM clean),
features AS (
  SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
         count(DISTINCT invoice_no) AS frequency, sum(revenue) AS monetary, sum(quantity) AS units,
         count(DISTINCT stock_code) AS unique_products,
         greatest(floor(date_diff('second', max(invoice_date), any_value(s)) / 86400), 0)::BIGINT AS recency,
         greatest(floor(date_diff('second', min(invoice_date), any_value(s)) / 86400), 1)::BIGINT AS tenure
  FROM clean, snap GROUP BY customer_id
),
thresholds AS (
  SELECT quantile_cont(recency, 0.35) AS recent, quantile_cont(recency, 0.70) AS stale,
         quantile_cont(frequency, 0.70) AS frequent, quantile_cont(monetary, 0.70) AS high_value
  FROM features
),
segmented AS (
  SELECT f.*, f.monetary / greatest(f.frequency, 1) AS avg_order_value,
    CASE WHEN frequency = 1 AND recency <= recent THEN 'New Customers'
         WHEN recency <= recent AND frequency >= frequent AND monetary >= high_value THEN 'Champions'
         WHEN recency >= stale AND monetary >= high_value THEN 'At Risk High Value'
         WHEN recency >= stale THEN 'Hibernating'
         ELSE 'Potential Loyalists' END AS rule_segment
  FROM features f, thresholds
)"""

# Goods lines: trimmed non-blank descriptions without a fee or service term.
MERCH = r""",
merch AS (
  SELECT * REPLACE (regexp_replace(coalesce(description, ''), '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS description)
  FROM clean
),
merchandise AS (
  SELECT * FROM merch
  WHERE description <> ''
    AND NOT regexp_matches(upper(description), 'POSTAGE|CARRIAGE|BANK CHARGES|AMAZON FEE|DOTCOM POSTAGE|MANUAL|ADJUSTMENT|DISCOUNT|CRUK COMMISSION')
)"""


def _with(*parts: str) -> str:
    return "WITH" + "".join(parts)


DEDUP_LINES = f"SELECT {_COLS}, count(*) AS copies FROM invoice_lines GROUP BY ALL"

QUALITY_REPORT = _with(CLASSIFIED) + """
SELECT sum(copies)::BIGINT AS raw_rows,
       sum(copies - 1)::BIGINT AS duplicate_rows_removed,
       count(*) FILTER (WHERE reject_reason = 'missing_customer_id') AS missing_customer_id_removed,
       count(*) FILTER (WHERE reject_reason = 'invalid_invoice_date') AS invalid_invoice_date_removed,
       count(*) FILTER (WHERE reject_reason = 'missing_invoice_or_product') AS missing_invoice_or_product_removed,
       count(*) FILTER (WHERE reject_reason = 'invalid_numeric') AS invalid_numeric_removed,
       count(*) FILTER (WHERE reject_reason IN ('missing_customer_id', 'invalid_invoice_date',
              'missing_invoice_or_product', 'invalid_numeric')) AS invalid_required_fields_removed,
       count(*) FILTER (WHERE reject_reason = 'cancelled') AS cancelled_rows_removed,
       count(*) FILTER (WHERE reject_reason = 'nonpositive') AS nonpositive_rows_removed,
       count(*) FILTER (WHERE reject_reason IS NULL) AS clean_rows,
       (SELECT count(DISTINCT customer_id) FROM clean) AS customers,
       (SELECT count(DISTINCT invoice_no) FROM clean) AS orders,
       coalesce(count(*) FILTER (WHERE reject_reason IS NULL) / nullif(sum(copies), 0), 0)::DOUBLE AS retained_share
FROM classified"""

QUARANTINE_BY_FILE = _with(CLASSIFIED) + """
SELECT source_file, coalesce(reject_reason, 'kept') AS outcome, count(*) AS lines,
       sum(copies - 1)::BIGINT AS repeated_copies
FROM classified GROUP BY ALL"""

CLEAN_TRANSACTIONS = _with(CLASSIFIED) + "\nSELECT * FROM clean"

SALES_OVERVIEW = _with(CLASSIFIED) + """
SELECT (SELECT count(DISTINCT customer_id) FROM clean) AS customers, count(*) AS orders,
       sum(r) AS revenue, avg(r) AS avg_order_value
FROM (SELECT invoice_no, sum(revenue) AS r FROM clean GROUP BY invoice_no)"""

CUSTOMER_FEATURES = _with(CLASSIFIED, FEATURES) + """
SELECT customer_id, first_purchase, last_purchase, frequency, monetary, units, unique_products, recency, tenure,
       monetary / greatest(frequency, 1) AS avg_order_value, frequency / tenure * 30.0 AS purchase_rate
FROM features"""

RFM_THRESHOLDS = _with(CLASSIFIED, FEATURES) + "\nSELECT * FROM thresholds"

RULE_SEGMENTS = _with(CLASSIFIED, FEATURES) + """
SELECT customer_id, rule_segment, recency, frequency, monetary FROM segmented"""

SEGMENT_PROFILES = _with(CLASSIFIED, FEATURES) + """
SELECT rule_segment AS segment, count(DISTINCT customer_id) AS customers, avg(recency) AS mean_recency_days,
       avg(frequency) AS mean_frequency, avg(monetary) AS mean_customer_value,
       avg(avg_order_value) AS mean_order_value
FROM segmented GROUP BY rule_segment"""

AUDIENCE_TOP_CUSTOMERS = _with(CLASSIFIED, FEATURES) + """
SELECT rule_segment, rank::INTEGER AS rank, customer_id, recency, frequency, monetary, avg_order_value FROM (
  SELECT *, row_number() OVER (PARTITION BY rule_segment ORDER BY round(monetary, 6) DESC, customer_id) AS rank
  FROM segmented) WHERE rank <= 100"""

CLUSTER_STABILITY = _with(CLASSIFIED, FEATURES) + """,
labelled AS (SELECT rule_segment AS a, (CAST(customer_id AS HUGEINT) % 5) AS b FROM segmented),
sums AS (
  SELECT (SELECT sum(n * (n - 1) / 2.0) FROM (SELECT count(*) AS n FROM labelled GROUP BY a, b)) AS sij,
         (SELECT sum(n * (n - 1) / 2.0) FROM (SELECT count(*) AS n FROM labelled GROUP BY a)) AS sa,
         (SELECT sum(n * (n - 1) / 2.0) FROM (SELECT count(*) AS n FROM labelled GROUP BY b)) AS sb,
         (SELECT count(*) * (count(*) - 1) / 2.0 FROM labelled) AS cn
)
SELECT CASE WHEN (sa + sb) / 2 - sa * sb / cn = 0 THEN 1.0
            ELSE (sij - sa * sb / cn) / ((sa + sb) / 2 - sa * sb / cn) END AS ari FROM sums"""

MERCHANDISE_LINES = _with(CLASSIFIED, MERCH) + """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, category, revenue
FROM merchandise"""

TOP_PRODUCTS = _with(CLASSIFIED, MERCH) + """,
totals AS (
  SELECT stock_code, description, sum(revenue) AS revenue, sum(quantity) AS units,
         count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers
  FROM merchandise GROUP BY ALL
),
long AS (
  SELECT 'revenue' AS metric, revenue AS v, * FROM totals UNION ALL
  SELECT 'units', units, * FROM totals UNION ALL
  SELECT 'orders', orders, * FROM totals UNION ALL
  SELECT 'customers', customers, * FROM totals
)
SELECT metric, rank::INTEGER AS rank, stock_code, description, revenue, units, orders, customers FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY v DESC, revenue DESC, orders DESC,
                               stock_code, description) AS rank
  FROM long) WHERE rank <= 10"""


SPEND_HISTOGRAM = _with(CLASSIFIED, FEATURES) + """,
x AS (SELECT ln(1 + monetary) AS x FROM features),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 45.0 AS w FROM x),
binned AS (
  SELECT CASE WHEN w > 0 THEN least(floor((x - lo) / w) + 1, 45) ELSE 1 END::INTEGER AS bin FROM x, b
),
counts AS (SELECT bin, count(*) AS customers FROM binned GROUP BY bin)
SELECT s.bin::INTEGER AS bin, lo + (s.bin - 1) * w AS lower, lo + s.bin * w AS upper,
       coalesce(customers, 0)::BIGINT AS customers
FROM range(1, 46) AS s(bin) CROSS JOIN b LEFT JOIN counts USING (bin)"""

SEGMENT_STRATEGY = _with(CLASSIFIED, FEATURES) + """,
prof AS (
  SELECT rule_segment AS segment, count(*) AS customers, sum(monetary) AS revenue, avg(avg_order_value) AS aov,
         avg(recency) AS recency, avg(frequency) AS frequency
  FROM segmented GROUP BY rule_segment
)
SELECT segment, customers, revenue, aov, recency, frequency,
  CASE WHEN recency >= 90 THEN 'Win-back' WHEN frequency >= 5 THEN 'Retention' ELSE 'Second purchase' END AS strategy,
  CASE WHEN recency >= 90 THEN 'Email + LINE' WHEN frequency >= 5 THEN 'LINE + App' ELSE 'Email + Retargeting' END AS channel,
  CASE WHEN recency >= 90 THEN 'Test a reminder-led win-back against a modest incentive; exact incentive requires margin approval'
       WHEN frequency >= 5 THEN 'Test recognition or early-access benefits; exact benefit requires offer inventory'
       ELSE 'Test a second-purchase reminder; product and threshold require catalog and margin data' END AS offer
FROM prof"""

AUDIENCE_REVENUE_PROJECTION = _with(CLASSIFIED, FEATURES) + """,
aud AS (SELECT rule_segment AS segment, count(*) AS customers, avg(avg_order_value) AS v FROM segmented GROUP BY ALL),
usable AS (
  SELECT offer_id, baseline_conversion AS b, expected_conversion AS e, coalesce(discount_rate, 0) AS d FROM offers
  WHERE baseline_conversion BETWEEN 0 AND 1 AND expected_conversion BETWEEN 0 AND 1
    AND coalesce(discount_rate, 0) BETWEEN 0 AND 1
)
SELECT segment, offer_id, customers, v AS avg_order_value, customers * b * v AS baseline_revenue,
       customers * e * v * (1 - d) AS net_revenue, customers * e * v * (1 - d) - customers * b * v AS incremental_revenue,
       customers * e AS expected_orders
FROM aud CROSS JOIN usable"""


WEEKLY_REVENUE = _with(CLASSIFIED) + """,
lines AS (
  SELECT country, invoice_date, revenue, (date_trunc('week', invoice_date)::DATE + 6) AS week_ending
  FROM clean WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND isfinite(revenue) AND revenue >= 0
),
e AS (SELECT max(week_ending) AS e, max(invoice_date)::DATE < max(week_ending) AS dropped FROM lines),
sums AS (SELECT country, week_ending, sum(revenue) AS revenue FROM lines GROUP BY ALL),
firsts AS (SELECT country, min(week_ending) AS f FROM sums GROUP BY country),
spine AS (
  SELECT country, unnest(generate_series(f, CASE WHEN dropped AND f < e THEN e - 7 ELSE e END, INTERVAL 7 DAY))::DATE AS week_ending
  FROM firsts, e
)
SELECT s.country, s.week_ending, coalesce(m.revenue, 0.0) AS revenue
FROM spine s LEFT JOIN sums m ON s.country IS NOT DISTINCT FROM m.country AND s.week_ending = m.week_ending"""


FORECAST_FEATURES = """
SELECT country, week_ending, lag_1, lag_2, lag_4, lag_13, rolling_mean_4, rolling_mean_13, trend::INTEGER AS trend,
       week_sin, week_cos, revenue
FROM (
  SELECT country, week_ending, revenue, row_number() OVER w - 1 AS trend,
         lag(revenue, 1) OVER w AS lag_1, lag(revenue, 2) OVER w AS lag_2,
         lag(revenue, 4) OVER w AS lag_4, lag(revenue, 13) OVER w AS lag_13,
         avg(revenue) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_mean_4,
         avg(revenue) OVER (w ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS rolling_mean_13,
         sin(2 * pi() * weekofyear(week_ending) / 52.18) AS week_sin,
         cos(2 * pi() * weekofyear(week_ending) / 52.18) AS week_cos
  FROM (""" + WEEKLY_REVENUE + """) AS weekly
  WINDOW w AS (PARTITION BY country ORDER BY week_ending)
) WHERE trend >= 13"""


HOLDOUT = """
WITH f AS (""" + FORECAST_FEATURES + """),
numbered AS (
  SELECT *, count(*) OVER (PARTITION BY country) AS n,
         row_number() OVER (PARTITION BY country ORDER BY week_ending DESC) AS back
  FROM f
),
held AS (
  SELECT country, week_ending, greatest(4, least(8, n // 4))::INTEGER AS holdout_weeks, revenue AS actual, lag_1, rolling_mean_4
  FROM numbered WHERE n >= 20 AND back <= greatest(4, least(8, n // 4))
),
preds AS (
  SELECT country, holdout_weeks, actual, 'naive_last' AS method, lag_1 AS prediction FROM held UNION ALL
  SELECT country, holdout_weeks, actual, 'rolling_mean_4', rolling_mean_4 FROM held
)"""

FORECAST_ACCURACY = HOLDOUT + """,
per AS (
  SELECT country, method, max(holdout_weeks) AS holdout_weeks, avg(abs(actual - prediction)) AS mae,
         sqrt(avg((actual - prediction) ^ 2)) AS rmse,
         avg(CASE WHEN actual <> 0 THEN abs(actual - prediction) / abs(actual) END) AS mape,
         avg(actual) AS mean_actual
  FROM preds GROUP BY ALL
)
SELECT p.country, p.method, p.holdout_weeks, p.mae, p.rmse, p.mape, p.mean_actual,
       CASE WHEN p.mean_actual > 0 THEN p.mae / p.mean_actual ELSE 'inf'::DOUBLE END AS relative_mae,
       CASE WHEN (CASE WHEN p.mean_actual > 0 THEN p.mae / p.mean_actual ELSE 'inf'::DOUBLE END) <= 0.20 THEN 'high'
            WHEN (CASE WHEN p.mean_actual > 0 THEN p.mae / p.mean_actual ELSE 'inf'::DOUBLE END) <= 0.40 THEN 'medium'
            ELSE 'low' END AS reliability,
       p.method <> 'naive_last' AND p.mae < q.mae AS beats_naive
FROM per p JOIN per q ON p.country IS NOT DISTINCT FROM q.country AND q.method = 'naive_last'"""


FORECAST_BAND = HOLDOUT + """
SELECT country, method, round_even(quantile_cont(abs(actual - prediction), 0.9), 2) AS band
FROM preds GROUP BY ALL"""


PROPENSITY_BY_SEGMENT = _with(CLASSIFIED, FEATURES) + """
SELECT rule_segment AS segment, grouping(rule_segment) = 1 AS is_total, count(*) AS customers,
       avg(p) AS mean_probability, count(*) FILTER (WHERE p >= 0.60) AS flagged_customers,
       (count(*) FILTER (WHERE p >= 0.60)) / count(*) AS flagged_share
FROM (SELECT rule_segment, recency / (recency + 90.0) AS p FROM segmented)
GROUP BY ROLLUP (rule_segment)"""


SNAPSHOT_CALENDAR = _with(CLASSIFIED) + """,
b AS (
  SELECT min(invoice_date)::DATE AS first, max(invoice_date)::DATE AS last FROM clean
  WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND isfinite(revenue) AND revenue >= 0
),
t AS (SELECT * FROM (VALUES ('repeat', 30), ('churn', 90)) AS v(target, horizon_days))
SELECT target, unnest(generate_series(first + 90, last - horizon_days, INTERVAL 30 DAY))::DATE AS snapshot_date,
       horizon_days::INTEGER AS horizon_days
FROM b, t"""


CATALOG_SUMMARY = _with(CLASSIFIED, MERCH) + r"""
SELECT (SELECT count(DISTINCT stock_code) FROM merchandise) AS distinct_products,
       (SELECT count(DISTINCT description) FROM merchandise) AS distinct_product_names,
       true AS category_field_available, 'category' AS category_field,
       count(DISTINCT c) AS distinct_categories
FROM (SELECT regexp_replace(category, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS c
      FROM clean) WHERE c IS NOT NULL AND c <> ''"""


def oracle_sql() -> dict[str, str]:
    return {
        "dedup_lines": DEDUP_LINES,
        "quality_report": QUALITY_REPORT,
        "quarantine_by_file": QUARANTINE_BY_FILE,
        "clean_transactions": CLEAN_TRANSACTIONS,
        "sales_overview": SALES_OVERVIEW,
        "customer_features": CUSTOMER_FEATURES,
        "rfm_thresholds": RFM_THRESHOLDS,
        "rule_segments": RULE_SEGMENTS,
        "segment_profiles": SEGMENT_PROFILES,
        "audience_top_customers": AUDIENCE_TOP_CUSTOMERS,
        "merchandise_lines": MERCHANDISE_LINES,
        "top_products": TOP_PRODUCTS,
        "spend_histogram": SPEND_HISTOGRAM,
        "segment_strategy": SEGMENT_STRATEGY,
        "audience_revenue_projection": AUDIENCE_REVENUE_PROJECTION,
        "weekly_revenue": WEEKLY_REVENUE,
        "forecast_features": FORECAST_FEATURES,
        "forecast_accuracy": FORECAST_ACCURACY,
        "forecast_band": FORECAST_BAND,
        "propensity_by_segment": PROPENSITY_BY_SEGMENT,
        "snapshot_calendar": SNAPSHOT_CALENDAR,
        "catalog_summary": CATALOG_SUMMARY,
    }
