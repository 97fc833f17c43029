"""Reference SQL (DuckDB dialect) for the warehouse queries.

Each ``*_SQL`` constant states what the query of the same name returns, over
views named after the raw inputs (``users_clean``, ``orders_clean``,
``events_clean``). The tests run them in DuckDB and compare with the Spark
jobs. Arithmetic mirrors the library's exact rules: money and scores are
decimals, ratios are rounded half away from zero with integer arithmetic, and
percentiles are interpolated from integer units.
"""

from __future__ import annotations

# Key enforcement: the first stored row of every non-NULL key.
_ENFORCED = """
users_pos AS (SELECT *, row_number() OVER () AS _pos FROM users_clean),
users_e AS (
  SELECT * EXCLUDE (_pos, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _pos) AS _rn
    FROM users_pos WHERE user_id IS NOT NULL) WHERE _rn = 1),
orders_pos AS (SELECT *, row_number() OVER () AS _pos FROM orders_clean),
orders_e AS (
  SELECT * EXCLUDE (_pos, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _pos) AS _rn
    FROM orders_pos WHERE order_id IS NOT NULL) WHERE _rn = 1),
events_pos AS (SELECT *, row_number() OVER () AS _pos FROM events_clean),
events_e AS (
  SELECT * EXCLUDE (_pos, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _pos) AS _rn
    FROM events_pos WHERE event_id IS NOT NULL) WHERE _rn = 1)"""

_SNAPSHOT = """
snap AS (SELECT CAST(max(created_at) AS DATE) AS snapshot_date FROM orders_e WHERE status = 'completed')"""

_ORDER_AGG = """
order_agg AS (
  SELECT o.user_id,
         count(DISTINCT o.order_id) AS frequency,
         CAST(sum(o.net_amount) AS DECIMAL(18,2)) AS total_revenue,
         CAST(sum(o.net_amount) AS DOUBLE) / CAST(count(o.net_amount) AS DOUBLE) AS avg_order_value,
         min(CAST(o.created_at AS DATE)) AS first_order_date,
         max(CAST(o.created_at AS DATE)) AS last_order_date,
         CAST(date_diff('day', max(CAST(o.created_at AS DATE)), (SELECT snapshot_date FROM snap)) AS BIGINT)
           AS recency_days,
         CASE WHEN count(DISTINCT o.order_id) > 1
              THEN CAST(date_diff('day', min(CAST(o.created_at AS DATE)), max(CAST(o.created_at AS DATE))) AS DOUBLE)
                   / CAST(count(DISTINCT o.order_id) - 1 AS DOUBLE) END AS avg_order_gap_days,
         count(*) FILTER (WHERE o.status = 'returned') AS return_count,
         count(*) FILTER (WHERE o.status = 'cancelled') AS cancel_count
  FROM orders_e o
  WHERE o.status IN ('completed', 'returned', 'cancelled')
    AND o.user_id IN (SELECT user_id FROM users_e)
  GROUP BY o.user_id)"""

_EVENT_AGG = """
event_agg AS (
  SELECT user_id,
         count(*) AS total_events,
         count(DISTINCT session_id) AS total_sessions,
         CAST(CAST(sum(CAST(duration_sec AS DECIMAL(38,9))) AS VARCHAR) AS DOUBLE) AS total_time_sec,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_events,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_events,
         count(*) FILTER (WHERE event_type = 'page_view') AS pageview_events,
         max(CAST(event_ts AS DATE)) AS last_event_date,
         CAST(date_diff('day', max(CAST(event_ts AS DATE)), (SELECT snapshot_date FROM snap)) AS BIGINT)
           AS days_since_event
  FROM events_e GROUP BY user_id)"""

_COHORTS = """
cohorts AS (
  SELECT user_id, strftime(created_at, '%Y-%m') AS cohort_month, plan, country, channel, is_active,
         lifetime_value AS reported_ltv
  FROM users_e)"""

_FEATURES = """
features AS (
  SELECT c.user_id, c.cohort_month, c.plan, c.country, c.channel, c.is_active, c.reported_ltv,
         coalesce(o.recency_days, 9999) AS recency_days,
         coalesce(o.frequency, 0) AS frequency,
         coalesce(o.total_revenue, CAST(0 AS DECIMAL(18,2))) AS total_revenue,
         coalesce(o.avg_order_value, 0.0) AS avg_order_value,
         o.last_order_date, o.first_order_date,
         coalesce(o.avg_order_gap_days, 9999.0) AS avg_order_gap_days,
         coalesce(o.return_count, 0) AS return_count,
         coalesce(o.cancel_count, 0) AS cancel_count,
         coalesce(e.total_events, 0) AS total_events,
         coalesce(e.total_sessions, 0) AS total_sessions,
         coalesce(e.total_time_sec, 0.0) AS total_time_sec,
         coalesce(e.purchase_events, 0) AS purchase_events,
         coalesce(e.cart_events, 0) AS cart_events,
         coalesce(e.pageview_events, 0) AS pageview_events,
         e.last_event_date,
         coalesce(e.days_since_event, 9999) AS days_since_event
  FROM cohorts c LEFT JOIN order_agg o USING (user_id) LEFT JOIN event_agg e USING (user_id))"""

# Percentile interpolation in integer units: value * 10^9, bound * 10^13.
_BOUNDS = """
scored_f AS (SELECT * FROM features WHERE recency_days < 9999),
pvals AS (
  SELECT 'recency' AS f, CAST(recency_days AS HUGEINT) * 1000000000 AS v FROM scored_f
  UNION ALL SELECT 'frequency', CAST(frequency AS HUGEINT) * 1000000000 FROM scored_f
  UNION ALL SELECT 'revenue', CAST(total_revenue * 100 AS HUGEINT) * 10000000 FROM scored_f
  UNION ALL SELECT 'events', CAST(total_events AS HUGEINT) * 1000000000 FROM scored_f),
pranked AS (
  SELECT f, v, row_number() OVER (PARTITION BY f ORDER BY v) - 1 AS i, count(*) OVER (PARTITION BY f) AS n
  FROM pvals),
ppos AS (
  SELECT f, (9500 * (n - 1)) // 10000 AS lo, (9500 * (n - 1)) % 10000 AS rem
  FROM (SELECT DISTINCT f, n FROM pranked)),
pbound AS (
  SELECT p.f,
         max(CASE WHEN r.i = p.lo THEN r.v END) * 10000
           + p.rem * (max(CASE WHEN r.i = p.lo + (CASE WHEN p.rem > 0 THEN 1 ELSE 0 END) THEN r.v END)
                      - max(CASE WHEN r.i = p.lo THEN r.v END)) AS b13
  FROM ppos p JOIN pranked r USING (f) GROUP BY p.f, p.rem),
bounds AS (
  SELECT (SELECT b13 FROM pbound WHERE f = 'recency') AS b_rec,
         (SELECT b13 FROM pbound WHERE f = 'frequency') AS b_freq,
         (SELECT b13 FROM pbound WHERE f = 'revenue') AS b_rev,
         (SELECT b13 FROM pbound WHERE f = 'events') AS b_evt)"""

# 100 * pct(x) = N / D with N = x * 10^17 (integers) or cents * 10^15, D = bound * 10^13.
_SCORED = """
ratios AS (
  SELECT f.*,
         CAST(recency_days AS HUGEINT) * 100000000000000000 AS n_rec, b_rec AS d_rec,
         CAST(frequency AS HUGEINT) * 100000000000000000 AS n_freq, b_freq AS d_freq,
         CAST(total_revenue * 100 AS HUGEINT) * 1000000000000000 AS n_rev, b_rev AS d_rev,
         CAST(total_events AS HUGEINT) * 100000000000000000 AS n_evt, b_evt AS d_evt
  FROM scored_f f CROSS JOIN bounds),
hundredths AS (
  SELECT *,
    CASE WHEN d_rec = 0 THEN NULL WHEN n_rec >= 10000 * d_rec THEN 10000
         ELSE sign(n_rec) * ((2 * abs(n_rec) + d_rec) // (2 * d_rec)) END AS h_rec,
    CASE WHEN d_freq = 0 THEN NULL WHEN n_freq >= 10000 * d_freq THEN 0
         ELSE (20001 * d_freq - 2 * n_freq) // (2 * d_freq) END AS h_freq,
    CASE WHEN d_rev = 0 THEN NULL WHEN n_rev >= 10000 * d_rev THEN 0
         ELSE (20001 * d_rev - 2 * n_rev) // (2 * d_rev) END AS h_rev,
    CASE WHEN d_evt = 0 THEN NULL WHEN n_evt >= 10000 * d_evt THEN 0
         ELSE (20001 * d_evt - 2 * n_evt) // (2 * d_evt) END AS h_evt
  FROM ratios),
subscores AS (
  SELECT *,
    CAST(CAST(h_rec AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) AS recency_score,
    CAST(CAST(h_freq AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) AS frequency_score,
    CAST(CAST(h_rev AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) AS monetary_score,
    CAST(CAST(h_evt AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) AS activity_score
  FROM hundredths),
scored AS (
  SELECT *,
    CAST(round(recency_score * 0.40 + frequency_score * 0.25 + monetary_score * 0.20
               + activity_score * 0.15, 2) AS DECIMAL(9,2)) AS churn_score
  FROM subscores),
scored_seg AS (
  SELECT *,
    CASE WHEN churn_score >= 80 THEN 'Churned' WHEN churn_score >= 60 THEN 'High Risk'
         WHEN churn_score >= 35 THEN 'At Risk' ELSE 'Active' END AS segment
  FROM scored),
churn_scores AS (
  SELECT user_id, plan, country, total_revenue, recency_days, frequency, avg_order_value, total_events,
         recency_score, frequency_score, monetary_score, activity_score, churn_score, segment
  FROM scored_seg)"""

_RISK = """
exposed AS (SELECT *, total_revenue * churn_score * 0.01 AS exposure FROM churn_scores),
revenue_at_risk AS (
  SELECT user_id, plan, country, segment, churn_score, total_revenue, recency_days, frequency,
         avg_order_value, total_events,
         CAST(round(exposure, 2) AS DECIMAL(18,2)) AS revenue_at_risk,
         CAST(round(exposure * 0.25, 2) AS DECIMAL(18,2)) AS potential_recovery_value,
         row_number() OVER (PARTITION BY segment ORDER BY exposure DESC NULLS LAST, user_id)
           AS priority_rank_in_segment,
         row_number() OVER (ORDER BY exposure DESC NULLS LAST, user_id) AS global_priority_rank,
         CASE WHEN total_revenue >= 50000 THEN 'Platinum' WHEN total_revenue >= 20000 THEN 'Gold'
              WHEN total_revenue >= 5000 THEN 'Silver' ELSE 'Bronze' END AS revenue_tier,
         CASE WHEN segment = 'Active' THEN 'Upsell' WHEN segment = 'At Risk' THEN 'Retain'
              WHEN segment = 'High Risk' THEN 'Retain_Urgent'
              WHEN segment = 'Churned' AND total_revenue >= 10000 THEN 'Win_Back'
              WHEN segment = 'Churned' THEN 'Ignore' ELSE 'Monitor' END AS recommended_action
  FROM exposed)"""


ENFORCED_CTES = _ENFORCED


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_BASE = (_ENFORCED, _SNAPSHOT, _ORDER_AGG, _EVENT_AGG, _COHORTS, _FEATURES)
_SCORING = (*_BASE, _BOUNDS, _SCORED)
_ALL = (*_SCORING, _RISK)

# Round half away from zero of a ratio of integers, in hundredths.
_MEAN2 = "CAST(CAST(sign({s}) * ((2 * abs({s}) + {c}) // (2 * {c})) AS DECIMAL(38,0)) * 0.01 AS DECIMAL({p},2))"


def _units13(expr: str) -> str:
    """A count of 1e-13 units as a correctly rounded double, through exact text."""
    unit = 10**13
    return (
        f"CAST((CASE WHEN ({expr}) < 0 THEN '-' ELSE '' END) || CAST(abs({expr}) // {unit} AS VARCHAR)"
        f" || '.' || lpad(CAST(abs({expr}) % {unit} AS VARCHAR), 13, '0') AS DOUBLE)"
    )


def _mean2(total: str, count: str, precision: int) -> str:
    s = f"CAST({total} * 100 AS HUGEINT)"
    return _MEAN2.format(s=s, c=f"CAST({count} AS HUGEINT)", p=precision)


SNAPSHOT_ANCHOR_SQL = _with(_ENFORCED, _SNAPSHOT) + "SELECT snapshot_date FROM snap"

ORDER_RFM_SQL = _with(_ENFORCED, _SNAPSHOT, _ORDER_AGG) + """
SELECT user_id, frequency, total_revenue, avg_order_value, first_order_date, last_order_date, recency_days
FROM order_agg"""

ORDER_CADENCE_SQL = _with(_ENFORCED, _SNAPSHOT, _ORDER_AGG) + """
SELECT user_id, frequency, avg_order_gap_days FROM order_agg"""

ORDER_STATUS_COUNTS_SQL = _with(_ENFORCED, _SNAPSHOT, _ORDER_AGG) + """
SELECT user_id, return_count, cancel_count FROM order_agg"""

EVENT_ENGAGEMENT_SQL = _with(_ENFORCED, _SNAPSHOT, _EVENT_AGG) + """
SELECT user_id, total_events, total_sessions, total_time_sec, purchase_events, cart_events, pageview_events,
       last_event_date, days_since_event
FROM event_agg"""

USER_COHORTS_SQL = _with(_ENFORCED, _COHORTS) + "SELECT * FROM cohorts"

USER_FEATURES_SQL = _with(*_BASE) + "SELECT * FROM features"

PERCENTILE_BOUNDS_SQL = _with(*_BASE, _BOUNDS) + f"""
SELECT {_units13('b_rec')} AS p95_recency, {_units13('b_freq')} AS p95_frequency,
       {_units13('b_rev')} AS p95_revenue, {_units13('b_evt')} AS p95_events
FROM bounds"""

NORMALIZED_SCORES_SQL = _with(*_SCORING) + """
SELECT user_id, recency_score, frequency_score, monetary_score, activity_score FROM scored_seg"""

CHURN_SCORES_SQL = _with(*_SCORING) + "SELECT * FROM churn_scores"

CHURN_SEGMENTS_SQL = _with(*_SCORING) + "SELECT user_id, churn_score, segment FROM churn_scores"

REVENUE_EXPOSURE_SQL = _with(*_ALL) + """
SELECT user_id, total_revenue, churn_score, revenue_at_risk, potential_recovery_value FROM revenue_at_risk"""

PRIORITY_RANKS_SQL = _with(*_ALL) + """
SELECT user_id, segment, global_priority_rank, priority_rank_in_segment FROM revenue_at_risk"""

REVENUE_TIERS_SQL = _with(*_ALL) + "SELECT user_id, total_revenue, revenue_tier FROM revenue_at_risk"

RECOMMENDED_ACTIONS_SQL = _with(*_ALL) + """
SELECT user_id, segment, total_revenue, recommended_action FROM revenue_at_risk"""

REVENUE_AT_RISK_SQL = _with(*_ALL) + "SELECT * FROM revenue_at_risk"

CHURN_RISK_USERS_SQL = _with(*_ALL) + """
SELECT r.global_priority_rank AS rank, r.user_id, u.name, u.email, r.plan, r.country, r.segment, r.churn_score,
       r.total_revenue, r.revenue_at_risk, r.potential_recovery_value, r.recommended_action, r.recency_days,
       r.frequency, r.avg_order_value, r.revenue_tier
FROM revenue_at_risk r JOIN users_e u USING (user_id)
WHERE r.segment IN ('High Risk', 'At Risk', 'Churned') AND r.recommended_action != 'Ignore'
ORDER BY r.global_priority_rank LIMIT 100"""

REENGAGEMENT_TARGETS_SQL = _with(*_ALL) + """
SELECT r.user_id, u.name, u.email, r.plan, r.country, r.total_revenue, r.recency_days, r.churn_score,
       r.revenue_at_risk, r.potential_recovery_value, r.recommended_action
FROM revenue_at_risk r JOIN users_e u USING (user_id)
WHERE r.segment = 'Churned' AND r.recommended_action = 'Win_Back'
ORDER BY r.potential_recovery_value DESC, r.user_id LIMIT 500"""

REVENUE_LOSS_SUMMARY_SQL = _with(*_ALL) + f"""
SELECT segment, count(*) AS customer_count,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(revenue_at_risk) AS DECIMAL(18,2)) AS total_revenue_at_risk,
       {_mean2('sum(churn_score)', 'count(churn_score)', 9)} AS avg_churn_score,
       CAST(sum(potential_recovery_value) AS DECIMAL(18,2)) AS total_potential_recovery,
       {_mean2('sum(total_revenue)', 'count(*)', 18)} AS avg_customer_revenue
FROM revenue_at_risk GROUP BY segment ORDER BY total_revenue_at_risk DESC"""

COHORT_REVENUE_ANALYSIS_SQL = _with(*_SCORING) + f"""
SELECT cohort_month, plan, count(*) AS cohort_size,
       {_mean2('sum(total_revenue)', 'count(*)', 18)} AS avg_revenue,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       {_mean2('sum(churn_score)', 'count(churn_score)', 9)} AS avg_churn_score,
       count(*) FILTER (WHERE segment = 'Churned') AS churned_users,
       count(*) FILTER (WHERE segment = 'Active') AS active_users,
       CAST(CAST((2 * CAST(count(*) FILTER (WHERE segment = 'Churned') AS HUGEINT) * 10000 + count(*))
                 // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) AS churn_rate_pct
FROM scored_seg WHERE cohort_month IS NOT NULL
GROUP BY cohort_month, plan ORDER BY cohort_month, plan NULLS FIRST"""

VIP_THRESHOLD_SQL = _with(*_BASE) + f""",
paying AS (SELECT CAST(total_revenue * 100 AS HUGEINT) * 10000000 AS v FROM features WHERE total_revenue > 0),
ranked AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS i, count(*) OVER () AS n FROM paying),
pos AS (SELECT (8500 * (n - 1)) // 10000 AS lo, (8500 * (n - 1)) % 10000 AS rem FROM ranked LIMIT 1),
thr AS (
  SELECT max(CASE WHEN r.i = p.lo THEN r.v END) * 10000
         + p.rem * (max(CASE WHEN r.i = p.lo + (CASE WHEN p.rem > 0 THEN 1 ELSE 0 END) THEN r.v END)
                    - max(CASE WHEN r.i = p.lo THEN r.v END)) AS t13
  FROM pos p CROSS JOIN ranked r GROUP BY p.rem)
SELECT (SELECT count(*) FROM paying) AS paying_users,
       (SELECT {_units13('t13')} FROM thr) AS vip_threshold"""

VIP_CUSTOMERS_SQL = _with(*_SCORING) + """,
paying AS (SELECT CAST(total_revenue * 100 AS HUGEINT) * 10000000 AS v FROM features WHERE total_revenue > 0),
ranked AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS i, count(*) OVER () AS n FROM paying),
pos AS (SELECT (8500 * (n - 1)) // 10000 AS lo, (8500 * (n - 1)) % 10000 AS rem FROM ranked LIMIT 1),
thr AS (
  SELECT max(CASE WHEN r.i = p.lo THEN r.v END) * 10000
         + p.rem * (max(CASE WHEN r.i = p.lo + (CASE WHEN p.rem > 0 THEN 1 ELSE 0 END) THEN r.v END)
                    - max(CASE WHEN r.i = p.lo THEN r.v END)) AS t13
  FROM pos p CROSS JOIN ranked r GROUP BY p.rem)
SELECT u.user_id, u.name, u.email, u.plan, u.country, f.total_revenue, f.frequency, f.avg_order_value,
       f.recency_days, f.total_events, cs.churn_score, cs.segment,
       dense_rank() OVER (ORDER BY f.total_revenue DESC) AS revenue_rank
FROM users_e u JOIN features f USING (user_id) JOIN churn_scores cs USING (user_id)
WHERE cs.segment = 'Active'
  AND CAST(f.total_revenue * 100 AS HUGEINT) * 100000000000 >= (SELECT t13 FROM thr)
ORDER BY f.total_revenue DESC"""

SEGMENT_TOP_TARGETS_SQL = _with(*_ALL) + """
SELECT r.segment, r.priority_rank_in_segment, r.user_id, u.name, u.email, r.churn_score, r.revenue_at_risk,
       r.potential_recovery_value, r.recommended_action
FROM revenue_at_risk r JOIN users_e u USING (user_id)
WHERE r.priority_rank_in_segment <= 20
ORDER BY r.segment, r.priority_rank_in_segment"""

ACTION_QUEUE_SQL = _with(*_ALL) + """
SELECT row_number() OVER (ORDER BY r.global_priority_rank) AS queue_position, r.user_id, r.global_priority_rank,
       r.segment, r.revenue_at_risk, r.potential_recovery_value, r.revenue_tier, u.name, u.email
FROM revenue_at_risk r JOIN users_e u USING (user_id)
WHERE r.recommended_action = 'Retain_Urgent'
ORDER BY queue_position"""

UNSCORED_USERS_SQL = _with(*_BASE) + """
SELECT user_id,
       CASE WHEN (SELECT snapshot_date FROM snap) IS NULL THEN 'no_snapshot'
            WHEN frequency = 0 THEN 'no_orders' ELSE 'no_dated_order' END AS reason,
       frequency, total_events, cohort_month, plan
FROM features WHERE recency_days = 9999"""

FUTURE_ACTIVITY_AUDIT_SQL = _with(*_BASE) + """
SELECT user_id, recency_days, days_since_event, last_order_date, last_event_date,
       (SELECT snapshot_date FROM snap) AS snapshot_date
FROM features WHERE recency_days < 0 OR days_since_event < 0"""

SCORE_RANGE_AUDIT_SQL = _with(*_SCORING) + """
SELECT user_id, recency_days, total_revenue, recency_score, monetary_score, churn_score,
       CASE WHEN recency_days < 0 THEN 'negative_recency' WHEN total_revenue < 0 THEN 'negative_revenue'
            ELSE 'other' END AS cause
FROM churn_scores
WHERE coalesce(recency_score < 0 OR recency_score > 100 OR frequency_score < 0 OR frequency_score > 100
               OR monetary_score < 0 OR monetary_score > 100 OR activity_score < 0 OR activity_score > 100
               OR churn_score < 0 OR churn_score > 100, false)"""

CHANNEL_PERFORMANCE_SQL = _with(*_SCORING) + f"""
SELECT channel, count(*) AS scored_users, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(CAST(round(total_revenue * churn_score * 0.01, 2) AS DECIMAL(18,2))) AS DECIMAL(18,2))
         AS total_revenue_at_risk,
       {_mean2('sum(churn_score)', 'count(churn_score)', 9)} AS avg_churn_score,
       count(*) FILTER (WHERE segment = 'Churned') AS churned_users,
       CAST(CAST((2 * CAST(count(*) FILTER (WHERE segment = 'Churned') AS HUGEINT) * 10000 + count(*))
                 // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) AS churn_rate_pct
FROM scored_seg GROUP BY channel ORDER BY total_revenue_at_risk DESC, channel NULLS FIRST"""

COHORT_RETENTION_SQL = _with(_ENFORCED) + """,
active AS (
  SELECT DISTINCT user_id, year(created_at) * 12 + month(created_at) AS order_month FROM orders_e
  WHERE status IN ('completed', 'returned', 'cancelled') AND created_at IS NOT NULL),
cohorts AS (
  SELECT user_id, strftime(created_at, '%Y-%m') AS cohort_month, year(created_at) * 12 + month(created_at) AS signup
  FROM users_e WHERE created_at IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
by_offset AS (
  SELECT c.cohort_month, CAST(a.order_month - c.signup AS BIGINT) AS months_since_signup, count(*) AS active_users
  FROM active a JOIN cohorts c USING (user_id) GROUP BY 1, 2)
SELECT b.cohort_month, b.months_since_signup, s.cohort_size, b.active_users,
       CAST(CAST((2 * CAST(b.active_users AS HUGEINT) * 10000 + s.cohort_size) // (2 * s.cohort_size)
                 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) AS retention_pct
FROM by_offset b JOIN sizes s USING (cohort_month)
ORDER BY b.cohort_month, b.months_since_signup"""


def _mean4(total: str, count: str) -> str:
    s = f"CAST({total} * 10000 AS HUGEINT)"
    c = f"(CAST({count} AS HUGEINT) * 100)"
    return f"CAST(CAST(sign({s}) * ((2 * abs({s}) + {c}) // (2 * {c})) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2))"


SCORE_DRIVERS_SQL = _with(*_SCORING) + f"""
SELECT segment, count(*) AS scored_users,
       {_mean2('sum(churn_score)', 'count(churn_score)', 9)} AS avg_churn_score,
       {_mean4('sum(recency_score * 0.40)', 'count(recency_score)')} AS avg_recency_part,
       {_mean4('sum(frequency_score * 0.25)', 'count(frequency_score)')} AS avg_frequency_part,
       {_mean4('sum(monetary_score * 0.20)', 'count(monetary_score)')} AS avg_monetary_part,
       {_mean4('sum(activity_score * 0.15)', 'count(activity_score)')} AS avg_activity_part
FROM scored_seg GROUP BY segment ORDER BY segment"""

RETURN_RATE_BY_CATEGORY_SQL = _with(_ENFORCED) + """,
q AS (
  SELECT * FROM orders_e
  WHERE status IN ('completed', 'returned', 'cancelled') AND user_id IN (SELECT user_id FROM users_e))
SELECT category, count(*) AS orders, CAST(sum(net_amount) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE status = 'returned') AS returned_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       CAST(CAST((2 * CAST(count(*) FILTER (WHERE status = 'returned') AS HUGEINT) * 10000 + count(*))
                 // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) AS return_rate_pct,
       CAST(CAST((2 * CAST(count(*) FILTER (WHERE status = 'cancelled') AS HUGEINT) * 10000 + count(*))
                 // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) AS cancel_rate_pct
FROM q GROUP BY category ORDER BY orders DESC, category NULLS FIRST"""

# Follows every buyer's order days one by one.
LAPSE_SURVIVAL_SQL = """
WITH u AS (
  SELECT user_id, plan FROM (SELECT *, row_number() OVER () AS p FROM users_clean) WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY p) = 1),
o AS (SELECT DISTINCT * FROM orders_clean),
snap AS (SELECT CAST(max(created_at) AS DATE) AS snapshot FROM o WHERE status = 'completed'),
d AS (
  SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day FROM o, snap
  WHERE status IN ('completed', 'returned', 'cancelled') AND CAST(created_at AS DATE) <= snapshot),
ends AS (
  SELECT a.user_id, min(a.day) + 90 AS lapse FROM d a, snap
  WHERE a.day + 90 <= snapshot
    AND NOT EXISTS (SELECT 1 FROM d b WHERE b.user_id = a.user_id AND b.day > a.day AND b.day <= a.day + 90)
  GROUP BY a.user_id),
c AS (
  SELECT plan, CAST(coalesce(lapse, snapshot) - start AS BIGINT) AS days, lapse IS NOT NULL AS lapsed
  FROM (SELECT user_id, min(day) AS start FROM d GROUP BY user_id) JOIN u USING (user_id) LEFT JOIN ends USING (user_id), snap),
k AS (
  SELECT plan, days, count(*) FILTER (WHERE lapsed) AS lapsed_users, count(*) FILTER (WHERE NOT lapsed) AS open_users,
         CAST(sum(count(*)) OVER (PARTITION BY plan ORDER BY days DESC) AS BIGINT) AS at_risk
  FROM c GROUP BY plan, days)
SELECT plan, days AS case_days, at_risk, lapsed_users, open_users,
       (SELECT product(1 - s.lapsed_users / s.at_risk) FROM k s
        WHERE s.plan IS NOT DISTINCT FROM k.plan AND s.days <= k.days) AS active_share
FROM k
"""

# Every choice of up to five events of a session, in order, is a path it contains.
PATHS_TO_PURCHASE_SQL = f"""
WITH RECURSIVE {_ENFORCED},
visits AS (
  SELECT session_id, event_type, row_number() OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS i
  FROM events_e WHERE session_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IS NOT NULL),
bought AS (SELECT session_id, max(i) AS last_purchase FROM visits WHERE event_type = 'purchase' GROUP BY session_id),
steps AS (SELECT * FROM visits WHERE event_type <> 'purchase'),
found AS (
  SELECT session_id, i, [event_type] AS path FROM steps
  UNION
  SELECT f.session_id, s.i, list_append(f.path, s.event_type)
  FROM found f JOIN steps s ON s.session_id = f.session_id AND s.i > f.i WHERE len(f.path) < 5),
contained AS (
  SELECT session_id, path, coalesce(bool_or(last_purchase > i), false) AS purchased
  FROM found LEFT JOIN bought USING (session_id) GROUP BY session_id, path)
SELECT path[1] AS step_1, path[2] AS step_2, path[3] AS step_3, path[4] AS step_4, path[5] AS step_5,
       count(*) AS sessions, count(*) FILTER (WHERE purchased) AS purchase_sessions,
       CAST(count(*) FILTER (WHERE purchased) AS DOUBLE) / count(*) AS purchase_rate
FROM contained GROUP BY path
HAVING count(*) * 10000 >= (SELECT count(DISTINCT session_id) FROM visits)"""

# Exact counts; the job's estimates equal them up to 16,384 users.
SEGMENT_OVERLAP_SQL = f"""
WITH {_ENFORCED},
active AS (
  SELECT DISTINCT strftime(e.event_ts, '%Y-%m') AS month, user_id, u.plan, u.channel
  FROM events_e e JOIN users_e u USING (user_id) WHERE e.event_ts IS NOT NULL),
grouped AS (
  SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS value, month, user_id FROM active
  UNION ALL SELECT 'plan', plan, month, user_id FROM active
  UNION ALL SELECT 'channel', channel, month, user_id FROM active),
sizes AS (SELECT dimension, value, month, count(*) AS n FROM grouped GROUP BY ALL),
shared AS (
  SELECT a.dimension, a.value, a.month, b.month AS later_month, count(*) AS n
  FROM grouped a JOIN grouped b ON a.dimension = b.dimension AND a.user_id = b.user_id AND a.month < b.month
  GROUP BY ALL)
SELECT a.dimension, a.value, a.month, b.month AS later_month, coalesce(s.n, 0) AS shared_users,
       a.n + b.n - coalesce(s.n, 0) AS either_users
FROM sizes a JOIN sizes b
  ON a.dimension = b.dimension AND a.value IS NOT DISTINCT FROM b.value AND a.month < b.month
LEFT JOIN shared s
  ON s.dimension = a.dimension AND s.value IS NOT DISTINCT FROM a.value AND s.month = a.month AND s.later_month = b.month"""
