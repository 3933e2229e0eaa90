"""Customer-journey jobs: products bought together, revenue by traffic source, and retention.

Each ``(spark, tables_dir)`` function reads the raw ``click_events`` table from ``tables_dir``. The
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import journeys as J
from ..operators import sessions as SS
from ..runtime import work_path_for
from ..sources.sinks import write_parquet
from ..sources.tables import read_table
from .sessions import _DEFAULT_SESSIONS, sessions_default


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SS.typed_events(read_table(spark, tables_dir, "click_events"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that customers buy in one session, and how much more often than by
    chance. The baskets are written first, as several counts read them."""
    out = work_path_for(spark, "baskets", tables_dir)
    write_parquet(J.baskets(_events(spark, tables_dir)), out)
    return J.bought_together(spark.read.parquet(out))


def revenue_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue credited to traffic sources by first touch, last touch and equal shares."""
    return J.attribute_revenue(sessions_default(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each week's new customers who are active in later weeks."""
    return J.retention(_events(spark, tables_dir))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that customers put in the cart and neither bought nor took out, for reminder mails."""
    return J.abandoned_carts(_events(spark, tables_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = _DEFAULT_SESSIONS + """,
bought AS (
  SELECT DISTINCT user_id, session_num, product_id AS p FROM n
  WHERE event_type = 'purchase' AND product_id IS NOT NULL
),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, session_num FROM bought)),
single AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
pairs AS (
  SELECT a.p AS a, b.p AS b, count(*) AS n
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.session_num = b.session_num AND a.p < b.p
  GROUP BY a.p, b.p
)
SELECT a AS product_a, b AS product_b, pairs.n::BIGINT AS baskets, pairs.n / total.n AS support,
       pairs.n / x.n AS confidence_a_to_b, pairs.n / y.n AS confidence_b_to_a,
       pairs.n::DOUBLE * total.n / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN single x ON x.p = a JOIN single y ON y.p = b, total
"""

REVENUE_ATTRIBUTION_SQL = _DEFAULT_SESSIONS + """,
closing AS (
  SELECT s.*, (SELECT min(c.session_num) FROM sessions c WHERE c.user_id = s.user_id AND c.converted
                 AND c.session_num >= s.session_num) AS path
  FROM sessions s
),
paths AS (
  SELECT user_id, path, count(*) AS visits, min(session_num) AS opening, sum(total_revenue) AS revenue
  FROM closing WHERE path IS NOT NULL GROUP BY user_id, path
)
SELECT c.traffic_source,
       coalesce(sum(CASE WHEN c.session_num = p.opening THEN revenue END), 0) AS first_touch_revenue,
       coalesce(sum(CASE WHEN c.session_num = p.path THEN revenue END), 0) AS last_touch_revenue,
       coalesce(sum(revenue / visits), 0) AS shared_revenue
FROM closing c LEFT JOIN paths p ON p.user_id = c.user_id AND p.path = c.path
GROUP BY c.traffic_source
"""

CUSTOMER_RETENTION_SQL = _DEFAULT_SESSIONS + """,
active AS (SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS week FROM clean),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, (date_diff('day', cohort_week, week) // 7)::INTEGER AS weeks_later,
       any_value(users)::BIGINT AS cohort_users, count(*)::BIGINT AS active_users,
       100.0 * count(*) / any_value(users) AS retention_pct
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week
"""

ABANDONED_CARTS_SQL = _DEFAULT_SESSIONS + """,
moves AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY ts DESC, event_id DESC) AS back
  FROM clean
  WHERE product_id IS NOT NULL
    AND event_type IN ('cart', 'add_to_cart', 'addtocart', 'remove_from_cart', 'purchase')
)
SELECT user_id, product_id, ts AS added_at, price
FROM moves WHERE back = 1 AND event_type NOT IN ('remove_from_cart', 'purchase')
"""
