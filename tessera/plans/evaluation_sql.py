"""Reference SQL (DuckDB dialect) for the evaluation jobs in ``tessera.plans.evaluation``."""

_ROWS = "r AS (SELECT * FROM scored_regions WHERE state_true IS NOT NULL)"

_PER_LABEL = _ROWS + r""",
labels AS (SELECT state_true AS l FROM r UNION SELECT state FROM r),
per AS (
  SELECT l, count(*) FILTER (WHERE state_true = l AND state = l) AS tp,
         count(*) FILTER (WHERE state_true = l) AS sup, count(*) FILTER (WHERE state = l) AS pred
  FROM labels CROSS JOIN r GROUP BY l
),
sc AS (SELECT l, CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS p,
              CASE WHEN sup > 0 THEN tp / sup ELSE 0 END AS rc, sup, tp FROM per),
f AS (SELECT *, CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0 END AS f1 FROM sc)"""

CONFUSION_MATRIX_SQL = "WITH " + _ROWS + r""",
labels AS (SELECT state_true AS l FROM r UNION SELECT state FROM r),
cnt AS (SELECT state_true AS t, state AS p, count(*) AS c FROM r GROUP BY ALL)
SELECT a.l AS true_label, b.l AS pred_label, coalesce(cnt.c, 0) AS count
FROM labels a CROSS JOIN labels b LEFT JOIN cnt ON cnt.t = a.l AND cnt.p = b.l
"""

CLASSIFICATION_REPORT_SQL = "WITH " + _PER_LABEL + r"""
SELECT l AS item, p AS precision, rc AS recall, f1, sup AS support FROM f
UNION ALL
SELECT 'accuracy', a, a, a, n FROM (SELECT count(*) FILTER (WHERE state_true = state) / count(*) AS a,
                                           count(*) AS n FROM r)
UNION ALL SELECT 'macro avg', avg(p), avg(rc), avg(f1), sum(sup) FROM f
UNION ALL SELECT 'weighted avg', sum(p * sup) / sum(sup), sum(rc * sup) / sum(sup), sum(f1 * sup) / sum(sup),
                 sum(sup) FROM f
"""

CLASSIFICATION_SCORES_SQL = "WITH " + _PER_LABEL + r"""
SELECT 'accuracy' AS metric, count(*) FILTER (WHERE state_true = state) / count(*) AS value FROM r
UNION ALL SELECT 'balanced_accuracy', avg(rc) FILTER (WHERE sup > 0) FROM f
UNION ALL SELECT 'macro_f1', avg(f1) FROM f
UNION ALL SELECT 'weighted_f1', sum(f1 * sup) / sum(sup) FROM f
UNION ALL SELECT 'per_class_f1/active', coalesce(max(f1) FILTER (WHERE l = 'active'), 0) FROM f
UNION ALL SELECT 'per_class_f1/poised', coalesce(max(f1) FILTER (WHERE l = 'poised'), 0) FROM f
UNION ALL SELECT 'per_class_f1/silent', coalesce(max(f1) FILTER (WHERE l = 'silent'), 0) FROM f
"""

MULTICLASS_LOG_LOSS_SQL = "WITH " + _ROWS + r""",
p AS (
  SELECT CASE state_true WHEN 'active' THEN state_active_probability WHEN 'poised' THEN state_poised_probability
                         WHEN 'silent' THEN state_silent_probability END AS pt,
         state_true IN ('active', 'poised', 'silent') AS known
  FROM r
)
SELECT avg(-ln(greatest(2.220446049250313e-16, least(1 - 2.220446049250313e-16, pt)))) AS log_loss, count(*) AS n
FROM p HAVING bool_and(known)
"""

_PAIRS = r"""
pairs AS (
  SELECT split AS scope, kx1_signal_true AS y, kx1_signal AS p FROM scored_regions
  WHERE kx1_signal_true IS NOT NULL AND kx1_signal IS NOT NULL
  UNION ALL
  SELECT 'all', kx1_signal_true, kx1_signal FROM scored_regions
  WHERE kx1_signal_true IS NOT NULL AND kx1_signal IS NOT NULL
)"""

REGRESSION_METRICS_SQL = "WITH " + _PAIRS + r""",
m AS (SELECT scope, avg(y) AS my FROM pairs GROUP BY scope)
SELECT scope, count(*) AS n, avg((y - p) ^ 2) AS mse, avg(abs(y - p)) AS mae,
  CASE WHEN sum((y - my) ^ 2) > 0 THEN 1 - sum((y - p) ^ 2) / sum((y - my) ^ 2)
       WHEN sum((y - p) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM pairs JOIN m USING (scope) GROUP BY scope
"""

_RANKS = _PAIRS + r""",
ranked AS (
  SELECT scope,
    rank() OVER (PARTITION BY scope ORDER BY y) + (count(*) OVER (PARTITION BY scope, y) - 1) / 2.0 AS ry,
    rank() OVER (PARTITION BY scope ORDER BY p) + (count(*) OVER (PARTITION BY scope, p) - 1) / 2.0 AS rp
  FROM pairs
),
rho AS (
  SELECT scope, CASE WHEN count(*) >= 2 AND stddev_pop(ry) > 0 AND stddev_pop(rp) > 0 THEN corr(ry, rp) END AS rho
  FROM ranked GROUP BY scope
)"""

SPEARMAN_SQL = "WITH " + _RANKS + "\nSELECT scope, rho FROM rho"

REGRESSOR_EVALUATION_SQL = "WITH " + _RANKS + r""",
m AS (SELECT scope, avg(y) AS my FROM pairs GROUP BY scope),
s AS (
  SELECT scope, avg((y - p) ^ 2) AS mse, avg(abs(y - p)) AS mae,
    CASE WHEN sum((y - my) ^ 2) > 0 THEN 1 - sum((y - p) ^ 2) / sum((y - my) ^ 2)
         WHEN sum((y - p) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2
  FROM pairs JOIN m USING (scope) GROUP BY scope
)
SELECT scope, 'mse' AS metric, mse AS value FROM s
UNION ALL SELECT scope, 'mae', mae FROM s
UNION ALL SELECT scope, 'r2', r2 FROM s
UNION ALL SELECT scope, 'spearman', rho FROM rho
"""

_OVR = _ROWS + r""",
ovr AS (
  SELECT 'active' AS class, state_true = 'active' AS pos, state_active_probability AS sc FROM r
  UNION ALL SELECT 'poised', state_true = 'poised', state_poised_probability FROM r
  UNION ALL SELECT 'silent', state_true = 'silent', state_silent_probability FROM r
),
g AS (SELECT class, sc, sum(pos::INT) AS p, sum((NOT pos)::INT) AS n FROM ovr GROUP BY ALL),
t AS (SELECT class, sum(p) AS tp_all, sum(n) AS tn_all FROM g GROUP BY class HAVING sum(p) > 0 AND sum(n) > 0),
c AS (
  SELECT g.class, sc, sum(p) OVER w AS cp, sum(n) OVER w AS cn
  FROM g WINDOW w AS (PARTITION BY class ORDER BY sc DESC)
),
pts AS (
  SELECT c.class, cn / tn_all AS fpr, cp / tp_all AS tpr FROM c JOIN t USING (class)
  UNION ALL SELECT class, 0.0, 0.0 FROM t
),
auc AS (
  SELECT class, sum(coalesce((fpr - lf) * (tpr + lt) / 2, 0)) AS auc FROM (
    SELECT class, fpr, tpr, lag(fpr) OVER w AS lf, lag(tpr) OVER w AS lt FROM pts
    WINDOW w AS (PARTITION BY class ORDER BY fpr, tpr)) GROUP BY class
)"""

ROC_ONE_VS_REST_SQL = "WITH " + _OVR + "\nSELECT class, auc FROM auc"

def _micro_ctes() -> str:
    """Pooled (row, class) ROC with its AUC in CTE ``micro``; expects CTE ``r``."""
    return r"""
m_ovr AS (
  SELECT state_true = 'active' AS pos, state_active_probability AS sc FROM r
  UNION ALL SELECT state_true = 'poised', state_poised_probability FROM r
  UNION ALL SELECT state_true = 'silent', state_silent_probability FROM r
),
m_g AS (SELECT sc, sum(pos::INT) AS p, sum((NOT pos)::INT) AS n FROM m_ovr GROUP BY sc),
m_t AS (SELECT sum(p) AS tp_all, sum(n) AS tn_all FROM m_g),
m_pts AS (
  SELECT sum(n) OVER (ORDER BY sc DESC) / tn_all AS fpr, sum(p) OVER (ORDER BY sc DESC) / tp_all AS tpr
  FROM m_g, m_t
  UNION ALL SELECT 0.0, 0.0
),
micro AS (
  SELECT sum(coalesce((fpr - lf) * (tpr + lt) / 2, 0)) AS auc FROM (
    SELECT fpr, tpr, lag(fpr) OVER (ORDER BY fpr, tpr) AS lf, lag(tpr) OVER (ORDER BY fpr, tpr) AS lt FROM m_pts)
)"""


ROC_MICRO_SQL = "WITH " + _ROWS + "," + _micro_ctes() + "\nSELECT auc FROM micro"

_MACRO = _OVR + r""",
pf AS (SELECT class, fpr, max(tpr) AS hi, min(tpr) AS lo FROM pts GROUP BY ALL),
cells AS (SELECT g2.fpr, k.class FROM (SELECT DISTINCT fpr FROM pf) g2 CROSS JOIN (SELECT DISTINCT class FROM pf) k),
m AS (SELECT cells.class, cells.fpr, pf.hi FROM cells LEFT JOIN pf USING (class, fpr)),
nb AS (
  SELECT m.class, m.fpr, m.hi,
    (SELECT max(q.fpr) FROM pf q WHERE q.class = m.class AND q.fpr < m.fpr) AS x0,
    (SELECT arg_max(q.hi, q.fpr) FROM pf q WHERE q.class = m.class AND q.fpr < m.fpr) AS y0,
    (SELECT min(q.fpr) FROM pf q WHERE q.class = m.class AND q.fpr > m.fpr) AS x1,
    (SELECT arg_min(q.lo, q.fpr) FROM pf q WHERE q.class = m.class AND q.fpr > m.fpr) AS y1
  FROM m
),
mean AS (
  SELECT fpr, avg(CASE WHEN hi IS NOT NULL THEN hi ELSE y0 + (fpr - x0) * (y1 - y0) / (x1 - x0) END) AS mt
  FROM nb GROUP BY fpr
),
macro AS (
  SELECT fpr, mt, sum(coalesce((fpr - lf) * (mt + lm) / 2, 0)) OVER () AS auc FROM (
    SELECT fpr, mt, lag(fpr) OVER (ORDER BY fpr) AS lf, lag(mt) OVER (ORDER BY fpr) AS lm FROM mean)
)"""

ROC_MACRO_SQL = "WITH " + _MACRO + "\nSELECT fpr, mt AS mean_tpr, auc FROM macro"

AUC_TABLE_SQL = "WITH " + _MACRO + "," + _micro_ctes() + r"""
SELECT class, auc FROM auc
UNION ALL SELECT 'micro', auc FROM micro
UNION ALL SELECT 'macro', any_value(auc) FROM macro
"""

ROC_BINARY_SQL = "WITH " + _ROWS + r""",
g AS (SELECT state_active_probability AS sc, sum((state_true = 'active')::INT) AS p,
             sum((state_true <> 'active')::INT) AS n FROM r GROUP BY sc),
t AS (SELECT sum(p) AS tp_all, sum(n) AS tn_all FROM g),
pts AS (
  SELECT sc AS threshold, sum(n) OVER (ORDER BY sc DESC) / tn_all AS fpr,
         sum(p) OVER (ORDER BY sc DESC) / tp_all AS tpr FROM g, t
  UNION ALL SELECT 'Infinity'::DOUBLE, 0.0, 0.0
)
SELECT threshold, fpr, tpr, sum(coalesce((fpr - lf) * (tpr + lt) / 2, 0)) OVER () AS auc FROM (
  SELECT *, lag(fpr) OVER (ORDER BY fpr, tpr) AS lf, lag(tpr) OVER (ORDER BY fpr, tpr) AS lt FROM pts)
"""

CAPPED_LABEL_CATEGORIES_SQL = r"""
WITH c AS (SELECT state_true AS label, count(*) AS count FROM scored_regions WHERE state_true IS NOT NULL GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY count DESC, label) AS rk, count(*) OVER () AS nl FROM c)
SELECT label, CASE WHEN nl <= 4 OR rk <= 3 THEN label ELSE 'Other' END AS category, count FROM k
"""

_SCOPED = r"""
r AS (
  SELECT *, split AS scope FROM scored_regions WHERE state_true IS NOT NULL
  UNION ALL SELECT *, 'all' FROM scored_regions WHERE state_true IS NOT NULL
),
labels AS (SELECT scope, state_true AS l FROM r UNION SELECT scope, state FROM r),
per AS (
  SELECT labels.scope, l, count(*) FILTER (WHERE state_true = l AND state = l) AS tp,
         count(*) FILTER (WHERE state_true = l) AS sup, count(*) FILTER (WHERE state = l) AS pred
  FROM labels JOIN r USING (scope) GROUP BY ALL
),
sc AS (SELECT scope, l, CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS p,
              CASE WHEN sup > 0 THEN tp / sup ELSE 0 END AS rc, sup FROM per),
f AS (SELECT *, CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0 END AS f1 FROM sc),
lp AS (
  SELECT scope, CASE state_true WHEN 'active' THEN state_active_probability
                WHEN 'poised' THEN state_poised_probability WHEN 'silent' THEN state_silent_probability END AS pt,
         state_true IN ('active', 'poised', 'silent') AS known
  FROM r
)"""

CLASSIFIER_EVALUATION_SQL = "WITH " + _SCOPED + r"""
SELECT scope, 'accuracy' AS metric, count(*) FILTER (WHERE state_true = state) / count(*) AS value FROM r GROUP BY scope
UNION ALL SELECT scope, 'balanced_accuracy', avg(rc) FILTER (WHERE sup > 0) FROM f GROUP BY scope
UNION ALL SELECT scope, 'macro_f1', avg(f1) FROM f GROUP BY scope
UNION ALL SELECT scope, 'weighted_f1', sum(f1 * sup) / sum(sup) FROM f GROUP BY scope
UNION ALL SELECT scope, 'per_class_f1/active', coalesce(max(f1) FILTER (WHERE l = 'active'), 0) FROM f GROUP BY scope
UNION ALL SELECT scope, 'per_class_f1/poised', coalesce(max(f1) FILTER (WHERE l = 'poised'), 0) FROM f GROUP BY scope
UNION ALL SELECT scope, 'per_class_f1/silent', coalesce(max(f1) FILTER (WHERE l = 'silent'), 0) FROM f GROUP BY scope
UNION ALL SELECT scope, 'log_loss', avg(-ln(greatest(2.220446049250313e-16, least(1 - 2.220446049250313e-16, pt))))
          FROM lp GROUP BY scope HAVING bool_and(known)
"""
