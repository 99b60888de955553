"""Reference SQL (DuckDB dialect) for the table-path jobs in ``tessera.plans.tables``."""

# Feature columns of a region table end in '_<integer>'.
FEATURES = r"COLUMNS('_-?[0-9]+$')"


def _nan_as_null(col: str) -> str:
    # round trip through text so every NaN bit pattern read from Parquet is recognised
    return f"CASE WHEN isnan(CAST(CAST({col} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {col} END"


_DISTINCT = "regions AS (SELECT * FROM region_table QUALIFY row_number() OVER (PARTITION BY region) = 1)"

_LONG = _DISTINCT + rf""",
picked AS (SELECT region, contig, kx1_signal, {FEATURES} FROM regions),
unpivoted AS (FROM picked UNPIVOT INCLUDE NULLS (raw FOR feature IN ({FEATURES}))),
long AS (SELECT region, contig, kx1_signal, feature, {_nan_as_null('raw')} AS v FROM unpivoted)"""


def _scaling(src: str, group: str) -> str:
    """CTEs that scale column ``v`` of ``src`` per ``group``; the result CTE is ``scaled`` with column ``value``."""
    return rf"""
g AS (SELECT min(v) AS lo, max(v) AS hi FROM {src}),
filled AS (SELECT *, coalesce(v, 0.0) AS f FROM {src}),
st AS (SELECT {group}, min(f) AS mn, max(f) AS mx,
              coalesce(quantile_cont(f, 0.75) FILTER (WHERE f > 0), 1.0) AS uq FROM filled GROUP BY {group}),
sc AS (SELECT filled.*, f / st.uq AS s, st.mn, st.mx FROM filled JOIN st USING ({group})),
cap AS (SELECT {group}, quantile_cont(s, 0.995) AS c FROM sc GROUP BY {group}),
lg AS (SELECT sc.*, ln(1 + greatest(least(s, c), 0)) AS x FROM sc JOIN cap USING ({group})),
lr AS (SELECT {group}, min(x) AS xl, max(x) AS xh FROM lg GROUP BY {group}),
scaled AS (
  SELECT lg.*,
    CASE WHEN (SELECT lo FROM g) IS NULL OR ((SELECT lo FROM g) >= 0 AND (SELECT hi FROM g) <= 1) THEN v
         WHEN (SELECT lo FROM g) < 0 THEN CASE WHEN mx > mn THEN (f - mn) / (mx - mn) ELSE 0.0 END
         ELSE CASE WHEN xh > xl THEN (x - xl) / (xh - xl) ELSE 0.0 END END AS value
  FROM lg JOIN lr USING ({group})
)"""


_SPLIT = "CASE WHEN contig = 'chr9' THEN 'test' WHEN contig = 'chr8' THEN 'eval' ELSE 'train' END"

SCALED_TABLE_FEATURES_SQL = "WITH " + _LONG + "," + _scaling("long", "feature") + \
    "\nSELECT region, feature, value FROM scaled"

WIDE_TABLE_SPLITS_SQL = "WITH " + _LONG + "," + _scaling("long", "feature") + \
    f"\nSELECT {_SPLIT} AS split, region, feature, value, kx1_signal FROM scaled"

SPLIT_FEATURE_CHECK_SQL = "WITH " + _LONG + rf"""
SELECT {_SPLIT} AS split, count(*) FILTER (WHERE v IS NULL) AS null_count,
       min(coalesce(v, 0.0)) AS min_value, max(coalesce(v, 0.0)) AS max_value,
       count(*) FILTER (WHERE coalesce(v, 0.0) < 0 OR coalesce(v, 0.0) > 1) AS clipped
FROM long GROUP BY 1
"""

CONTIG_HOLDOUT_SQL = "WITH " + _DISTINCT + r"""
SELECT CASE WHEN contig = 'chr9' THEN 'test' WHEN contig = 'chr8' THEN 'eval' ELSE 'train' END AS split,
       region, contig
FROM regions
"""

REGION_CONTIG_KEYS_SQL = r"""
SELECT DISTINCT 'region_table' AS source, region, contig FROM region_table
UNION
SELECT DISTINCT 'region_signal', contig || ':' || start || '-' || "end", contig FROM region_signal
"""

_PIVOT = rf"""
regs AS (SELECT DISTINCT contig, start, "end", name FROM region_signal),
smp AS (SELECT DISTINCT sample FROM region_signal),
avgs AS (SELECT contig, start, "end", name, sample, avg({_nan_as_null('mean')}) AS v
         FROM region_signal GROUP BY ALL),
grid AS (
  SELECT r.contig, r.start, r."end", r.name, s.sample, a.v
  FROM regs r CROSS JOIN smp s
  LEFT JOIN avgs a ON a.contig = r.contig AND a.start = r.start AND a."end" = r."end" AND a.name = r.name
                  AND a.sample = s.sample
)"""

PIVOT_LONG_MEAN_SQL = "WITH " + _PIVOT + r"""
SELECT contig || ':' || start || '-' || "end" AS region_key, name, sample, v AS value FROM grid
"""

LONG_TABLE_SPLITS_SQL = "WITH " + _PIVOT + "," + _scaling("grid", "sample") + rf"""
SELECT {_SPLIT} AS split, contig || ':' || start || '-' || "end" AS region_key, name AS label, sample, value
FROM scaled
"""

REPAIRED_SPLITS_SQL = rf"""
WITH picked AS (SELECT region, contig, {FEATURES} FROM region_table),
unpivoted AS (FROM picked UNPIVOT INCLUDE NULLS (raw FOR feature IN ({FEATURES})))
SELECT {_SPLIT} AS split, region, feature, coalesce({_nan_as_null('raw')}, 0.0) AS value FROM unpivoted
"""

TARGET_SUMMARY_SQL = "WITH " + _DISTINCT + rf"""
SELECT {_SPLIT} AS split, count(*) AS n, min(kx1_signal) AS min,
       quantile_cont(kx1_signal, 0.25) AS p25, quantile_cont(kx1_signal, 0.5) AS p50,
       quantile_cont(kx1_signal, 0.75) AS p75, max(kx1_signal) AS max, avg(kx1_signal) AS mean
FROM regions WHERE kx1_signal IS NOT NULL GROUP BY 1
"""

# Stated for tables with at least ten target values (ten bins).
TARGET_DECILE_BINS_SQL = "WITH " + _DISTINCT + r""",
t AS (SELECT region, kx1_signal FROM regions WHERE kx1_signal IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(kx1_signal, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])))
             AS edges FROM t)
SELECT region, kx1_signal,
       CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: x < kx1_signal)) AS INTEGER) AS bin
FROM t, e
"""
