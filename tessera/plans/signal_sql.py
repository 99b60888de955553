"""Reference SQL (DuckDB dialect) for the interval-path jobs, over views named like the tables.

Each constant states, as a plain relational query, what the matching job in
``tessera.plans.signal`` returns; the tests run both and compare. The range
join here is a naive inequality join, which is fine for checking small data.
"""

# NaN-safe value: the double is round-tripped through text so that every NaN
# bit pattern read from Parquet is recognised.
NAN_AS_ZERO = "CASE WHEN isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)) THEN 0.0 ELSE value END"

_GENES = r"""
lines AS (
  SELECT DISTINCT contig, start, "end", strand, feature, attributes FROM gene_models
),
parsed AS (
  SELECT contig, start - 1 AS start0, "end" AS end0, strand,
    CASE WHEN regexp_matches(attributes, '(^|;)\s*gene_name "([^"]*)"')
         THEN regexp_extract(attributes, '(^|;)\s*gene_name "([^"]*)"', 2) END AS gene_name,
    CASE WHEN regexp_matches(attributes, '(^|;)\s*gene_type "([^"]*)"')
         THEN regexp_extract(attributes, '(^|;)\s*gene_type "([^"]*)"', 2) END AS gene_type
  FROM lines WHERE feature = 'gene'
),
genes AS (
  SELECT DISTINCT contig, start0, end0, strand, gene_name, gene_type
  FROM parsed WHERE gene_type = 'protein_coding'
)"""

_ANCHORS = _GENES + r""",
anchors AS (
  SELECT contig, CASE WHEN strand = '+' THEN start0 ELSE end0 END AS anchor, gene_name, min(strand) AS strand
  FROM genes GROUP BY 1, 2, 3
)"""

_TILES = _ANCHORS + r""",
tiles AS (
  SELECT contig, anchor, gene_name AS name, -1000 + 250 * i AS "offset",
         anchor - 1000 + 250 * i AS start, anchor - 1000 + 250 * i + 1000 AS "end", strand
  FROM anchors CROSS JOIN range(8) AS t(i)
)"""

_MEANS = _TILES + r""",
runs AS (
  SELECT DISTINCT sample, contig, start, "end", """ + NAN_AS_ZERO + r""" AS value
  FROM coverage_runs
),
overlap_sums AS (
  SELECT t.contig, t.anchor, t.name, t."offset", r.sample,
         sum(r.value * (least(t."end", r."end") - greatest(t.start, r.start))) AS covered
  FROM tiles t JOIN runs r
    ON r.contig = t.contig AND r.start < t."end" AND r."end" > t.start
  GROUP BY 1, 2, 3, 4, 5
)"""


def _means_for(sample_filter: str) -> str:
    return _MEANS + rf""",
chosen AS ({sample_filter}),
means AS (
  SELECT t.contig, t.anchor, t.name, t."offset", c.sample,
         coalesce(o.covered, 0.0) / (t."end" - t.start) AS mean
  FROM tiles t CROSS JOIN chosen c
  LEFT JOIN overlap_sums o
    ON o.contig = t.contig AND o.anchor = t.anchor AND o.name IS NOT DISTINCT FROM t.name
   AND o."offset" = t."offset" AND o.sample = c.sample
)"""


_WITH_TOTALS = ("SELECT DISTINCT s.sample_id AS sample, s.total_reads FROM sample_sheet s "
                "WHERE s.total_reads IS NOT NULL AND s.sample_id IN (SELECT sample FROM coverage_runs)")

_RPKM = "WITH " + _means_for(_WITH_TOTALS) + r""",
rpkm AS (
  SELECT m.contig, m.anchor, m.name, m."offset", m.sample, m.mean * 1e9 / c.total_reads AS rpkm
  FROM means m JOIN chosen c USING (sample)
)"""

PROTEIN_CODING_GENES_SQL = "WITH " + _GENES + "\nSELECT contig, start0, end0, strand, gene_name, gene_type FROM genes"

START_SITE_ANCHORS_SQL = "WITH " + _ANCHORS + "\nSELECT contig, anchor, gene_name, strand FROM anchors"

GENE_START_TILES_SQL = ("WITH " + _TILES +
                        '\nSELECT contig, anchor, name, "offset", start, "end", strand FROM tiles')

PEAK_SLIDING_TILES_SQL = r"""
WITH anchors AS (SELECT DISTINCT contig, start AS anchor FROM peaks)
SELECT contig, anchor, -1500 + 100 * i AS "offset", anchor - 1500 + 100 * i AS start,
       anchor - 1500 + 100 * i + 100 AS "end"
FROM anchors CROSS JOIN range(30) AS t(i)
"""

PEAK_TILES_SQL = r"""
SELECT DISTINCT contig, start, "end", name, score AS "offset", start - score AS anchor, strand FROM peaks
"""

COVERAGE_TILE_MEANS_SQL = ("WITH " + _means_for("SELECT DISTINCT sample FROM coverage_runs") +
                           '\nSELECT contig, anchor, name, "offset", sample, mean FROM means')

COVERED_BASE_TOTALS_SQL = r"""
WITH runs AS (
  SELECT DISTINCT sample, contig, start, "end", """ + NAN_AS_ZERO + r""" AS value
  FROM coverage_runs
)
SELECT sample, sum(value * ("end" - start)) AS covered, count(*) AS runs FROM runs GROUP BY sample
"""

UPPER_QUARTILE_FACTORS_SQL = _RPKM + r"""
SELECT sample, coalesce(quantile_cont(rpkm, 0.75) FILTER (WHERE rpkm > 0), 1.0) AS uq
FROM rpkm GROUP BY sample
"""

LOG_SIGNAL_PROFILE_SQL = _RPKM + r"""
SELECT contig, anchor, name, "offset", sample, coalesce(ln(1 + rpkm), 0.0) AS value FROM rpkm
"""

BOUNDED_SIGNAL_PROFILE_SQL = _RPKM + r""",
uq AS (
  SELECT sample, coalesce(quantile_cont(rpkm, 0.75) FILTER (WHERE rpkm > 0), 1.0) AS uq FROM rpkm GROUP BY sample
),
scaled AS (SELECT r.*, r.rpkm / u.uq AS s FROM rpkm r JOIN uq u USING (sample)),
cap AS (SELECT sample, quantile_cont(s, 0.995) AS c FROM scaled GROUP BY sample),
logged AS (SELECT s.*, ln(1 + least(s.s, c.c)) AS x FROM scaled s JOIN cap c USING (sample)),
rng AS (SELECT sample, min(x) AS lo, max(x) AS hi FROM logged GROUP BY sample)
SELECT contig, anchor, name, "offset", sample,
       coalesce(CASE WHEN hi > lo THEN (x - lo) / (hi - lo) ELSE 0.0 END, 0.0) AS value
FROM logged JOIN rng USING (sample)
"""

PEAK_TILE_MEANS_SQL = r"""
WITH peak_tiles AS (SELECT DISTINCT contig, start, "end", name, score, strand FROM peaks),
runs AS (
  SELECT DISTINCT sample, contig, start, "end", """ + NAN_AS_ZERO + r""" AS value FROM coverage_runs
),
chosen AS (SELECT DISTINCT sample FROM coverage_runs),
sums AS (
  SELECT t.contig, t.start, t."end", t.name, t.score, t.strand, r.sample,
         sum(r.value * (least(t."end", r."end") - greatest(t.start, r.start))) AS covered
  FROM peak_tiles t JOIN runs r ON r.contig = t.contig AND r.start < t."end" AND r."end" > t.start
  GROUP BY ALL
)
SELECT t.contig, t.start, t."end", t.name, t.score, t.strand, c.sample,
       coalesce(s.covered, 0.0) / (t."end" - t.start) AS mean
FROM peak_tiles t CROSS JOIN chosen c
LEFT JOIN sums s
  ON s.contig = t.contig AND s.start = t.start AND s."end" = t."end" AND s.name = t.name
 AND s.score = t.score AND s.strand = t.strand AND s.sample = c.sample
"""
