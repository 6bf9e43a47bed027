"""DuckDB reference SQL for the ``clusters`` queries that do not fit a model."""

from tillstar.queries.inputs_sql import SCALED_FLOWERS, per_feature

SQUARED_DISTANCE = per_feature("(a.{0} - b.{0}) * (a.{0} - b.{0})", " + ")

CLUSTER_CENTERS = f"""
WITH {SCALED_FLOWERS},
centers AS (
    SELECT class_name, count(*) AS size, {per_feature("avg({0}) AS {0}")}
    FROM scaled GROUP BY class_name
)
SELECT *, sum(inertia) OVER () AS total_inertia
FROM (SELECT b.*, sum({SQUARED_DISTANCE}) AS inertia
      FROM scaled a JOIN centers b ON a.class_name = b.class_name GROUP BY ALL)
"""

_PAIR_COUNT_TEMPLATE = "SELECT sum(size * (size - 1) / 2) FROM (SELECT count(*) AS size FROM labelled GROUP BY {})"
ADJUSTED_RAND_INDEX = f"""
WITH labelled AS (
    SELECT class_name, class_code FROM flower_samples JOIN flower_reviews USING (sample_id)
    WHERE class_name IS NOT NULL AND class_code IS NOT NULL
),
sums AS (
    SELECT count(*) AS samples, count(DISTINCT class_name) AS classes,
           count(DISTINCT class_code) AS clusters, ({_PAIR_COUNT_TEMPLATE.format("class_name, class_code")}) AS i,
           ({_PAIR_COUNT_TEMPLATE.format("class_name")}) AS a, ({_PAIR_COUNT_TEMPLATE.format("class_code")}) AS b
    FROM labelled
)
SELECT samples, classes, clusters, coalesce((i - e) / nullif((a + b) / 2 - e, 0), 1) AS ari
FROM (SELECT *, a * b / nullif(samples * (samples - 1) / 2, 0) AS e FROM sums)
"""

SILHOUETTE_BY_CLASS = f"""
WITH {SCALED_FLOWERS},
distances AS (
    SELECT a.sample_id, a.class_name, b.class_name AS other, avg(sqrt({SQUARED_DISTANCE})) AS mean
    FROM scaled a JOIN scaled b ON a.sample_id != b.sample_id GROUP BY ALL
),
means AS (
    SELECT sample_id, min(mean) FILTER (other = class_name) AS a,
           min(mean) FILTER (other != class_name) AS b
    FROM distances GROUP BY sample_id
),
scores AS (
    SELECT class_name,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
                ELSE (b - a) / greatest(a, b) END AS score
    FROM scaled LEFT JOIN means USING (sample_id)
)
SELECT class_name, count(*) AS size, avg(score) AS silhouette,
       (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY class_name
"""
