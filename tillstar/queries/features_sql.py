"""DuckDB reference SQL for the ``features`` queries."""

from tillstar.queries.audits_sql import IS_OUTLIER, QUARTILES
from tillstar.queries.inputs_sql import (
    SCALED_FEATURES,
    SCALED_FLOWERS,
    unpivot_features_sql,
    per_feature,
)

_FEATURE_NAMES = (
    f"""features(feature, place) AS (VALUES {per_feature("('{0}', {1})")})"""
)
_FINITE_VALUES = f"""{_FEATURE_NAMES},
finite AS (SELECT * FROM ({unpivot_features_sql("flower_samples")}) WHERE isfinite(value))"""
_BINS = f"""{SCALED_FLOWERS},
bins AS (
    SELECT *, least(floor(20 * value + 1e-9), 19)::INT AS bin FROM ({unpivot_features_sql("scaled")})
)"""

FEATURE_PREPROCESSING_REPORT = f"""
WITH {SCALED_FLOWERS}, {_FEATURE_NAMES},
cells AS ({unpivot_features_sql("complete")}),
outliers AS (
    SELECT feature, count(*) FILTER ({IS_OUTLIER}) AS found
    FROM cells JOIN (SELECT feature, {QUARTILES} FROM cells GROUP BY feature) USING (feature)
    GROUP BY feature
)
SELECT count(*) AS n_rows, (SELECT count(*) FROM flower_samples) - count(*) AS dropped_rows,
       (SELECT list(feature ORDER BY place) FROM features) AS feature_columns,
       coalesce(list(DISTINCT class_name ORDER BY class_name), []) AS class_labels,
       count(*) FILTER (split = 'train') AS train_size,
       count(*) FILTER (split = 'test') AS test_size,
       (SELECT list(coalesce(found, 0) ORDER BY place)
        FROM features LEFT JOIN outliers USING (feature)) AS outlier_counts
FROM shuffled
"""

ATTACH_DECODED_LABELS = f"""
SELECT sample_id, {per_feature("{0}")}, class_code, flower_classes.class_name AS reviewed_class
FROM flower_samples LEFT JOIN flower_reviews USING (sample_id)
LEFT JOIN flower_classes USING (class_code)
"""

MIN_MAX_SCALE = f"""
SELECT sample_id, {SCALED_FEATURES}, class_name
FROM (SELECT sample_id, {per_feature("CASE WHEN isfinite({0}) THEN {0} END AS {0}")}, class_name
      FROM flower_samples)
"""

FEATURE_RANGES = f"""
WITH {_FINITE_VALUES}
SELECT feature, round(min(value), 3) AS min, round(max(value), 3) AS max
FROM features LEFT JOIN finite USING (feature) GROUP BY feature
"""

CLASS_DISTRIBUTION = """
SELECT class_name, count(*) AS samples FROM flower_samples WHERE class_name IS NOT NULL GROUP BY ALL
"""

ONE_HOT_CLASSES = """
WITH labelled AS (SELECT * FROM flower_samples WHERE class_name IS NOT NULL),
cells AS (
    SELECT sample_id, class_name, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT *, (SELECT list(DISTINCT class_name ORDER BY class_name) FROM labelled) AS names
          FROM labelled)
)
SELECT sample_id, 'class_' || name AS column_name, (place - 1)::INT AS position,
       (class_name = name)::DOUBLE AS indicator
FROM cells
"""

SUMMARY_STATS = f"""
WITH {_FINITE_VALUES}
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       {QUARTILES}, max(value) AS max
FROM features LEFT JOIN finite USING (feature) GROUP BY feature
"""

CORRELATION_MATRIX = f"""
WITH {_FINITE_VALUES},
pairs AS (
    SELECT feature AS feature_x, unnest((SELECT list(feature) FROM features)) AS feature_y
    FROM features
),
measured AS (
    SELECT x.feature AS feature_x, y.feature AS feature_y, count(*) AS n,
           CASE WHEN count(DISTINCT x.value) > 1 AND count(DISTINCT y.value) > 1
                THEN corr(x.value, y.value) END AS r
    FROM finite x JOIN finite y USING (sample_id) GROUP BY ALL
)
SELECT feature_x, feature_y, coalesce(n, 0) AS n, r
FROM pairs LEFT JOIN measured USING (feature_x, feature_y)
"""

BOX_STATS_OUTLIERS = f"""
WITH {SCALED_FLOWERS}, cells AS ({unpivot_features_sql("scaled")})
SELECT feature, q1, median, q3, min(value) FILTER (NOT {IS_OUTLIER}) AS whisker_low,
       max(value) FILTER (NOT {IS_OUTLIER}) AS whisker_high,
       count(*) FILTER ({IS_OUTLIER}) AS outliers
FROM cells JOIN (SELECT feature, {QUARTILES} FROM cells GROUP BY feature) USING (feature)
GROUP BY feature, q1, median, q3
"""

CLASS_HISTOGRAMS = f"""
WITH {_BINS} SELECT feature, class_name, bin, count(*) AS samples FROM bins GROUP BY ALL
"""

PAIR_DENSITY = f"""
WITH {_BINS}
SELECT x.feature AS feature_x, y.feature AS feature_y, x.class_name, x.bin AS bin_x, y.bin AS bin_y,
       count(*) AS samples
FROM bins x JOIN bins y ON x.sample_id = y.sample_id AND x.place < y.place GROUP BY ALL
"""

TRAIN_TEST_SPLIT = (
    f"WITH {SCALED_FLOWERS} SELECT sample_id, position, split FROM shuffled"
)

SPLIT_CLASS_DISTRIBUTION = f"""
WITH {SCALED_FLOWERS}
SELECT ordering, class_name, count(*) FILTER (trains) AS train_rows,
       count(*) FILTER (NOT trains) AS test_rows, count(*) AS total_rows
FROM (SELECT 'shuffled' AS ordering, class_name, split = 'train' AS trains FROM shuffled
      UNION ALL
      SELECT 'source', class_name,
             row_number() OVER (ORDER BY sample_id) <= floor(0.8 * count(*) OVER ())
      FROM complete)
GROUP BY ALL
"""
