"""DuckDB reference SQL for the ``classifiers`` queries that do not fit a model."""

from tillstar.queries.clusters_sql import SQUARED_DISTANCE
from tillstar.queries.inputs_sql import SCALED_FLOWERS

KNN_PREDICTIONS = f"""
WITH {SCALED_FLOWERS},
nearest AS (
    SELECT a.sample_id, a.class_name, b.sample_id AS neighbor, b.class_name AS candidate,
           row_number() OVER (
               PARTITION BY a.sample_id ORDER BY round({SQUARED_DISTANCE}, 12), b.sample_id
           ) AS place
    FROM shuffled a JOIN shuffled b ON a.split = 'test' AND b.split = 'train'
    QUALIFY place <= 5
)
SELECT sample_id, class_name, list(neighbor ORDER BY place) AS neighbor_ids,
       first(candidate ORDER BY votes DESC, candidate) AS predicted, max(votes)::INT AS votes
FROM (SELECT *, count(*) OVER (PARTITION BY sample_id, candidate) AS votes FROM nearest)
GROUP BY sample_id, class_name
"""

_CLASS_SCORES = """
labelled AS (
    SELECT flower_classes.class_name AS truth, flower_samples.class_name AS predicted
    FROM flower_samples JOIN flower_reviews USING (sample_id) JOIN flower_classes USING (class_code)
    WHERE flower_samples.class_name IS NOT NULL
),
counts AS (
    SELECT label, count(*) FILTER (truth = label) AS true_rows,
           count(*) FILTER (predicted = label) AS predicted_rows,
           count(*) FILTER (truth = predicted) AS agreeing_rows
    FROM (SELECT *, unnest(list_distinct([truth, predicted])) AS label FROM labelled) GROUP BY label
),
class_scores AS (
    SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM (SELECT *, coalesce(agreeing_rows / nullif(predicted_rows, 0), 0) AS "precision",
                 coalesce(agreeing_rows / nullif(true_rows, 0), 0) AS recall
          FROM counts)
)"""

CLASSIFICATION_METRICS = f"""
WITH {_CLASS_SCORES}
SELECT (SELECT count(*) FROM labelled) AS samples, count(*) AS classes,
       (SELECT avg((truth = predicted)::INT) FROM labelled) AS accuracy,
       avg("precision") AS "precision", avg(recall) AS recall, avg(f1) AS f1
FROM class_scores
"""

PER_CLASS_METRICS = f"WITH {_CLASS_SCORES} SELECT * FROM class_scores"

CONFUSION_MATRIX = f"""
WITH {_CLASS_SCORES} SELECT truth, predicted, count(*) AS samples FROM labelled GROUP BY ALL
"""
