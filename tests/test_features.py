from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_rows
from tests.frames import make_df, samples, values
from tillstar.operators.features import encoding, profiling
from tillstar.operators.features.scaling import MinMaxScaling
from tillstar.operators.features.splitting import train_test_split
from tillstar.operators.relational import quantiles
from tillstar.plans.preprocessing import prepare_features
from tillstar.queries import features, inputs, sales
from tillstar.sources.exports import read_csv, write_parquet


def test_restored_scaling_applies_to_new_rows_without_clipping(spark):
    fitted = MinMaxScaling.fit(
        samples(spark, [[0, 7, nan], [4, 7, nan], [inf, 7, nan]])
    )
    scaling = MinMaxScaling.from_table(fitted.to_table(spark))
    scaled = scaling.apply(samples(spark, [[1, 7, 1], [6, 9, 1], [nan, -inf, 1]]))
    assert_rows(
        scaled.rows.drop("class"),
        [(0, 0.25, 0.0, None), (1, 1.5, 0.0, None), (2, None, None, None)],
    )


def test_one_hot_keeps_every_category_in_code_point_order(spark):
    labelled = samples(spark, [0, 0, 0, 0], ["b.1", "b.1", "C", None])
    encoded_df = encoding.one_hot(labelled, labelled.classes())
    assert encoded_df.columns == ["no.", "class_C", "class_b.1"]
    assert_rows(encoded_df, [(0, 0.0, 1.0), (1, 0.0, 1.0), (2, 1.0, 0.0)])


def test_one_hot_disambiguates_classes_differing_only_in_case(spark, tmp_path):
    labelled = samples(spark, [0, 0, 0], ["rose", "Rose", "tulip"])
    stored_df = write_parquet(
        encoding.one_hot(labelled, labelled.classes()), str(tmp_path)
    )
    assert stored_df.columns == ["no.", "class_Rose#0", "class_rose#1", "class_tulip"]
    assert_rows(stored_df, [(0, 0.0, 1.0, 0.0), (1, 1.0, 0.0, 0.0), (2, 0.0, 0.0, 1.0)])


def test_summary_interpolates_quartiles_and_lists_features_without_values(spark):
    summary_df = profiling.summary_statistics(
        samples(spark, [[n, nan] for n in (1, 2, 3, 4)])
    )
    expected_stats = (
        "size 0.0 (cm)",
        4,
        2.5,
        (5 / 3) ** 0.5,
        1.0,
        1.75,
        2.5,
        3.25,
        4.0,
    )
    assert_rows(summary_df, [expected_stats, ("size 1.0 (cm)", 0, *[None] * 7)])


def test_constant_feature_has_null_correlation(spark):
    matrix = profiling.correlation_matrix(samples(spark, [[0.1, n] for n in range(37)]))
    assert values(matrix.orderBy("feature_x", "feature_y"), "r") == [
        None,
        None,
        None,
        1.0,
    ]


def test_box_statistics_for_group_spanning_multiple_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 9)
    rng = np.random.default_rng(4)
    groups = {
        "hot": rng.standard_t(2, 3001).round(2),
        "one": np.ones(1),
        "two": np.array([1.0, 5.0]),
    }
    rows = [(name, value) for name, group in groups.items() for value in group.tolist()]
    expected = []
    for name, group in groups.items():
        q1, median, q3 = np.quantile(group, [0.25, 0.5, 0.75])
        inliers = group[np.abs(group - (q1 + q3) / 2) <= 2 * (q3 - q1) + 1e-9]
        expected.append(
            (
                name,
                len(group),
                q1,
                median,
                q3,
                inliers.min(),
                inliers.max(),
                len(group) - len(inliers),
            )
        )
    stats_df = quantiles.box_statistics(
        make_df(spark, rows, name="string", price="double"), "name", "price"
    )
    assert_rows(stats_df, expected)


@pytest.mark.parametrize(
    ("rows", "test_size", "train_rows"), [(150, 0.2, 120), (90, 0.3, 62), (1, 0.2, 0)]
)
def test_splits_have_exact_sizes(spark, rows, test_size, train_rows):
    split = train_test_split(samples(spark, range(rows)), test_size)
    assert (split.train.rows.count(), split.test.rows.count()) == (
        train_rows,
        rows - train_rows,
    )


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    table = samples(spark, range(50))
    shuffled = train_test_split(table).samples.rows.collect()
    assert_rows(
        train_test_split(table.with_rows(table.rows.repartition(7))).samples.rows,
        shuffled,
    )
    assert set(train_test_split(table, seed=1).samples.rows.collect()) != set(shuffled)
    assert sorted(
        values(train_test_split(table, shuffle=False).test.rows, "no.")
    ) == list(range(40, 50))


@pytest.mark.parametrize("test_size", [0, 1, -0.1, nan])
def test_split_rejects_invalid_test_size(spark, test_size):
    with pytest.raises(ValueError, match="test_size"):
        train_test_split(samples(spark, [1]), test_size)


def test_preprocessing_writes_disjoint_splits_and_run_metadata(spark, tmp_path):
    table = samples(spark, [[n, n % 3] for n in (*range(9), 500, nan)], "ababababbba")
    run_df = prepare_features(table, str(tmp_path))
    assert_rows(run_df, [(10, 1, list(table.features), ["a", "b"], 8, 2, [1, 0])])
    assert_rows(spark.read.schema(run_df.schema).json(f"{tmp_path}/run"), run_df)
    train_ids, test_ids = (
        values(spark.read.parquet(f"{tmp_path}/{split}"), "no.")
        for split in ("train", "test")
    )
    assert (len(train_ids), sorted(train_ids + test_ids)) == (8, list(range(10)))
    assert values(read_csv(spark, f"{tmp_path}/summary"), "max") == ["1.0", "1.0"]


@pytest.mark.parametrize("dataset", ["sf0.01"], indirect=True)
def test_synthetic_samples_preserve_ids_classes_and_class_means(spark, dataset):
    real = brute_force.load_iris_points(dataset).labelled()
    synthetic = (
        features.synthetic_samples(spark, dataset).orderBy("sample_id").toPandas()
    )
    assert (synthetic.sample_id.tolist(), synthetic.class_name.tolist()) == (
        list(real.ids),
        list(real.labels),
    )
    for name in set(real.labels):
        means = synthetic[synthetic.class_name == name].iloc[:, 1:5].mean().tolist()
        assert means == pytest.approx(
            real.vectors[real.labels == name].mean(axis=0), abs=0.15
        )


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"], indirect=True)
class TestSketches:
    def test_quartile_estimates_are_within_rank_error_bound(self, spark, dataset):
        lines_by_country = (
            inputs.sales_lines(spark, dataset).toPandas().groupby("country")
        )
        estimates = sales.approx_line_quartiles(spark, dataset).collect()
        assert len(estimates) == 3 * len(lines_by_country)
        for row in estimates:
            observed = lines_by_country.get_group(row.country)[row.measure]
            assert (row.n, row.min, row.max) == (
                len(observed),
                observed.min(),
                observed.max(),
            )
            for quantile, estimate in (
                (0.25, row.q1),
                (0.5, row.median),
                (0.75, row.q3),
            ):
                assert (observed < estimate).sum() <= (quantile + 0.001) * row.n + 1
                assert (observed <= estimate).sum() >= (quantile - 0.001) * row.n - 1

    def test_small_distinct_counts_are_exact(self, spark, dataset):
        expected_df = spark.sql(
            """SELECT stock_code, count(*), count(DISTINCT invoice_no),
                      count(DISTINCT nullif(customer_id, -1)) FROM {lines} GROUP BY stock_code""",
            lines=inputs.sales_lines(spark, dataset),
        )
        assert_rows(sales.approx_distinct_buyers(spark, dataset), expected_df)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    lines_df = spark.range(90_000).selectExpr(
        "'A' AS stock_code", "string(id) AS invoice_no", "id DIV 3 AS customer_id"
    )
    [baseline] = profiling.approximate_product_reach(lines_df).collect()
    [with_duplicates] = profiling.approximate_product_reach(
        lines_df.union(lines_df).repartition(5)
    ).collect()
    assert (baseline.invoices, baseline.customers) == pytest.approx(
        (90_000, 30_000), rel=0.05
    )
    assert (with_duplicates.invoices, with_duplicates.customers) == (
        baseline.invoices,
        baseline.customers,
    )
