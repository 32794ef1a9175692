"""Encoding, weights, logistic parity with a Newton solver, evaluation fixtures."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from attrition.operators import models as M
from attrition.operators.features import NUMERIC_FEATURES


def feature_rows(spark, rows):
    """rows: (customer_id, split, card_type, label, ten numeric values)."""
    cols = ", ".join(f"{c} double" for c in NUMERIC_FEATURES)
    schema = f"customer_id long, dataset_split string, card_type string, is_churned int, {cols}"
    return spark.createDataFrame(rows, schema)


def test_encoding_learns_levels_from_train_only(spark):
    base = [1.0] * 10
    rows = [(1, "train", "Gold", 0, *base), (2, "train", "Green", 1, *base), (3, "train", "Platinum", 0, *base),
            (4, "test", "Green", 0, *base), (5, "test", "Platinum", 1, *base), (6, "test", "Black", 0, *base),
            (7, "test", None, 0, *base)]
    feats = feature_rows(spark, rows)
    enc = M.card_levels(feats)
    assert enc.names[-2:] == ["card_type_Green", "card_type_Platinum"]
    m = {r["customer_id"]: r["features"][-2:] for r in M.design_matrix(feats, enc).collect()}
    assert [m[i] for i in (4, 5, 6, 7)] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]


def test_caps_and_row_filter(spark):
    def vals(sr, tr, age):
        v = [1.0] * 10
        v[6], v[7], v[9] = sr, tr, age
        return v
    rows = [(1, "train", "Gold", 0, *vals(9.0, 0.5, 30.0)), (2, "train", "Gold", None, *vals(1.0, 1.0, 30.0)),
            (3, "train", "Gold", 1, *vals(1.0, 1.0, None))]
    feats = feature_rows(spark, rows)
    got = M.design_matrix(feats, M.card_levels(feats)).collect()
    assert [r["customer_id"] for r in got] == [1]
    assert got[0]["features"][6:8] == [5.0, 0.5]


def test_class_weights(spark):
    base = [1.0] * 10
    rows = [(i, "train", "Gold", 1 if i < 2 else 0, *base) for i in range(10)]
    feats = feature_rows(spark, rows)
    w = {r["label"]: (r["rows"], r["weight"]) for r in M.class_weights(M.design_matrix(feats, M.card_levels(feats))).collect()}
    assert w == {0: (8, 0.625), 1: (2, 2.5)}


def newton_logistic(x, y, w, iters=50):
    """Minimise 0.5|b|^2 + sum w_i logloss_i with an unpenalised intercept."""
    n, p = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(p + 1)
    reg = np.eye(p + 1)
    reg[0, 0] = 0.0
    for _ in range(iters):
        prob = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (prob - y)) + reg @ beta
        hess = xa.T @ (xa * (w * prob * (1 - prob))[:, None]) + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_newton_solution(spark):
    rng = np.random.default_rng(0)
    n = 400
    x = rng.normal(size=(n, 10)) * np.array([100, 600, 8, 2, 1, 1, 0.5, 0.5, 100, 12]) + 5
    x[:, 5] = 3.0  # a constant feature
    logit = 0.02 * (x[:, 0] - 5) - 1.5 * (x[:, 6] - 5) + 0.3 * rng.normal(size=n) - 1.2
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, "train", "Gold", int(y[i]), *map(float, x[i])) for i in range(n)]
    feats = feature_rows(spark, rows)
    enc = M.card_levels(feats)
    matrix = M.design_matrix(feats, enc)
    stats = M.scaling_stats(matrix, enc)
    weights = M.class_weights(matrix)
    train = M.with_weights(M.train_rows(matrix), weights)
    total = train.agg(F.sum("weight")).first()[0]
    model = M.fit_logistic(M.standardize(train, stats, enc), total)
    coef = {r["position"]: r["coefficient"] for r in M.logistic_coefficients(model, enc, spark).collect()}

    x[:, 6:8] = np.minimum(x[:, 6:8], 5.0)  # the design matrix caps both trend ratios
    mean, std = x.mean(axis=0), x.std(axis=0)
    std[std == 0] = 1.0
    z = (x - mean) / std
    pos = y.sum()
    w = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
    beta = newton_logistic(z, y, w)
    assert coef[0] == pytest.approx(beta[0], abs=1e-4)
    for i in range(10):
        assert coef[i + 1] == pytest.approx(beta[i + 1], abs=1e-4)
    assert coef[6] == 0.0


def confusion_frame(spark, tp, fn, fp, tn, model="m"):
    rows = ([(model, i, 1, 0.9, 1) for i in range(tp)] + [(model, 10_000 + i, 1, 0.1, 0) for i in range(fn)]
            + [(model, 20_000 + i, 0, 0.9, 1) for i in range(fp)] + [(model, 30_000 + i, 0, 0.1, 0) for i in range(tn)])
    return spark.createDataFrame(rows, "model string, customer_id long, actual_churned int, churn_probability double, predicted int")


def test_any_number_of_card_types_is_encoded(spark):
    """1,500 made-up card types; each row has a one in its own level's place."""
    from pyspark.sql import functions as F
    from attrition.operators import models as M
    from attrition.operators.features import NUMERIC_FEATURES
    level = F.format_string("type %04d", "customer_id")
    rows = spark.range(1500).select(F.col("id").alias("customer_id"), F.lit("train").alias("dataset_split"), F.lit(0).alias("is_churned"),
                                    *[F.lit(1.0).alias(c) for c in NUMERIC_FEATURES]).withColumn("card_type", level)
    encoding = M.card_levels(rows)
    n = len(NUMERIC_FEATURES)
    for row in M.design_matrix(rows, encoding).collect():
        places = [i for i, x in enumerate(row.features[n:], 1) if x]
        assert len(row.features) == n + 1499 and places == ([row.customer_id] if row.customer_id else [])


def test_forest_keeps_each_rows_place_between_levels(spark):
    rows = spark.range(40).selectExpr("cast(id % 2 as int) as label", "array(cast(id as double), cast(id % 2 as double)) as features", "1.0d as weight")
    assert M.fit_forest(rows, 2, trees=2, depth=2).getCacheNodeIds()
