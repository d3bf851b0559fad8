"""Models against SQL statements, NumPy re-implementations and hand cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from climalytics.ml import gmm as G
from climalytics.ml import kmeans as K
from climalytics.ml import linear as L
from climalytics.ml import naive_bayes as NB
from climalytics.ml import neighbours as NN
from climalytics.ml.common import first_distinct_features, training_points
from conftest import assert_same_rows, duck_for

SQL_CASES = [
    (NN.nearest_neighbours_job, NN.NEAREST_NEIGHBOURS_SQL),
    (NN.knn_classify_job, NN.KNN_CLASSIFY_SQL),
    (NN.points_within_radius_job, NN.POINTS_WITHIN_RADIUS_SQL),
    (NN.moving_window_classify_job, NN.MOVING_WINDOW_CLASSIFY_SQL),
    (NB.naive_bayes_fit_job, NB.NAIVE_BAYES_FIT_SQL),
    (NB.naive_bayes_classify_job, NB.NAIVE_BAYES_CLASSIFY_SQL),
]


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, request, where, job, sql):
    data_dir = request.getfixturevalue(where)
    actual = job(spark, data_dir).toPandas()
    expected = duck_for(data_dir).execute(sql).df()
    assert_same_rows(actual, expected, tol=1e-9)


def _numpy_points(data_dir, labelled=False):
    where = "features IS NOT NULL AND len(features) = 5 AND list_count(features) = 5"
    if labelled:
        where += " AND label IS NOT NULL"
    df = duck_for(data_dir).execute(
        f"SELECT point_id, label, features FROM feature_points WHERE {where} ORDER BY point_id").df()
    return df.point_id.to_numpy(), df.label.to_numpy(), np.stack(df.features.to_numpy()).astype(float)


def test_kmeans_matches_numpy(spark, sf_small):
    ids, _, x = _numpy_points(sf_small)
    c = x[:2].copy()
    steps = 0
    for steps in range(1, 101):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = c.copy()
        for j in range(2):
            if (a == j).any():
                new[j] = x[a == j].mean(axis=0)
        shift = ((new - c) ** 2).sum()
        c = new
        if shift <= 1e-3:
            break
    rows = K.kmeans_fit_job(spark, sf_small).orderBy("cluster").collect()
    assert rows[0].iterations == steps
    np.testing.assert_allclose(np.array([r.centre for r in rows]), c, rtol=1e-9, atol=1e-9)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    assert [r.size for r in rows] == [int((d.argmin(axis=1) == j).sum()) for j in range(2)]
    cost = K.kmeans_cost_job(spark, sf_small).first()
    assert math.isclose(cost.cost, d.min(axis=1).sum(), rel_tol=1e-9)
    assert cost.n_points == len(x)


def test_kmeans_hand_case(spark):
    pts = spark.createDataFrame([(i, [v]) for i, v in enumerate([0.0, 2.0, 10.0, 12.0])],
                                "point_id long, features array<double>")
    model = K.fit_kmeans(training_points(pts, dim=1), k=2, init=np.array([[0.0], [12.0]]), dim=1)
    np.testing.assert_allclose(model.centres.ravel(), [1.0, 11.0])


def _numpy_gmm(x, k=3, tol=1e-3, reg=1e-6):
    means = []
    for v in x:
        if not any(np.array_equal(v, m) for m in means):
            means.append(v)
        if len(means) == k:
            break
    means = np.array(means)
    d = x.shape[1]
    w = np.full(k, 1.0 / k)
    covs = np.array([np.eye(d)] * k)
    it = 0
    while it < 100:
        logp = np.zeros((len(x), k))
        for j in range(k):
            diff = x - means[j]
            prec = np.linalg.inv(covs[j])
            _, logdet = np.linalg.slogdet(covs[j])
            logp[:, j] = (np.log(w[j]) - 0.5 * (d * np.log(2 * np.pi) + logdet)
                          - 0.5 * np.einsum("ni,ij,nj->n", diff, prec, diff))
        m = logp.max(axis=1, keepdims=True)
        r = np.exp(logp - m)
        r /= r.sum(axis=1, keepdims=True)
        nk = r.sum(axis=0)
        nw = nk / len(x)
        nm = (r.T @ x) / nk[:, None]
        nc = np.array([((r[:, j, None] * (x - nm[j])).T @ (x - nm[j])) / nk[j] + reg * np.eye(d)
                       for j in range(k)])
        change = np.abs(nw - w).sum() + np.abs(nm - means).sum() + np.abs(nc - covs).sum()
        w, means, covs = nw, nm, nc
        it += 1
        if change <= tol:
            break
    return w, means, covs, it


def test_gmm_matches_numpy(spark, sf_small):
    _, _, x = _numpy_points(sf_small)
    w, means, covs, it = _numpy_gmm(x)
    rows = G.gmm_fit_job(spark, sf_small).orderBy("component").collect()
    assert rows[0].iterations == it
    np.testing.assert_allclose([r.weight for r in rows], w, rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose([r.mean for r in rows], means, rtol=1e-6, atol=1e-7)
    np.testing.assert_allclose([r.covariance for r in rows], covs, rtol=1e-6, atol=1e-7)
    resp = G.gmm_responsibilities_job(spark, sf_small).collect()
    assert all(math.isclose(sum(r.responsibilities), 1.0) for r in resp)
    logp = np.column_stack([
        np.log(w[j]) - 0.5 * (5 * np.log(2 * np.pi) + np.linalg.slogdet(covs[j])[1]
                              + np.einsum("ni,ij,nj->n", x - means[j], np.linalg.inv(covs[j]), x - means[j]))
        for j in range(3)])
    top = logp.max(axis=1, keepdims=True)
    total = np.exp(logp - top).sum(axis=1, keepdims=True)
    ids = _numpy_points(sf_small)[0]
    expected = dict(zip(ids, np.exp(logp - top) / total))
    for r in resp:
        np.testing.assert_allclose(r.responsibilities, expected[r.point_id], atol=1e-6)
    ll = G.gmm_log_likelihood_job(spark, sf_small).first()
    assert math.isclose(ll.log_likelihood, (top + np.log(total)).sum(), rel_tol=1e-8) and ll.n_points == len(x)


def test_mixture_starts_from_distinct_points(spark):
    pts = spark.range(5_000).selectExpr("id as point_id", "array(if(id < 4000, 1D, double(id % 3))) as features")
    assert first_distinct_features(training_points(pts, dim=1), 3, dim=1).ravel().tolist() == [1.0, 2.0, 0.0]
    with pytest.raises(ValueError):
        first_distinct_features(training_points(pts, dim=1), 4, dim=1)


def test_gmm_hand_case(spark):
    pts = spark.createDataFrame([(0, [0.0]), (1, [2.0])], "point_id long, features array<double>")
    model = G.fit_gmm(training_points(pts, dim=1), k=1, reg=0.0, dim=1, max_iter=1)
    assert math.isclose(model.weights[0], 1.0)
    assert math.isclose(model.means[0][0], 1.0)
    assert math.isclose(model.covariances[0][0][0], 1.0)


def _sigmoid(z):
    return np.where(z >= 0, 1 / (1 + np.exp(-np.abs(z))), np.exp(-np.abs(z)) / (1 + np.exp(-np.abs(z))))


def test_logistic_matches_numpy(spark, sf_small):
    _, lab, x = _numpy_points(sf_small, labelled=True)
    y = np.where(lab == 1, 1.0, -1.0)
    w = np.zeros(5)
    g0 = ((_sigmoid(y * (x @ w)) - 1) * y) @ x
    for _ in range(10):
        w = w - ((_sigmoid(y * (x @ w)) - 1) * y) @ x
    fit = L.logistic_fit_job(spark, sf_small).first()
    np.testing.assert_allclose(fit.weights, w, rtol=1e-9, atol=1e-9)
    grad = L.logistic_gradient_job(spark, sf_small).first()
    np.testing.assert_allclose(grad.gradient, g0, rtol=1e-9)
    np.testing.assert_allclose(grad.gradient, -0.5 * (y @ x), rtol=1e-9)
    assert grad.n_rows == len(x)


def test_logistic_one_step_hand_case(spark):
    pts = spark.createDataFrame([(0, 1, [2.0])], "point_id long, label int, features array<double>")
    model = L.fit_logistic(training_points(pts, dim=1, labelled=True), iterations=1, dim=1)
    assert math.isclose(model.weights[0], 1.0)


def test_svm_matches_numpy(spark, sf_small):
    _, lab, x = _numpy_points(sf_small, labelled=True)
    t = np.where(lab == 1, 1.0, -1.0)
    w = np.zeros(5)
    n = len(x)
    steps = 1000
    for _ in range(steps):
        s = x @ w
        v = t * s < 1
        w = w - 0.01 * (w + 2 * ((s[v] - t[v]) @ x[v]) / n)
    pts = training_points(L.read_table(spark, sf_small, "feature_points"), labelled=True)
    model = L.fit_svm(pts, iterations=steps)
    assert model.passes < 100
    np.testing.assert_allclose(model.weights, w, rtol=1e-9, atol=1e-12)
    grad = L.svm_gradient_job(spark, sf_small).first()
    np.testing.assert_allclose(grad.gradient, -2 * (t @ x), rtol=1e-9)
    assert grad.n_violations == n


def test_svm_one_step_hand_case(spark):
    pts = spark.createDataFrame([(0, 1, [2.0])], "point_id long, label int, features array<double>")
    model = L.fit_svm(training_points(pts, dim=1, labelled=True), iterations=1, average=False, dim=1)
    assert math.isclose(model.weights[0], 0.04)


def test_neighbour_tie_rules(spark):
    train = spark.createDataFrame([(1, 0, [1.0]), (2, 1, [-1.0])],
                                  "point_id long, label int, features array<double>")
    probe = spark.createDataFrame([(1, [0.0])], "probe_id long, features array<double>")
    assert NN.knn_classify(train, probe, k=2, dim=1).first().label == 1
    assert NN.radius_classify(train, probe, radius=1.0, dim=1).first().label == 0
    empty = NN.radius_classify(train, probe, radius=0.5, dim=1).first()
    assert empty.n_neighbours == 0 and empty.label is None and empty.mean_label is None


def test_naive_bayes_hand_case(spark):
    recs = spark.createDataFrame(
        [(1, "x", "u", 0), (2, "x", "v", 0), (3, "x", "u", 1), (4, "y", "u", 1), (5, "y", "v", 1)],
        "record_id long, cloud_cover string, wind string, label int")
    probes = spark.createDataFrame([(1, "x", "u")], "probe_id long, cloud_cover string, wind string")
    r = NB.classify_naive_bayes(NB.fit_naive_bayes(recs), probes).first()
    assert math.isclose(r.score_0, 1 / 5) and math.isclose(r.score_1, 2 / 15) and r.label == 0


def test_holdout_accuracy(spark, sf_small):
    from climalytics.ml import evaluation as EV

    rows = {r.model: r for r in EV.model_holdout_accuracy_job(spark, sf_small).collect()}
    assert set(rows) == {"logistic", "svm", "naive_bayes"}
    _, lab, _ = _numpy_points(sf_small, labelled=True)
    for name in ("logistic", "svm"):
        r = rows[name]
        assert r.n_train + r.n_test == len(lab) and 0.5 < r.accuracy <= 1.0
    # Naive Bayes by hand on the same split.
    recs = NB.read_table(spark, sf_small, "categorical_observations").where(
        "cloud_cover IS NOT NULL AND wind IS NOT NULL AND label IS NOT NULL")
    train, test = EV.split(recs, "record_id")
    tr = train.toPandas()
    counts = tr.groupby("label").size()
    right = total = 0
    for t in test.toPandas().itertuples():
        score = {}
        for c, nc in counts.items():
            sub = tr[tr.label == c]
            score[c] = (nc / len(tr)) * ((sub.cloud_cover == t.cloud_cover).sum() / nc) * \
                ((sub.wind == t.wind).sum() / nc)
        if score.get(0, 0) == 0 and score.get(1, 0) == 0:
            continue
        pred = 1 if score.get(1, 0) > score.get(0, 0) else 0
        total += 1
        right += pred == t.label
    assert rows["naive_bayes"].n_test == total
    assert math.isclose(rows["naive_bayes"].accuracy, right / total)


def test_saved_models_score_as_before(spark, sf_tiny, scratch_dir):
    labelled = training_points(L.read_table(spark, sf_tiny, "feature_points"), labelled=True)
    probes = L.read_table(spark, sf_tiny, "query_points")
    for name, model in (("logistic", L.fit_logistic(labelled)), ("svm", L.fit_svm(labelled, iterations=20))):
        model.save(spark, f"{scratch_dir}/{name}")
        back = L.LinearModel.load(spark, f"{scratch_dir}/{name}")
        assert back.score(probes).collect() == model.score(probes).collect()
    mixture = G.fit_gmm(labelled, max_iter=2)
    mixture.save(spark, f"{scratch_dir}/mixture")
    back = G.GaussianMixture.load(spark, f"{scratch_dir}/mixture")
    assert back.responsibilities(labelled).collect() == mixture.responsibilities(labelled).collect()
    centres = K.fit_kmeans(labelled, k=2)
    centres.save(spark, f"{scratch_dir}/kmeans")
    np.testing.assert_array_equal(K.KMeansModel.load(spark, f"{scratch_dir}/kmeans").centres, centres.centres)
    counts = NB.fit_naive_bayes(NB.read_table(spark, sf_tiny, "categorical_observations"))
    NB.save_naive_bayes(counts, f"{scratch_dir}/bayes")
    assert_same_rows(NB.load_naive_bayes(spark, f"{scratch_dir}/bayes").toPandas(), counts.toPandas())


def test_linear_predictions_match_numpy(spark, sf_small):
    points = np.array([r.features for r in L.read_table(spark, sf_small, "query_points").orderBy("probe_id").collect()])
    for job, fit in ((L.linear_predict_job, L.svm_fit_job), (L.logistic_predict_job, L.logistic_fit_job)):
        score = points @ np.array(fit(spark, sf_small).first().weights)
        rows = job(spark, sf_small).orderBy("probe_id").collect()
        np.testing.assert_allclose([r.score for r in rows], score, rtol=1e-9)
        assert [r.label for r in rows] == (score > 0).astype(int).tolist()
        if "probability" in rows[0]:
            np.testing.assert_allclose([r.probability for r in rows], _sigmoid(score), rtol=1e-9)


def test_sampled_start_is_repeatable_and_uses_points(spark, sf_small):
    first, second = (K.kmeans_fit_sampled_start_job(spark, sf_small).orderBy("cluster").collect() for _ in range(2))
    assert first == second and len(first) == 2


def test_mixture_sizes_match_numpy(spark, sf_tiny):
    _, _, x = _numpy_points(sf_tiny)
    rows = G.mixture_sizes(training_points(G.read_table(spark, sf_tiny, "feature_points")), largest=3).collect()
    for k, r in enumerate(rows, 1):
        w, means, covs, it = _numpy_gmm(x, k)
        density = sum(w[j] * np.exp(-0.5 * np.einsum("ni,ij,nj->n", x - means[j], np.linalg.inv(covs[j]), x - means[j]))
                      / np.sqrt((2 * np.pi) ** 5 * np.linalg.det(covs[j])) for j in range(k))
        assert (r.n_components, r.iterations, r.n_parameters) == (k, it, 21 * k - 1)
        assert math.isclose(r.log_likelihood, np.log(density).sum(), rel_tol=1e-6)
        assert math.isclose(r.bic, (21 * k - 1) * math.log(len(x)) - 2 * r.log_likelihood)
    assert [r.selected for r in rows] == [r.bic == min(q.bic for q in rows) for r in rows]
    few = spark.createDataFrame([(1, [0.0]), (2, [0.0]), (3, [1.0])], "point_id long, features array<double>")
    assert [r.n_components for r in G.mixture_sizes(training_points(few, dim=1), dim=1).collect()] == [1, 2]
