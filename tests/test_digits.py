"""PCA against NumPy, kNN laws and held-out classifier accuracy on the digit tables."""

import uuid
from collections import Counter

import numpy as np
from sparkfold.plans import digits
from sparkfold.session import shared_dir
from sparkfold.sources.tables import read_table


def train_matrix(spark, sf_dir):
    rows = (digits.split_of(digits.valid_images(spark, sf_dir), "train")
            .orderBy("image_id").select("pixels").collect())
    return np.array([r.pixels for r in rows], dtype=float)


def test_pca_matches_numpy(spark, sf_dir):
    x = train_matrix(spark, sf_dir)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    got = digits.pca_components(spark, sf_dir, d=10).orderBy("component").collect()
    for j, r in enumerate(got):
        assert abs(r.variance_ratio - vals[j] / vals.sum()) < 1e-9
        v = vecs[:, j]
        lead = int(np.argmax(np.abs(v)))
        v = v if v[lead] > 0 else -v
        assert np.allclose(np.array(r.loadings), v, atol=1e-6)


def test_projection_keeps_distances_between_images(spark, sf_dir):
    whole = digits.pca_project(spark, sf_dir, d=784)
    pixels = {(r.split, r.image_id): np.array(r.pixels, float)
              for r in digits.valid_images(spark, sf_dir).collect()}
    features = {(r.split, r.image_id): np.array(r.features) for r in whole.collect()}
    assert features.keys() == pixels.keys()
    keys = sorted(pixels)
    for one, other in zip(keys, keys[7:], strict=False):
        assert np.isclose(np.linalg.norm(features[one] - features[other]),
                          np.linalg.norm(pixels[one] - pixels[other]))


def test_predictions_cover_exactly_the_test_images(spark, sf_dir):
    test_ids = {r.image_id for r in digits.split_of(digits.valid_images(spark, sf_dir), "test")
                .select("image_id").collect()}
    knn = digits.knn_classify(spark, sf_dir).collect()
    assert {r.image_id for r in knn} == test_ids
    acc = np.mean([r.label == r.prediction for r in knn])
    assert acc > 0.7


def accuracy_of(rows, prediction):
    return np.mean([r.label == r[prediction] for r in rows])


def test_forest_jobs_share_one_model(spark, sf_dir):
    forest = digits.forest_evaluate(spark, sf_dir).first()
    assert forest.accuracy > 0.5 and abs(forest.accuracy + forest.test_error - 1) < 1e-12
    rows = digits.forest_predictions(spark, sf_dir).collect()
    assert len(rows) == forest.n_test
    assert np.isclose(accuracy_of(rows, "predicted_label"), forest.accuracy)
    predicted = {r.image_id: r.predicted_label for r in rows}
    preview = digits.forest_preview(spark, sf_dir).collect()
    assert sorted(r.image_id for r in preview) == sorted(predicted)[:4]
    assert all(predicted[r.image_id] == r.predicted_label and len(r.pixels) == 784 for r in preview)
    assert tuple(digits.forest_model_summary(spark, sf_dir).first()) == (50, 10, 784, 5)


def test_perceptron_jobs_share_one_model(spark, sf_dir):
    mlp = digits.mlp_evaluate(spark, sf_dir).first()
    assert mlp.accuracy > 0.5
    rows = digits.mlp_predictions(spark, sf_dir).collect()
    assert len(rows) == mlp.n_test and np.isclose(accuracy_of(rows, "prediction"), mlp.accuracy)
    assert tuple(digits.mlp_model_summary(spark, sf_dir).first()) == ([784, 100, 10], 79510)


def test_fits_of_many_images_take_a_bounded_number_of_tasks(spark, sf_dir):
    train = digits.split_of(digits.valid_images(spark, sf_dir), "train").limit(200)
    rows = digits.training_rows(train, 1_000_000)
    assert rows.rdd.getNumPartitions() <= digits.MOST_FITTING_TASKS
    assert rows.count() == 200


def test_classifiers_are_compared_by_setting(spark, sf_dir):
    rows = digits.compare_classifiers(spark, sf_dir, forests=[(5, 3)], perceptrons=[(10, 20)]).collect()
    assert [(r.model, r.setting) for r in rows] == [
        ("forest", "max_depth=3,num_trees=5"), ("perceptron", "hidden=10,max_iter=20")]
    assert all(0.2 < r.accuracy <= 1 and r.train_seconds > 0 for r in rows)


def test_neighbour_reports_agree_with_the_predictions(spark, sf_dir):
    rows = digits.knn_classify(spark, sf_dir).collect()
    cells = Counter((r.label, r.prediction) for r in rows)
    assert {(r.label, r.prediction): r.n_images
            for r in digits.knn_confusion_matrix(spark, sf_dir).collect()} == cells
    right = sum(n for (a, b), n in cells.items() if a == b)
    for as_coded, table in ((False, digits.knn_label_metrics), (True, digits.knn_metrics_as_coded)):
        got = {r.label: r for r in table(spark, sf_dir).collect()}
        assert set(got) == set(range(10))
        for label, r in got.items():
            tp = cells[label, label]
            fp = sum(n for (a, b), n in cells.items() if b == label != a)
            fn = sum(n for (a, b), n in cells.items() if a == label != b)
            tn = len(rows) - tp - fp - fn
            if as_coded:
                fn, tn = len(rows) - right - fp, right - tp
            assert (r.tp, r.fp, r.fn, r.tn) == (tp, fp, fn, tn)
    grid = {(r.d, r.k): r for r in digits.knn_grid(spark, sf_dir).collect()}
    assert set(grid) == {(50, 5), (50, 10), (100, 5), (100, 10)}
    assert np.isclose(grid[50, 10].accuracy, accuracy_of(rows, "prediction"))
    assert {r.n_test for r in grid.values()} == {len(rows)}


def test_neighbours_in_component_space_match_brute_force(spark, sf_dir):
    images = digits.pca_project(spark, sf_dir).collect()
    vectors = np.array([r.features for r in images if r.split == "train"])
    found = {}
    for r in digits.knn_neighbors_pca(spark, sf_dir).collect():
        found.setdefault(r.image_id, {})[r.rank] = r.distance
    for r in images:
        if r.split == "test":
            nearest = np.sort(np.linalg.norm(vectors - np.array(r.features), axis=1))[:10]
            assert np.allclose([found[r.image_id][i + 1] for i in range(10)], nearest)


def test_hashed_search_compares_few_pairs_and_stays_accurate(spark, sf_dir):
    rows = digits.approx_knn_lsh(spark, sf_dir).collect()
    images = digits.projected(spark, sf_dir, 50)
    n = {r.split: r["count"] for r in images.groupBy("split").count().collect()}
    assert len(rows) == n["test"] == len({r.image_id for r in rows})
    assert accuracy_of(rows, "prediction") > 0.8
    sizes = (digits.hash_buckets(images, 50).groupBy("hash_table", "bucket").pivot("split", ["train", "test"])
             .count().na.fill(0).collect())
    share = sum(r.train * r.test for r in sizes) / (n["train"] * n["test"])
    assert share < 0.4, share


def test_misclassified_neighbours_match_brute_force(spark, sf_dir):
    proj = {(r.split, r.image_id): (r.label, np.array(r.features))
            for r in digits.pca_project(spark, sf_dir).collect()}
    train = [(i, lab, v) for (s, i), (lab, v) in proj.items() if s == "train"]
    rows = digits.knn_misclassified(spark, sf_dir).collect()
    preds = {r.image_id: r for r in digits.knn_classify(spark, sf_dir).collect()}
    assert {r.image_id for r in rows} == {i for i, p in preds.items() if p.label != p.prediction}
    for r in rows:
        q = proj[("test", r.image_id)][1]
        for target, nid, dist in ((r.label, r.true_neighbor_id, r.true_distance),
                                  (r.prediction, r.predicted_neighbor_id, r.predicted_distance)):
            best = min(((np.sqrt(((v - q) ** 2).sum()), i) for i, lab, v in train
                        if lab == target))
            assert nid == best[1] and abs(dist - best[0]) < 1e-6


def test_centroid_distances_match_numpy(spark, sf_dir):
    images = digits.pca_project(spark, sf_dir).collect()
    train = [(r.label, r.features) for r in images if r.split == "train"]
    means = {c: np.mean([f for label, f in train if label == c], axis=0) for c, _ in train}
    test = {r.image_id: np.array(r.features) for r in images if r.split == "test"}
    rows = digits.knn_label_centroid_distance(spark, sf_dir).orderBy("image_id", "rank").collect()
    assert len(rows) == len(test) * len(means)
    for r in rows:
        assert np.isclose(r.distance, np.linalg.norm(test[r.image_id] - means[r.centroid_label]))
    assert all(a.distance <= b.distance for a, b in zip(rows, rows[1:], strict=False) if a.rank < b.rank)
    assert np.mean([r.label == r.centroid_label for r in rows if r.rank == 1]) > 0.6


def test_label_audit_matches_brute_force_and_leaves_a_training_table(spark, sf_dir):
    images = [r for r in digits.pca_project(spark, sf_dir).collect() if r.split == "train"]
    ids, labels = np.array([r.image_id for r in images]), np.array([r.label for r in images])
    vectors = np.array([r.features for r in images])
    expected = {}
    for i, vector in enumerate(vectors):
        order = np.lexsort((ids, np.round(np.linalg.norm(vectors - vector, axis=1), 7)))
        votes = Counter(labels[order[order != i][:10]].tolist())
        winner = votes.most_common(1)[0][0]  # of equal counts, the one met first
        if winner != labels[i]:
            expected[ids[i]] = (labels[i], winner, votes[winner], votes[labels[i]])
    out = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    found = digits.digit_label_audit(spark, sf_dir, out).collect()
    assert {r.image_id: tuple(r)[1:] for r in found} == expected and expected
    kept = digits.src.validate_digits(read_table(spark, out, "digit_train"), read_table(spark, sf_dir, "digit_test"))
    assert {r.image_id for r in digits.split_of(kept, "train").select("image_id").collect()} == set(ids) - set(expected)


def test_label_audit_finds_a_changed_label_among_copies(spark):
    """Made-up images: more copies of one than there are votes, one of them under another label."""
    rows = [("train", i, 3 if i == 40 else 1, [0.0, 0.0]) for i in range(41)]
    images = spark.createDataFrame(rows, "split string, image_id long, label int, features array<double>")
    assert [tuple(r) for r in digits.audit_labels(images, d=2).collect()] == [(40, 3, 1, 10, 0)]


def test_pixel_search_sends_grey_levels_in_a_byte_each(spark, sf_dir, monkeypatch):
    sent = []

    def search(queries, reference, k, *, vector, **limits):
        sent.append((queries.schema[vector].dataType.elementType.typeName(), reference.selectExpr(
            f"min(array_min({vector}))", f"max(array_max({vector}))").first()))
        return queries

    monkeypatch.setattr(digits, "exact_knn", search)
    digits.knn_neighbors_pixels(spark, sf_dir)
    (kind, (least, most)), = sent
    assert kind == "byte" and -128 <= least < most <= 127
