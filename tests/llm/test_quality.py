"""Test the quality rules and classifier against reference counts, NumPy and held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sectorcast.llm import quality_classifier, quality_rules
from sectorcast.llm.corpus import read_corpus
from sectorcast.llm.robust_covariance import (
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from tests.llm.corpora import documents, generate_prose, with_edge_case_rows
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def generate_corrupted_prose(seed, n_words=200):
    """Generate synthetic low-quality text by inserting symbols between words."""
    words = generate_prose(seed, n_words).split()
    return [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def test_base_counts_match_reference_without_python_udfs(spark):
    rng = random.Random(1)
    phrase = "a b c d e f g h i "
    unique_texts = [" ".join(f"w{i}" for i in range(n)) for n in (19, 20, 41, 42)]
    texts = [
        *unique_texts[:2],
        f"{phrase}{unique_texts[2]} {phrase}",
        f"{phrase}{unique_texts[3]} {phrase}",
        "z " * 8,
        "z " * 9,
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "<#> "], [5, 4, 1], k=n)) for n in range(120)
    ]
    rows = with_edge_case_rows(texts)
    docs_df = documents(spark, rows)
    quality_df = quality_rules.evaluate_quality(docs_df)
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows]
    assert_same_rows(quality_df.drop("kept", "distance"), expected)
    assert [reference_quality_counts(text)[-1] for text in texts[:4]] == [
        True,
        False,
        True,
        False,
    ]
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()
    plans = get_physical_plan(
        quality_rules.compute_text_statistics(docs_df)
    ) + get_physical_plan(quality_df)
    assert not re.search("Python|Pandas|InArrow", plans)


def test_robust_covariance_tolerates_one_third_outliers_per_group(spark):
    rng = np.random.default_rng(1)
    true_covariances = {
        "a": [[1, 0.8, 0], [0.8, 1, 0.2], [0, 0.2, 0.5]],
        "b": np.diag([0.5, 2, 1]),
    }
    outliers = rng.normal(9, 1, (4000, 3))
    samples_by_group = {
        group: np.vstack(
            [rng.multivariate_normal([1, 2, 3], covariance, 8000), outliers]
        )
        for group, covariance in true_covariances.items()
    }
    rows = [
        {"group": group, "x": x}
        for group, samples in samples_by_group.items()
        for x in samples.tolist()
    ]
    points_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    estimates_df = fit_robust_covariance(points_df, [1e-3] * 3, support=0.6)
    origin_df = estimates_df.selectExpr("*", "array(0D, 0D, 0D) AS x")
    for row in origin_df.withColumn(
        "distance", squared_mahalanobis_distance(3)
    ).collect():
        precision = np.reshape(row.precision, (3, 3))
        centre = np.array(row.centre)
        assert centre == pytest.approx([1, 2, 3], abs=0.08)
        assert row.log_det == pytest.approx(-np.linalg.slogdet(precision)[1])
        assert row.distance == pytest.approx(centre @ precision @ centre)
        # One more exact concentration step (C-step) should not change the covariance up to scale.
        offsets = samples_by_group[row.group] - centre
        inlier_indices = np.argsort((offsets @ precision * offsets).sum(1))[:7200]
        ratio = precision @ np.cov(samples_by_group[row.group][inlier_indices].T)
        assert ratio / ratio[0, 0] == pytest.approx(np.eye(3), abs=0.03)


def test_outliers_are_detected_per_source(spark):
    rows = [(i, generate_prose(i, 150), "en", "news") for i in range(40)]
    rows += [
        (100 + i, generate_prose(100 + i, 150).upper(), "en", "telegrams")
        for i in range(25)
    ]
    rows += [
        (200 + i, generate_prose(200 + i, 150), lang, None)
        for i, lang in enumerate(["en", None])
    ]
    outlier_rows = [
        (300, generate_prose(300, 150).upper(), "en", "news"),
        (301, generate_prose(301, 150), "en", "telegrams"),
        (302, generate_corrupted_prose(2), "fr", "tiny"),
        *[(400 + i, generate_corrupted_prose(3), "en", "news") for i in range(99)],
    ]
    docs_df = documents(spark, rows + outlier_rows)
    filtered_df = quality_rules.drop_low_quality(docs_df, min_group=20)
    assert_same_rows(filtered_df, docs_df.where("doc_id < 300"))
    assert quality_rules.evaluate_quality(docs_df.limit(0)).isEmpty()


def test_rules_agree_with_unseen_labels(spark, sample_dir):
    quality_df = quality_rules.run_quality_outliers(spark, sample_dir).where(
        "NOT base_failed"
    )
    labelled_pdf = quality_df.join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    keep_rate = labelled_pdf.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.05


def test_discriminant_matches_regularised_gaussian_posterior(spark):
    rng = np.random.default_rng(2)
    feature_names = quality_classifier.FEATURES
    class_samples = [
        rng.normal(0, 1.5, (30, len(feature_names))),
        rng.normal(0.3, 1, (70, len(feature_names))),
    ]
    all_samples = np.vstack(class_samples)
    table = pa.table(
        {**dict(zip(feature_names, all_samples.T)), "label": [0] * 30 + [1] * 70}
    )
    model = quality_classifier.fit_discriminant(spark.createDataFrame(table), 0.2, 0.1)

    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    densities = []
    for samples, class_cov in zip(class_samples, class_covs):
        blended_cov = 0.8 * class_cov + 0.2 * (
            0.3 * class_covs[0] + 0.7 * class_covs[1]
        )
        covariance = 0.9 * blended_cov + np.diag(0.1 * all_samples.var(0) + 1e-6)
        offsets = all_samples - samples.mean(0)
        distances = (offsets @ np.linalg.inv(covariance) * offsets).sum(1)
        weight = (len(samples) + 1) / np.sqrt(np.linalg.det(covariance))
        densities.append(weight * np.exp(-distances / 2))
    assert model.probability(all_samples) == pytest.approx(
        densities[1] / sum(densities)
    )


@pytest.mark.parametrize(
    "labels, expected",
    [([], 1 / 2), ([(2, 1), (2, 1), (3, 1), (4, None), (None, 0), (999, 0)], 3 / 4)],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    rows = with_edge_case_rows([generate_prose(seed, 50) for seed in range(5)])
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    scores_df = quality_classifier.score_quality(documents(spark, rows), labels)
    assert_same_rows(scores_df, [(doc_id, expected) for doc_id, _ in rows])
    assert quality_classifier.score_quality(documents(spark, []), labels).isEmpty()


def test_scores_depend_only_on_text(spark):
    texts = [
        (
            generate_corrupted_prose(seed)
            if seed % 2
            else generate_prose(seed, 30 + 9 * seed)
        )
        for seed in range(40)
    ]
    rows = [*with_edge_case_rows(texts), (500, texts[38], "xx", "elsewhere")]
    labels_df = spark.range(2, 26).selectExpr("id AS doc_id", "1 - id % 2 AS quality")
    scores = dict(
        collect_rows(
            quality_classifier.score_quality(documents(spark, rows), labels_df)
        )
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[i] >= 0.7 for i in range(26, 40)] == [True, False] * 7
    assert (scores[500], scores[40]) == pytest.approx((scores[38], scores[41]))


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    scores_df = quality_classifier.run_quality_scores(spark, sample_dir).where(
        "held_out"
    )
    labelled_pdf = scores_df.join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    positive_rate = labelled_pdf.groupby("quality").predicted.mean()
    assert positive_rate[1] > 0.97 and positive_rate[0] < 0.05
