import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, when

from tests.llm.corpora import make_documents_df, edge_case_rows, random_text
from tests.support import create_df, collect_sorted_rows
from vitrine.llm import queries
from vitrine.llm.corpus import in_fold, read_corpus_table
from vitrine.llm.quality import QualityModel
from vitrine.llm.svm import (
    SampleLimits,
    SparseVector,
    fit_linear_svm,
    sample_labelled_texts,
)


def make_corrupted_text(seed: int, num_words: int = 60) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return (
        " ".join([random_text(seed, 1)] * num_words)
        if seed % 2
        else random_text(seed, num_words).replace(" ", "@@ ")
    )


def make_labels_df(spark, rows):
    return create_df(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = [
        (n, random_text(n, 60) if n % 3 else make_corrupted_text(n)) for n in range(120)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (None, 1),
        (5, None),
        (7, 1),
        (904, 9),
    ]
    return QualityModel.fit(
        make_documents_df(spark, rows + edge_case_rows()), make_labels_df(spark, labels)
    )


def test_dual_coordinate_descent_finds_maximum_margin():
    points = [(2, 0), (3, 5), (-2, 0), (-4, 1)]
    examples = [
        SparseVector(np.arange(2), np.array(point, np.float32)) for point in points
    ]
    weights = fit_linear_svm(
        examples,
        [True, True, False, False],
        2,
        cost=100,
        tolerance=1e-5,
        most_passes=5_000,
    )
    assert weights == pytest.approx([0.5, 0, 0], abs=1e-3)


def test_hinge_loss_limits_influence_of_mislabelled_example():
    examples = [
        SparseVector(np.arange(1), np.array([x], np.float32))
        for x in [1] * 20 + [-1] * 20 + [3]
    ]
    weights = fit_linear_svm(
        examples, [True] * 20 + [False] * 21, 1, tolerance=1e-4, most_passes=5_000
    )
    assert weights == pytest.approx([1, 0], abs=1e-2)


def test_sampling_respects_limits_and_keeps_minority_class(spark):
    rows = [(n, f"{n:010}") for n in range(600)]
    labels_df = create_df(
        spark, "doc_id long, label int", [(n, int(n < 10)) for n in range(600)]
    )
    texts, sampled_labels = sample_labelled_texts(
        make_documents_df(spark, rows * 2), labels_df, SampleLimits(rows=60)
    )
    assert len(set(texts)) == len(texts) == 60 and sum(sampled_labels) == 10
    assert sample_labelled_texts(
        make_documents_df(spark, rows, 7), labels_df, SampleLimits(rows=60)
    ) == (texts, sampled_labels)
    assert (
        len(
            sample_labelled_texts(
                make_documents_df(spark, rows), labels_df, SampleLimits(text_bytes=250)
            )[0]
        )
        == 25
    )


def test_classifies_unseen_short_and_long_texts(spark, model):
    rows = [
        (0, make_corrupted_text(500)),
        (1, make_corrupted_text(501)),
        (2, make_corrupted_text(502, 30_000)),
        (3, random_text(503, 60)),
        (4, random_text(504, 30_000)),
    ]
    assert collect_sorted_rows(
        model.scores(make_documents_df(spark, rows)), "doc_id", "predicted"
    ) == list(enumerate([0, 0, 0, 1, 1]))


def test_corrupted_suffix_lowers_score_of_long_text(model):
    text = random_text(1, 50_000)
    assert (
        model.score_text(
            f"{text} {make_corrupted_text(3)} {make_corrupted_text(4)}".encode()
        )
        < model.score_text(text.encode()) - 0.2
    )


def test_scores_every_edge_case_row(spark, model):
    scores = collect_sorted_rows(
        model.scores(make_documents_df(spark, edge_case_rows()))
    )
    assert len(scores) == len(edge_case_rows())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores
    )
    scores_by_id = {doc_id: score for doc_id, score, _ in scores}
    assert scores_by_id[901] == scores_by_id[902]
    assert model.scores(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("marks, predicted", [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, predicted):
    docs_df = make_documents_df(
        spark, [(1, random_text(1, 20)), (2, make_corrupted_text(2)), (3, None)]
    )
    predictions = set(
        collect_sorted_rows(
            QualityModel.fit(docs_df, make_labels_df(spark, marks)).scores(docs_df),
            "predicted",
            "score",
        )
    )
    assert [prediction[0] for prediction in predictions] == [predicted]


def test_holdout_has_high_recall_without_label_leakage(spark, regular_dir, tmp_path):
    labels_df = read_corpus_table(spark, regular_dir, "labels")
    scores_df = queries.quality_classifier(spark, regular_dir)
    holdout_by_class = (
        scores_df.filter("held_out").join(labels_df, "doc_id").groupBy("quality")
    )
    assert all(
        row[1] >= 0.95
        for row in holdout_by_class.agg(avg(expr("int(predicted = quality)"))).collect()
    )

    flipped_label = when(
        in_fold(*queries.QUALITY_HOLDOUT), 1 - col("quality")
    ).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{regular_dir}/documents.parquet")
    assert collect_sorted_rows(
        queries.quality_classifier(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)
