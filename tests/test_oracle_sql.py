"""Every job with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from compare import assert_same, duck
from stratum.plans import csv_jobs as C
from stratum.plans import listing_jobs as L
from stratum.plans import rating_jobs as P
from stratum.plans import regression_jobs as R
from stratum.plans import search_jobs as Q
from stratum.plans import stats_jobs as S
from stratum.plans import tag_jobs as G
from stratum.plans import text_jobs as X

CASES = [
    # (job, reference SQL, compare in order)
    (X.review_tokens, X.REVIEW_TOKENS_SQL, False),
    (X.review_term_frequencies, X.REVIEW_TERM_FREQUENCIES_SQL, False),
    (X.document_frequencies, X.DOCUMENT_FREQUENCIES_SQL, False),
    (X.review_vocabulary, X.REVIEW_VOCABULARY_SQL, False),
    (X.review_tf_idf_long, X.REVIEW_TF_IDF_LONG_SQL, False),
    (X.review_tf_idf_rank_matrix, X.REVIEW_TF_IDF_RANK_MATRIX_SQL, True),
    (X.documents_tf_idf_long, X.DOCUMENTS_TF_IDF_LONG_SQL, False),
    (S.listing_price_moments, S.LISTING_PRICE_MOMENTS_SQL, False),
    (S.price_moments_by_group, S.PRICE_MOMENTS_BY_GROUP_SQL, False),
    (S.host_price_moments, S.HOST_PRICE_MOMENTS_SQL, False),
    (S.lineitem_price_moments_by_flag, S.LINEITEM_PRICE_MOMENTS_BY_FLAG_SQL, False),
    (S.review_rating_moments_by_listing, S.REVIEW_RATING_MOMENTS_BY_LISTING_SQL, False),
    (S.merge_price_means, S.MERGE_PRICE_MEANS_SQL, False),
    (S.merge_price_moments, S.MERGE_PRICE_MOMENTS_SQL, False),
    (S.price_moments_rollup, S.PRICE_MOMENTS_ROLLUP_SQL, False),
    (L.host_report, L.HOST_REPORT_SQL, False),
    (L.listing_price_outliers, L.LISTING_PRICE_OUTLIERS_SQL, False),
    (Q.review_search, Q.REVIEW_SEARCH_SQL, False),
    (G.tag_counts, G.TAG_COUNTS_SQL, False),
    (G.top_tag, G.TOP_TAG_SQL, True),
    (G.top_tags, G.TOP_TAGS_SQL, True),
    (G.top_artist_by_scrobbles, G.TOP_ARTIST_BY_SCROBBLES_SQL, True),
    (G.top_artists_in_top_tags, G.TOP_ARTISTS_IN_TOP_TAGS_SQL, True),
    (G.most_tagged_artists, G.MOST_TAGGED_ARTISTS_SQL, True),
    (G.top_tags_per_country, G.TOP_TAGS_PER_COUNTRY_SQL, False),
    (G.related_tags, G.RELATED_TAGS_SQL, False),
    (G.artist_tags_exploded, G.ARTIST_TAGS_EXPLODED_SQL, False),
    (C.ragged_price_values, C.RAGGED_PRICE_VALUES_SQL, False),
    (C.price_partials_by_chunk, C.PRICE_PARTIALS_BY_CHUNK_SQL, False),
    (C.listing_price_mean, C.LISTING_PRICE_MEAN_SQL, False),
    (C.listing_price_variance, C.LISTING_PRICE_VARIANCE_SQL, False),
    (R.model_transform, R.MODEL_TRANSFORM_SQL, False),
    (R.model_sql_scoring, R.MODEL_TRANSFORM_SQL, False),
    (R.mean_gradient, R.MEAN_GRADIENT_SQL, False),
    (R.residual_loss, R.RESIDUAL_LOSS_SQL, False),
    (R.mean_feature_vector, R.MEAN_FEATURE_VECTOR_SQL, False),
    (R.embedding_mean_vector, R.EMBEDDING_MEAN_VECTOR_SQL, False),
    (R.student_folds, R.STUDENT_FOLDS_SQL, False),
    (R.student_fold_split, R.STUDENT_FOLD_SPLIT_SQL, False),
    (R.student_gd_fit, R.STUDENT_GD_FIT_SQL, False),
    (R.student_predict, R.STUDENT_PREDICT_SQL, False),
    (R.student_loss_curve, R.STUDENT_LOSS_CURVE_SQL, False),
    (R.student_cv_losses, R.STUDENT_CV_LOSSES_SQL, False),
    (R.cv_learning_rate_grid, R.CV_LEARNING_RATE_GRID_SQL, False),
    (R.student_cv_ensemble, R.STUDENT_CV_ENSEMBLE_SQL, False),
    (R.ensemble_test_metrics, R.ENSEMBLE_TEST_METRICS_SQL, False),
    (C.predictions_csv_roundtrip, R.PREDICTIONS_CSV_ROUNDTRIP_SQL, False),
    (R.orders_samples_cv_losses, R.ORDERS_SAMPLES_CV_LOSSES_SQL, False),
    (R.estimator_fit_points, R.ESTIMATOR_FIT_POINTS_SQL, False),
    (R.estimator_fit_students, R.ESTIMATOR_FIT_STUDENTS_SQL, False),
    (R.embedding_label_regression, R.EMBEDDING_LABEL_REGRESSION_SQL, False),
    (R.model_save_load, R.MODEL_SAVE_LOAD_SQL, False),
    (P.review_rating_prediction, P.REVIEW_RATING_PREDICTION_SQL, False),
    (C.review_csv_scan, C.REVIEW_CSV_SCAN_SQL, False),
    (R.student_cv_loss_log, R.STUDENT_CV_LOSS_LOG_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), duck(sf001, sql), ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql), ordered=ordered)
