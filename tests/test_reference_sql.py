"""Jobs whose result plain SQL can state, checked against DuckDB on the same tables."""

import pytest

from lexifact.plans import abstracts, duckdb_sql as q, newswire, ratings, streams
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (newswire.read_labeled_text, q.LABELED_TEXT_SQL),
    (newswire.extract_cat_labels, q.CAT_LABELS_SQL),
    (newswire.nb_label_doc_counts, q.LABEL_DOC_COUNTS_SQL),
    (newswire.nb_corpus_doc_count, q.CORPUS_DOC_COUNT_SQL),
    (newswire.nb_label_token_totals, q.LABEL_TOKEN_TOTALS_SQL),
    (newswire.nb_label_word_counts, q.LABEL_WORD_COUNTS_SQL),
    (newswire.nb_train_counts, q.TRAIN_COUNTS_SQL),
    (newswire.read_count_table, q.COUNT_TABLE_SQL),
    (newswire.nb_merge_counts, q.MERGED_COUNTS_SQL),
    (ratings.read_ratings, q.RATINGS_SQL),
    (ratings.quarantine_rating_lines, q.BAD_RATING_LINES_SQL),
    (ratings.mf_matrix_shape, q.MATRIX_SHAPE_SQL),
    (ratings.mf_rating_counts, q.RATING_COUNTS_SQL),
    (ratings.mf_dense_ids, q.DENSE_IDS_SQL),
    (ratings.rating_events_dedup, q.FIRST_ARRIVALS_SQL),
    (ratings.current_ratings, q.CURRENT_RATINGS_SQL),
    (ratings.ratings_as_of, q.RATINGS_AS_OF_SQL),
    (abstracts.hash_features, q.HASH_FEATURES_SQL),
    (abstracts.lr_predict, q.PUBLISHED_SCORES_SQL),
    (newswire.tokenize_documents, q.TOKENS_SQL),
    (newswire.nb_top_words_per_label, q.TOP_WORDS_SQL),
    (newswire.nb_train_job, q.TRAIN_KEYS_SQL),
    (newswire.write_count_table_query, q.COUNT_LINES_SQL),
    (newswire.nb_merge_into_counts_job, q.MERGED_KEYS_SQL),
    (streams.nb_stream_counts_job, q.TRAIN_KEYS_SQL),
    (abstracts.quarantine_labeled_lines, q.QUARANTINED_LINES_SQL),
    (abstracts.encode_language_labels, q.LANGUAGE_LABELS_SQL),
    (abstracts.bucket_collisions, q.BUCKET_COLLISIONS_SQL),
    (ratings.mf_recode_ratings, q.RECODED_RATINGS_SQL),
    (ratings.mf_heaviest_users, q.HEAVIEST_USERS_SQL),
    (ratings.read_factor_checkpoint, q.LATEST_FACTORS_SQL),
    (ratings.mf_predict_ratings, q.PREDICTED_RATINGS_SQL),
    (abstracts.lr_score_job, q.SCORE_JOB_SQL),
    (streams.abstract_stream_scoring, q.STREAM_SCORES_SQL),
    (abstracts.lr_heldout_eval, q.HELDOUT_EVAL_SQL),
    (streams.rating_counts_hourly_stream, q.HOURLY_COUNTS_SQL),
    (streams.rating_events_upsert_job, q.CURRENT_RATINGS_SQL),
]


# In the odd tables some event ids are reused by different events. Batch jobs keep the first
# arrival of each id; a stream keeps whichever copy its micro-batch meets first, so the hourly
# counts are compared on the regular tables only.
STREAMED_EVENTS = {"rating_counts_hourly_stream"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    import os

    if folder == "odd" and job.__name__ in STREAMED_EVENTS:
        pytest.skip("stream keeps an arbitrary copy of a reused event id")
    d = os.path.join(data_root, folder)
    got = job(spark, d).collect()
    assert_same_rows(got, duckdb_rows(d, sql))
