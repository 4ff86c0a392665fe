"""Every job with a reference SQL statement equals it on the small and the odd tables."""

import pytest

from newsclass.plans import crawl_jobs, model_jobs, pipeline_jobs, selection_jobs, text_jobs, vector_jobs
from newsclass.plans import crawl_reference_sql as CS
from newsclass.plans import model_reference_sql as MS
from newsclass.plans import reference_sql as RS
from newsclass.streaming import corpus, incoming, term_sketches
from tests.compare import diff, duckdb_views, rows_of_duckdb, rows_of_spark

PAIRS = {
    "top_terms_per_class": (text_jobs.top_terms_per_class, RS.TOP_TERMS_PER_CLASS_SQL),
    "class_term_counts": (text_jobs.class_term_counts, RS.CLASS_TERM_COUNTS_SQL),
    "lemmatize_tokens": (text_jobs.lemmatize_tokens, RS.LEMMATIZE_TOKENS_SQL),
    "token_occurrences": (text_jobs.token_occurrences, RS.TOKEN_OCCURRENCES_SQL),
    "content_terms": (text_jobs.content_terms, RS.CONTENT_TERMS_SQL),
    "build_vocabulary": (text_jobs.build_vocabulary, RS.BUILD_VOCABULARY_SQL),
    "load_vocabulary": (text_jobs.load_vocabulary, RS.LOAD_VOCABULARY_SQL),
    "split_corpus": (text_jobs.split_corpus, RS.SPLIT_CORPUS_SQL),
    "load_labelled_corpus": (text_jobs.load_labelled_corpus, RS.LOAD_LABELLED_CORPUS_SQL),
    "duplicate_articles": (text_jobs.duplicate_articles, RS.DUPLICATE_ARTICLES_SQL),
    "document_token_stats": (text_jobs.document_token_stats, RS.DOCUMENT_TOKEN_STATS_SQL),
    "class_balance": (text_jobs.class_balance, RS.CLASS_BALANCE_SQL),
    "article_lines": (text_jobs.article_lines, RS.ARTICLE_LINES_SQL),
    "tokenize_articles": (text_jobs.tokenize_articles, RS.TOKENIZE_ARTICLES_SQL),
    "match_vocabulary": (vector_jobs.match_vocabulary, RS.MATCH_VOCABULARY_SQL),
    "document_term_counts": (vector_jobs.document_term_counts, RS.DOCUMENT_TERM_COUNTS_SQL),
    "build_training_set": (vector_jobs.build_training_set, RS.BUILD_TRAINING_SET_SQL),
    "empty_vector_documents": (vector_jobs.empty_vector_documents, RS.EMPTY_VECTOR_DOCUMENTS_SQL),
    "vocabulary_diff": (vector_jobs.vocabulary_diff, RS.VOCABULARY_DIFF_SQL),
    "dense_term_counts": (vector_jobs.dense_term_counts, RS.DENSE_TERM_COUNTS_SQL),
    "featurize_unseen": (vector_jobs.featurize_unseen, RS.FEATURIZE_UNSEEN_SQL),
    "sparse_document_vectors": (vector_jobs.sparse_document_vectors, RS.SPARSE_DOCUMENT_VECTORS_SQL),
    "parse_libsvm_lines": (model_jobs.parse_libsvm_lines, MS.PARSE_LIBSVM_LINES_SQL),
    "libsvm_matrix_profile": (model_jobs.libsvm_matrix_profile, MS.LIBSVM_MATRIX_PROFILE_SQL),
    "conflicting_label_vectors": (model_jobs.conflicting_label_vectors, MS.CONFLICTING_LABEL_VECTORS_SQL),
    "naive_bayes_parameters": (model_jobs.naive_bayes_parameters, MS.NAIVE_BAYES_PARAMETERS_SQL),
    "evaluate_naive_bayes": (model_jobs.evaluate_naive_bayes, MS.EVALUATE_NAIVE_BAYES_SQL),
    "confusion_matrix_naive_bayes": (model_jobs.confusion_matrix_naive_bayes, MS.CONFUSION_MATRIX_NAIVE_BAYES_SQL),
    "naive_bayes_top_features": (model_jobs.naive_bayes_top_features, MS.NAIVE_BAYES_TOP_FEATURES_SQL),
    "classify_naive_bayes": (model_jobs.classify_naive_bayes, MS.CLASSIFY_NAIVE_BAYES_SQL),
    "ok_search_responses": (crawl_jobs.ok_search_responses, CS.OK_SEARCH_RESPONSES_SQL),
    "usable_search_responses": (crawl_jobs.usable_search_responses, CS.USABLE_SEARCH_RESPONSES_SQL),
    "extract_result_urls": (crawl_jobs.extract_result_urls, CS.EXTRACT_RESULT_URLS_SQL),
    "tag_article_splits": (crawl_jobs.tag_article_splits, CS.TAG_ARTICLE_SPLITS_SQL),
    "latest_page_per_url": (crawl_jobs.latest_page_per_url, CS.LATEST_PAGE_PER_URL_SQL),
    "attach_pages": (crawl_jobs.attach_pages, CS.ATTACH_PAGES_SQL),
    "unfetched_hits": (crawl_jobs.unfetched_hits, CS.UNFETCHED_HITS_SQL),
    "urls_in_several_topics": (crawl_jobs.urls_in_several_topics, CS.URLS_IN_SEVERAL_TOPICS_SQL),
    "crawl_status_summary": (crawl_jobs.crawl_status_summary, CS.CRAWL_STATUS_SUMMARY_SQL),
    "classify_incoming_naive_bayes": (pipeline_jobs.classify_incoming_naive_bayes,
                                      RS.CLASSIFY_INCOMING_NAIVE_BAYES_SQL),
    "classify_incoming_all_terms": (pipeline_jobs.classify_incoming_all_terms, RS.CLASSIFY_INCOMING_ALL_TERMS_SQL),
    "train_naive_bayes_bundle": (pipeline_jobs.train_naive_bayes_bundle, RS.CLASSIFY_INCOMING_NAIVE_BAYES_SQL),
    "explain_predictions": (selection_jobs.explain_predictions, RS.EXPLAIN_PREDICTIONS_SQL),
    "preview_predictions": (pipeline_jobs.preview_predictions, RS.PREVIEW_PREDICTIONS_SQL),
    "stream_classify_incoming": (incoming.stream_classify_incoming, RS.STREAM_CLASSIFY_INCOMING_SQL),
    "evaluate_naive_bayes_from_text": (pipeline_jobs.evaluate_naive_bayes_from_text,
                                       RS.EVALUATE_NAIVE_BAYES_FROM_TEXT_SQL),
    "mispredicted_articles": (pipeline_jobs.mispredicted_articles, RS.MISPREDICTED_ARTICLES_SQL),
    "audit_corpus_labels": (pipeline_jobs.audit_corpus_labels, RS.AUDIT_CORPUS_LABELS_SQL),
    "stream_top_terms": (corpus.stream_top_terms, RS.STREAM_TOP_TERMS_SQL),
    "top_terms_by_month": (term_sketches.top_terms_by_month, RS.TOP_TERMS_BY_MONTH_SQL),
    "stream_accuracy_daily": (incoming.stream_accuracy_daily, RS.STREAM_ACCURACY_DAILY_SQL),
    "dedupe_incoming_documents": (text_jobs.dedupe_incoming_documents, RS.DEDUPE_INCOMING_DOCUMENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_reference_sql(spark, data_root, folder, name):
    job, sql = PAIRS[name]
    tables_dir = f"{data_root}/{folder}"
    got = job(spark, tables_dir)
    cols = got.columns
    expected = rows_of_duckdb(duckdb_views(tables_dir), sql, cols)
    actual = rows_of_spark(got, cols)
    assert actual == expected, diff(actual, expected)
