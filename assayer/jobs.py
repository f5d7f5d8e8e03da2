"""Registry of all jobs, grouped by workload."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from assayer.plans.experiments import records
from assayer.plans.fraud import (
    detectors,
    encoding,
    end_to_end as fraud_runs,
    ensembles,
    preparation,
    resampling,
    scoring,
    training as fraud_training,
)
from assayer.plans.photos import (
    curation,
    end_to_end as photo_runs,
    pictures,
    tagging,
    training as photo_training,
)
from assayer.plans.tweets import (
    benchmark,
    corpus,
    end_to_end as tweet_runs,
    features,
    labelling,
    term_classifiers,
    topic_map,
    transfer,
    vector_classifiers,
)
from assayer.plans.videos import influence, study
from assayer.streaming import (
    claims as claim_streams,
    photos as photo_streams,
    tweets as tweet_streams,
)

Job = Callable[..., DataFrame]

WORKLOADS: dict[str, list[Job]] = {
    "fraud": [
        preparation.ingest_claims,
        preparation.claims_audit,
        preparation.claims_prepare,
        preparation.claims_interval_features,
        encoding.id_overlap_screen,
        encoding.target_encode,
        encoding.m_estimate_encode,
        encoding.count_encode,
        encoding.balanced_id_encode,
        encoding.one_hot_encode,
        encoding.claims_aligned_features,
        encoding.index_levels,
        encoding.impute_and_scale,
        encoding.measure_quartiles_approximate,
        encoding.claims_feature_matrix,
        encoding.claims_fold_features,
        encoding.claims_principal_components,
        encoding.density_ratio_features,
        resampling.stratified_holdout,
        resampling.cross_validation_folds,
        resampling.fraud_amount_weights,
        resampling.amount_weighted_resample,
        resampling.rebalance_by_amount,
        resampling.oversample_by_amount,
        resampling.replicate_and_downsample,
        resampling.negative_bags,
        resampling.class_balanced_resample,
        resampling.bootstrap_rounds,
        resampling.synthetic_fraud_oversample,
        fraud_training.fraud_holdout_validation,
        fraud_training.fraud_score_new_claims,
        fraud_training.apply_fraud_model,
        fraud_runs.train_from_claim_files,
        ensembles.fraud_model_comparison,
        ensembles.fraud_fold_ensemble,
        ensembles.fraud_bagged_boosting,
        ensembles.fraud_boosting_search,
        detectors.claims_isolation_scores,
        detectors.claims_one_class_scores,
        detectors.fraud_density_ratio_classifier,
        scoring.fraud_ensemble_scores,
        scoring.fraud_score_summary,
        scoring.fraud_amount_capture,
        scoring.fraud_roc_curve,
        scoring.fraud_confusion_matrix,
    ],
    "tweets": [
        corpus.ingest_tweets,
        corpus.load_raw_tweets,
        corpus.tweet_corpus_prepare,
        corpus.tweet_dedupe,
        corpus.tweet_expand_contractions,
        features.tweet_ngram_tfidf,
        features.tweet_term_ranking,
        features.tweet_hashed_tfidf,
        features.tweet_chi2_selection,
        features.load_word_vectors,
        features.tweet_pooled_vectors,
        features.tweet_document_vectors,
        features.tweet_sequence_encode,
        topic_map.tweet_topic_map,
        labelling.tweet_classification_report,
        labelling.tweet_multiclass_auc,
        labelling.tweet_naive_bayes,
        labelling.tweet_nearest_neighbour_labels,
        labelling.tweet_approximate_neighbour_labels,
        term_classifiers.tweet_chi2_bayes_tuning,
        term_classifiers.tweet_selected_term_classifiers,
        term_classifiers.tweet_calibrated_linear_svm,
        vector_classifiers.tweet_word_vector_svm,
        vector_classifiers.tweet_document_vector_classifiers,
        benchmark.tweet_classifier_benchmark,
        transfer.tweet_split_label_counts,
        transfer.tweet_transformer_embed,
        transfer.tweet_transformer_topics,
        tweet_runs.train_from_tweet_file,
    ],
    "photos": [
        curation.ingest_recipes,
        curation.tag_group_merge,
        curation.tag_shares,
        curation.tag_jaccard,
        curation.tag_auto_merge,
        curation.similar_tag_spellings,
        curation.photo_training_manifest,
        pictures.photo_files_load,
        pictures.photo_prepare,
        pictures.photo_augment,
        pictures.photo_embed,
        tagging.photo_folder_scoring,
        tagging.rank_picture_tags,
        tagging.import_tagger,
        tagging.score_picture_files,
        tagging.photo_tag_metrics,
        tagging.photo_multilabel_summary,
        tagging.photo_item_metrics,
        tagging.photo_tag_losses,
        photo_training.photo_group_tagger_training,
        photo_training.photo_all_tags_training,
        photo_training.photo_dish_training,
        photo_runs.photo_single_dish_training,
        photo_runs.photo_dish_train_and_serve,
        photo_runs.train_from_recipe_file,
    ],
    "videos": [
        influence.video_graph_projection,
        influence.misleading_recommendations,
        influence.misleading_search_results,
        influence.misleading_video_pagerank,
        influence.misleading_reach_total,
        influence.misleading_reach_per_video,
        study.rank_stored_graph,
        study.study_influence,
        study.misleading_influence_study,
    ],
    "experiments": [
        records.upsert_run_records,
        records.trial_metric_medians,
        records.feature_importance_ranking,
    ],
    "streaming": [
        claim_streams.claims_score_stream,
        claim_streams.claims_review_queue_stream,
        photo_streams.photo_upload_stream,
        photo_streams.serve_dish_model,
        photo_streams.watch_drop_folder,
        tweet_streams.tweet_label_stream,
        tweet_streams.serve_topic_model,
        tweet_streams.tweet_label_counts_stream,
    ],
}
JOBS: dict[str, Job] = {
    job.__name__: job for jobs in WORKLOADS.values() for job in jobs
}
