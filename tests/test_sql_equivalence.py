"""Every job with a fixed answer, checked against DuckDB SQL over the same tables."""

import pytest

from starlens.operators import profiling, quality, reports, scoring, sentiment, standardize
from starlens.plans import folder_jobs as jobs
from starlens.plans import landing_jobs
from starlens.sources import landing

from .compare import assert_same_rows
from .conftest import data_root

CASES = {
    "standardize_text": (jobs.standardize_text, standardize.STANDARDIZED_TEXT_SQL),
    "standardize_rating": (jobs.standardize_rating, standardize.STANDARDIZED_RATING_SQL),
    "standardize_votes": (jobs.standardize_votes, standardize.STANDARDIZED_VOTES_SQL),
    "standardize_date": (jobs.standardize_date, standardize.STANDARDIZED_DATE_SQL),
    "standardize_reviews": (jobs.standardize_reviews, standardize.STANDARDIZED_REVIEWS_SQL),
    "vote_fences": (jobs.vote_fences, quality.VOTE_FENCES_SQL),
    "clip_votes": (jobs.clip_votes, quality.CLIPPED_VOTES_SQL),
    "clean_reviews": (jobs.clean_reviews, quality.CLEAN_REVIEWS_SQL),
    "reject_quarantine": (jobs.reject_quarantine, quality.REJECTED_REVIEWS_SQL),
    "tsv_scan_unquoted": (jobs.tsv_scan_unquoted, landing.UNQUOTED_REVIEW_LINES_SQL),
    "landing_header_check": (jobs.landing_header_check, landing.HEADER_CHECK_SQL),
    "landing_line_quarantine": (jobs.landing_line_quarantine, landing.DAMAGED_LINES_SQL),
    "landing_batch_load": (jobs.landing_batch_load, landing_jobs.LANDING_BATCH_LOAD_SQL),
    "review_master_merge": (jobs.review_master_merge, landing_jobs.REVIEW_MASTER_MERGE_SQL),
    "landing_trust_refresh": (jobs.landing_trust_refresh, landing_jobs.LANDING_TRUST_REFRESH_SQL),
    "publish_tables": (jobs.publish_tables, scoring.PUBLISHED_TABLE_COUNTS_SQL),
    "stage_funnel": (jobs.stage_funnel, reports.STAGE_FUNNEL_SQL),
    "column_quality_profile": (jobs.column_quality_profile, profiling.COLUMN_QUALITY_PROFILE_SQL),
    "duplicate_reviews": (jobs.duplicate_reviews, profiling.DUPLICATE_REVIEWS_SQL),
    "distinct_reviews": (jobs.distinct_reviews, profiling.DISTINCT_REVIEWS_SQL),
    "parent_conflicts": (jobs.parent_conflicts, profiling.PARENT_CONFLICTS_SQL),
    "parent_conflict_components": (jobs.parent_conflict_components,
                                   profiling.PARENT_CONFLICT_COMPONENTS_SQL),
    "category_variants": (jobs.category_variants, profiling.CATEGORY_VARIANTS_SQL),
    "top_categories": (jobs.top_categories, reports.TOP_CATEGORIES_SQL),
    "rating_distribution": (jobs.rating_distribution, reports.RATING_DISTRIBUTION_SQL),
    "product_score_histogram": (jobs.product_score_histogram, reports.PRODUCT_SCORE_HISTOGRAM_SQL),
    "company_score_histogram": (jobs.company_score_histogram, reports.COMPANY_SCORE_HISTOGRAM_SQL),
    "category_trust_scores": (jobs.category_trust_scores, reports.CATEGORY_TRUST_SCORES_SQL),
    "yearly_trend": (jobs.yearly_trend, reports.YEARLY_TREND_SQL),
    "monthly_trend": (jobs.monthly_trend, reports.MONTHLY_TREND_SQL),
    "verified_ratings": (jobs.verified_ratings, reports.VERIFIED_RATINGS_SQL),
    "category_sentiment_trend": (jobs.category_sentiment_trend,
                                 reports.CATEGORY_SENTIMENT_TREND_SQL),
    "average_product_rating": (jobs.average_product_rating, scoring.AVERAGE_PRODUCT_RATING_SQL),
    "product_scores": (jobs.product_scores, scoring.PRODUCT_SCORES_SQL),
    "company_scores": (jobs.company_scores, scoring.COMPANY_SCORES_SQL),
    "product_scores_reweighted": (jobs.product_scores_reweighted,
                                  scoring.PRODUCT_SCORES_EVEN_WEIGHTS_SQL),
    "master_scores": (jobs.master_scores, scoring.MASTER_SCORES_SQL),
    "model_sentiment_product_scores": (jobs.model_sentiment_product_scores,
                                       scoring.CACHED_PRODUCT_SCORES_SQL),
    "model_company_scores": (jobs.model_company_scores, scoring.CACHED_COMPANY_SCORES_SQL),
    "top_trusted_products": (jobs.top_trusted_products, scoring.TOP_TRUSTED_PRODUCTS_SQL),
    "top_trusted_companies": (jobs.top_trusted_companies, scoring.TOP_TRUSTED_COMPANIES_SQL),
    "sentiment_input": (jobs.sentiment_input, sentiment.SENTIMENT_INPUT_SQL),
    "lexicon_sentiment": (jobs.lexicon_sentiment, sentiment.LEXICON_SENTIMENT_SQL),
    "sentiment_expected_stars": (jobs.sentiment_expected_stars,
                                 sentiment.LOGITS_EXPECTED_STARS_SQL),
    "sentiment_fallback": (jobs.sentiment_fallback, sentiment.LOGITS_WITH_FALLBACK_SQL),
    "latest_logits": (jobs.latest_logits, sentiment.LATEST_LOGITS_SQL),
    "sentiment_status_counts": (jobs.sentiment_status_counts,
                                sentiment.SENTIMENT_STATUS_COUNTS_SQL),
    "sentiment_backlog": (jobs.sentiment_backlog, sentiment.SENTIMENT_BACKLOG_SQL),
    "review_trust_job": (jobs.review_trust_job, scoring.MASTER_SCORES_SQL),
    "cached_trust_job": (jobs.cached_trust_job, scoring.CACHED_MASTER_SCORES_SQL),
    "publish_master": (jobs.publish_master, scoring.MASTER_SCORES_SQL),
    "product_trust_cards": (jobs.product_trust_cards, scoring.PRODUCT_TRUST_CARDS_SQL),
    "reviewer_influence": (jobs.reviewer_influence, scoring.REVIEWER_INFLUENCE_SQL),
    "vine_ratings": (jobs.vine_ratings, reports.VINE_RATINGS_SQL),
    "prolific_reviewers": (jobs.prolific_reviewers, reports.PROLIFIC_REVIEWERS_SQL),
    "sentiment_rating_gap": (jobs.sentiment_rating_gap, reports.SENTIMENT_RATING_GAP_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    data_dir = f"{data_root()}/{scale}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)
