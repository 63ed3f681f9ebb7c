"""Queries for language detection, forecasting, topic modelling and author disambiguation."""

from pyspark.sql import DataFrame, SparkSession

from papertrends.operators import forecast, language, persons, topics
from papertrends.operators.leaderboards import monthly_leaders
from papertrends.schemas import MONTH_COLUMN, PAPER_KEY
from papertrends.sources.tables import InputTables
from papertrends.workspace import Staging, save_result

TOPICS = 12


def train_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train per-language character n-gram profiles on labelled titles and write them as a table."""
    with Staging(spark) as staging:
        profiles = language.train_profiles(
            InputTables(spark, data_dir).labelled_titles, staging
        )
        return save_result(profiles, "language-profiles")


def language_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled title's language with a detector trained on the other folds."""
    with Staging(spark) as staging:
        predictions = language.cross_validate(
            InputTables(spark, data_dir).labelled_titles, staging
        )
        result = predictions.select(
            "title_id", "fold", "lang", "predicted_lang", "correct"
        )
        return save_result(result, "cross-validation")


def filter_english_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each staged title's language using trained profiles and flag the English titles."""
    inputs = InputTables(spark, data_dir)
    with Staging(spark) as staging:
        profiles = language.train_profiles(inputs.labelled_titles, staging)
        works = language.detect(inputs.works_to_tokenize, "seq", profiles, staging)
        result = works.select("seq", "has_letters", "detected_lang", "is_english")
        return save_result(result, "detected-languages")


def keyword_share_forecast(
    spark: SparkSession, data_dir: str, test_weeks: int = 4
) -> DataFrame:
    """Forecast each keyword's weekly share from its history, backtesting on the latest weeks."""
    return forecast.backtest(InputTables(spark, data_dir).keywords, test_weeks)


def title_topics(spark: SparkSession, data_dir: str, count: int = TOPICS) -> DataFrame:
    """Fit a topic model on the titles and assign each paper its dominant topic."""
    inputs = InputTables(spark, data_dir)
    with Staging(spark) as staging:
        papers = inputs.papers_to_tokenize
        topic_assignments = topics.assign_topics(
            papers, inputs.stop_words, count, staging
        )
        return save_result(topic_assignments, "topics")


def topic_trends(spark: SparkSession, data_dir: str, count: int = TOPICS) -> DataFrame:
    """Return each topic's weekly share of papers, to track trends beyond individual keywords."""
    return topics.weekly_topic_shares(title_topics(spark, data_dir, count))


def author_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve author mentions to persons, merging name variants and splitting same-name authors."""
    inputs = InputTables(spark, data_dir)
    with Staging(spark) as staging:
        resolved = persons.resolve_authors(
            inputs.authors, inputs.papers, inputs.journals, staging
        )
        return save_result(resolved, "persons")


def top_persons_by_month(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top k disambiguated authors by paper count for each month."""
    authorships = author_disambiguation(spark, data_dir).selectExpr(
        *PAPER_KEY, "person_name AS name", "person_id"
    )
    papers = InputTables(spark, data_dir).papers
    top_persons = monthly_leaders(
        authorships.distinct(), papers, ["name", "person_id"], k
    )
    return top_persons.selectExpr(
        MONTH_COLUMN, "rank", "person_id", "name AS person_name", "count AS papers"
    )
