"""Queries that fit machine learning models to the dataset's listings."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtide.models import archetypes, categories, pay
from jobtide.queries.dataset import REPORT_RANGE, create_empty_warehouse, tagged
from jobtide.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


def estimate_salaries(
    spark: SparkSession, data_dir: str, test_from: date = REPORT_RANGE.start
) -> DataFrame:
    """Estimate every listing's salary with a saved model, since most listings omit it."""
    model_path = create_empty_warehouse(spark).path("models/pay")
    result = pay.estimate_salaries(tagged(spark, data_dir), model_path, test_from)
    log.info(
        "mean test error: model %s, median %s", result.model_error, result.median_error
    )
    return result.listings


def skill_salary_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's effect on salary, controlling for a listing's other skills."""
    return pay.skill_salary_premiums(tagged(spark, data_dir))


def predict_categories(
    spark: SparkSession, data_dir: str, test_from: date = REPORT_RANGE.start
) -> DataFrame:
    """Predict board categories with a saved model for all listings, including unlabeled ones."""
    model_path = create_empty_warehouse(spark).path("models/categories")
    result = categories.predict_categories(
        tagged(spark, data_dir), model_path, test_from
    )
    log.info(
        "accuracy: model %s, majority %s",
        result.model_accuracy,
        result.majority_accuracy,
    )
    return result.listings


def role_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into ten role archetypes by skills and store cluster sizes and centroids."""
    result = archetypes.cluster_role_archetypes(tagged(spark, data_dir))
    centroids_table = SnapshotTable(
        spark,
        create_empty_warehouse(spark).path("archetypes"),
        archetypes.CENTROIDS_SCHEMA,
    )
    centroids_table.replace(result.centres)
    log.info("archetype sizes and centres are in %s", centroids_table.path)
    return result.listings
