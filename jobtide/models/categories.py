"""Job board category prediction from a listing's title and skills."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, concat, lit

from jobtide.models import features
from jobtide.models.features import TEST, TRAIN
from jobtide.runtime import checkpoint_eagerly


@dataclass(frozen=True)
class CategoryPredictions:
    """Predictions for all listings, with test accuracy for the model and a majority-class baseline.

    Both accuracies are None if the train or test split is empty.
    """

    listings: DataFrame
    model_accuracy: float | None
    majority_accuracy: float | None


def predict_categories(
    tagged: DataFrame, model_path: str, test_from: date
) -> CategoryPredictions:
    """Fit a naive Bayes classifier, which needs only counts, then save it and score all listings."""
    # The constant token keeps the vocabulary from being empty when no listing has a word.
    tokens = concat(
        lit(["listing"]), features.word_tokens("title"), features.skill_tokens()
    )
    listings = checkpoint_eagerly(
        tagged.select(
            "id",
            features.split_by_time("category", test_from),
            "category",
            tokens.alias("tokens"),
        )
    )
    train = listings.filter(col("split") == TRAIN)
    if train.isEmpty():
        null_category = lit(None).cast("string")
        return CategoryPredictions(
            listings.drop("tokens").withColumn("predicted_category", null_category),
            None,
            None,
        )

    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)
    vectorizer = features.fit_token_vectorizer(train)
    classifier = NaiveBayes().fit(label_indexer.transform(vectorizer.transform(train)))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category"
    )
    PipelineModel(
        [vectorizer, classifier, label_converter.setLabels(label_indexer.labels)]
    ).save(model_path)

    predictions = (
        PipelineModel.load(model_path)
        .transform(listings)
        .select("id", "split", "category", "predicted_category")
    )
    majority_class = label_indexer.labels[0]
    accuracies = predictions.filter(col("split") == TEST).agg(
        avg((col("category") == col("predicted_category")).cast("int")),
        avg((col("category") == majority_class).cast("int")),
    )
    return CategoryPredictions(predictions, *accuracies.first())
