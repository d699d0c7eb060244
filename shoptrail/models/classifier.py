"""Binary classifier shared by the prediction models: a regularised logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shoptrail.functions.arithmetic import sum_or_zero
from shoptrail.runtime import checkpoint_reliably


def with_probability(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    output_col: str,
) -> DataFrame:
    """Fit on ``train_df`` and add the predicted probability of the boolean ``label`` to ``df``.

    Identical training rows are aggregated into one weighted row, so the cost of each optimiser
    iteration is independent of traffic volume. Feature hashing handles missing and unseen values
    without a vocabulary. If the training data has fewer than two classes, every row gets the
    Laplace-smoothed base rate.
    """
    examples = checkpoint_reliably(
        train_df.groupBy(*features, col(label).cast("int").alias(label)).count()
    )
    weight_sums = sum_or_zero(col(label) * col("count")), sum_or_zero("count")
    positives, total = examples.agg(*weight_sums).first()
    if positives in (0, total):
        return df.withColumn(output_col, lit((positives + 1) / (total + 2)))
    hasher = FeatureHasher(
        numFeatures=1024, inputCols=list(features), outputCol="features"
    )
    estimator = LogisticRegression(
        labelCol=label, weightCol="count", regParam=0.03, tol=1e-4
    )
    model = estimator.fit(hasher.transform(examples))
    scored = model.transform(hasher.transform(df))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
