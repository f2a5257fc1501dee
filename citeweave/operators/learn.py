"""Learning the Review label from title embeddings and citation counts with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from citeweave.operators.frames import RoundStore

FOLDS = 3


def review_features() -> Column:
    """A paper's features: title embedding plus log counts of references and citations."""
    return F.concat(F.col("embedding").cast("array<double>"), F.array(F.log1p("n_references"), F.log1p("n_citations")))


def _probability(rows: DataFrame, reg: float) -> Column:
    """A logistic regression fitted on ``rows``, as an expression on the column features.

    The expression holds only the weights.  The model itself also keeps its training summary and with
    it the session, which can't be sent to the tasks once the session has observed a metric.
    """
    model = LogisticRegression(featuresCol="_vector", regParam=reg, maxIter=100, tol=1e-6) \
        .fit(rows.select("label", array_to_vector("features").alias("_vector")))
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    total = F.aggregate(F.zip_with("features", weights, lambda x, w: x * w), F.lit(float(model.intercept)), lambda a, b: a + b)
    return 1 / (1 + F.exp(-total))


def train_and_score(papers: DataFrame, regs: Sequence[float] = (0.01, 0.1, 1.0)) -> DataFrame:
    """Fit a logistic regression on the rows with ``in_training`` set and score every row.

    ``papers`` has uid, label (0 or 1), in_training, embedding, n_references and n_citations.  Every fold
    of the training rows, dealt by a hash of uid, is scored by a model of the others; the regularisation
    that ranks them best is used.  Returns the input columns plus ``p_review``, the probability of label 1.
    """
    rows = RoundStore(papers.sparkSession, "review-features").put(
        papers.withColumn("features", review_features()).withColumn("label", F.col("label").cast("double"))
        .withColumn("_fold", F.pmod(F.xxhash64("uid"), F.lit(FOLDS))))
    training = rows.where("in_training")
    evaluate = BinaryClassificationEvaluator(rawPredictionCol="_p")

    def quality(reg: float) -> float:
        scores = [F.when(F.col("_fold") == k, _probability(training.where(F.col("_fold") != k), reg)) for k in range(FOLDS)]
        return evaluate.evaluate(training.select("label", F.coalesce(*scores).alias("_p")))

    best = max(regs, key=quality)
    return rows.withColumn("p_review", _probability(training, best)).drop("features", "_fold")
