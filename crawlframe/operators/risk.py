"""A model of which requests are likely to fail, learned from past traffic with Spark MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.status import is_success
from crawlframe.functions.urls import host_key

CATEGORICAL = ("instance", "method_u", "host_lc", "path_head", "ua_type", "fresh_kind")
NUMERIC = ("has_session", "has_body", "hour", "n_headers")


def risk_features(requests: DataFrame) -> DataFrame:
    """Features known before fetching; needs prepared request columns (settings and URL)."""
    path = F.regexp_extract(F.col("url"), r"^[A-Za-z]+://[^/?#]*(/[^/?#]*)", 1)
    fresh = (
        F.when(F.col("max_age_s").isNull(), "any").when(F.col("max_age_s") == 0, "now")
        .when(F.col("max_age_s") <= 3600, "short").otherwise("long")
    )
    return requests.withColumns({
        "method_u": F.upper("method"),
        "host_lc": host_key(F.col("host")),
        "path_head": F.regexp_replace(path, "[0-9]+", "#"),
        "fresh_kind": fresh,
        "has_session": F.col("session_id").isNotNull().cast("double"),
        "has_body": F.col("has_body").cast("double"),
        "hour": F.hour("ts").cast("double"),
        "n_headers": F.col("n_headers").cast("double"),
    })


def failure_label(status_col: str = "response_status") -> F.Column:
    """1.0 when the request went unanswered or was answered with a failure status."""
    return F.when(F.coalesce(is_success(F.col(status_col)), F.lit(False)), 0.0).otherwise(1.0)


def fit_risk_model(train: DataFrame) -> PipelineModel:
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[c + "_ix" for c in CATEGORICAL], outputCols=[c + "_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[c + "_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability of failure, and ``prediction``."""
    scored = model.transform(rows)
    helper = [c + "_ix" for c in CATEGORICAL] + [c + "_oh" for c in CATEGORICAL]
    return scored.withColumn("risk", vector_to_array("probability")[1]).drop(
        *helper, "features", "rawPrediction", "probability"
    )
