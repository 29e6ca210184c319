"""Guessing product categories from product-name words with naive Bayes.

The catalog's named products are the labelled set. Every fifth product in code-point
order is held out to measure accuracy; the rest trains a multinomial naive Bayes
model over lower-cased word counts. Training and scoring are Spark ML stages, so
both run distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.ranking import global_position

HOLD_OUT_EVERY = 5
WORD_PATTERN = r"[^\p{L}\p{N}]+"


@dataclass
class CategoryModel:
    model: PipelineModel
    held_out_accuracy: float


def labelled_products(catalog: DataFrame) -> DataFrame:
    """Distinct trimmed products with a category; several categories take the smallest."""
    named = catalog.filter(F.col("product").isNotNull() & F.col("category").isNotNull())
    return named.groupBy("product").agg(F.min("category").alias("label"))


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="_y", stringOrderType="alphabetAsc"),
            RegexTokenizer(inputCol="product", outputCol="_words", pattern=WORD_PATTERN, toLowercase=True),
            CountVectorizer(inputCol="_words", outputCol="_tf", minDF=1.0),
            NaiveBayes(featuresCol="_tf", labelCol="_y", predictionCol="_pred", modelType="multinomial", smoothing=0.5),
        ]
    )


def _predicted(model: PipelineModel, df: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = PipelineModel(stages=model.stages[1:]).transform(df)
    back = IndexToString(inputCol="_pred", outputCol="predicted_category", labels=labels)
    return back.transform(scored)


def train(catalog: DataFrame) -> CategoryModel:
    """Fit on the training split and score the held-out split."""
    ranked = global_position(labelled_products(catalog), "product")
    held = F.pmod(F.col("position"), F.lit(HOLD_OUT_EVERY)) == 0
    train_set = ranked.filter(~held).select("product", "label")
    test_set = ranked.filter(held).select("product", "label")
    model = _pipeline().fit(train_set)
    scored = _predicted(model, test_set)
    acc = scored.agg(F.avg((F.col("predicted_category") == F.col("label")).cast("double"))).first()[0]
    return CategoryModel(model, float(acc) if acc is not None else float("nan"))


def guess(model: CategoryModel, products: DataFrame) -> DataFrame:
    """product -> predicted_category, always one of the catalog's categories."""
    return _predicted(model.model, products.select("product")).select("product", "predicted_category")
