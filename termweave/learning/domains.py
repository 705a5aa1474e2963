"""Predict a concept's domain from its name, for concepts that lose their edges because their domain is unlisted."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import normalize_text
from termweave.learning.splits import with_split
from termweave.runtime.scratch import materialize_counted

# Feature hashing keeps the model size fixed regardless of the number of distinct words.
_NUM_HASH_FEATURES = 1 << 14


def _extract_name_features(name_col: str) -> Column:
    """Extract a name's words and their suffixes, such as '-itis' or '-ectomy', which generalise to unseen words."""
    normalized = F.regexp_replace(normalize_text(name_col), r"\d+", "0")
    padded = F.concat(normalized, F.lit(" "))
    suffixes = [
        F.regexp_extract_all(padded, F.lit(rf"\p{{Alpha}}{{{width}}} "), 0)
        for width in (2, 3, 4)
    ]
    return F.concat(F.split(normalized, " "), *suffixes)


def predict_domains(concepts: DataFrame, domains: DataFrame) -> DataFrame:
    """Return each distinct concept with its `split`, actual `domain_id` and `predicted_domain`.

    Fits a naive Bayes classifier on concept names from the 'train' split only.
    """
    examples = with_split(concepts, domains, "domain_id", F.col("concept_id"))
    examples = examples.select(
        "concept_id",
        "split",
        "domain_id",
        _extract_name_features("concept_name").alias("terms"),
    )
    examples, training_count = materialize_counted(examples, F.col("split") == "train")
    prediction = F.lit(None).cast("string")
    if training_count:
        stages = [
            StringIndexer(
                inputCol="domain_id", outputCol="label", handleInvalid="keep"
            ),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=0.05, rawPredictionCol="", probabilityCol=""),
        ]
        model = Pipeline(stages=stages).fit(examples.where("split = 'train'"))
        examples = model.transform(examples)
        prediction = F.get(
            F.lit(list(model.stages[0].labelsArray[0])), F.col("prediction").cast("int")
        )
    return examples.select(
        "concept_id", "split", "domain_id", prediction.alias("predicted_domain")
    )
