"""Linear models over numeric and text features that handle missing and unseen values."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.vectors import sparse_vector_sql
from fleetlake.sources.scratch import materialize

# Feature hashing avoids having a vocabulary to truncate, so no token is dropped.
_NUM_HASH_FEATURES = 1 << 16


def _words(column: str) -> str:
    """Build SQL for a text column's lowercase words and full value, prefixed with the column name.

    Distinct values differ in both a word and the full value, so one hash collision cannot conflate
    them.
    """
    text = f"lower(trim(ifnull({column}, '')))"
    words = rf"transform(split({text}, '[\\s,]+'), word -> '{column}:' || word)"
    return f"array_append({words}, '{column}=' || {text})"


def _build_features_sql(numeric_exprs: Sequence[str], text_cols: Sequence[str]) -> str:
    """Build SQL that adds `features`: the numeric expressions, then a 1 for each hashed token."""
    tokens = f"concat({', '.join(map(_words, text_cols))})"
    num_numeric = len(numeric_exprs)
    indices = f"transform({tokens}, word -> {num_numeric} + pmod(hash(word), {_NUM_HASH_FEATURES}))"
    vector = sparse_vector_sql(
        num_numeric + _NUM_HASH_FEATURES,
        f"concat(array({', '.join(map(str, range(num_numeric)))}), _slots)",
        f"concat(array({', '.join(numeric_exprs)}), array_repeat(1D, size(_slots)))",
    )
    subquery = (
        f"SELECT *, sort_array(array_distinct({indices})) AS _slots FROM __THIS__"
    )
    return f"SELECT *, {vector} AS features FROM ({subquery})"


def fit_linear_model(
    train_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    family: str,
    l2_penalty: float,
) -> PipelineModel:
    """Fit a linear model that `predict` can apply to any DataFrame with the same feature columns.

    Missing numeric values are imputed with the training mean, and text is encoded as a bag of words
    with no minimum frequency. With fewer than two distinct labels, the model predicts the only
    label, or null if there is none.

    Args:
        family: `gaussian` for linear regression, `binomial` for logistic regression.
        l2_penalty: The ridge penalty on the summed loss. It shrinks the weights of rare words.
    """
    stat_exprs = (F.array(F.avg(name), F.stddev_pop(name)) for name in numeric_cols)
    num_rows, has_multiple_labels, max_label, *column_stats = train_df.agg(
        F.count("*"), F.min(label_col) < F.max(label_col), F.max(label_col), *stat_exprs
    ).first()
    if not has_multiple_labels:
        value = "NULL" if max_label is None else max_label
        statement = f"SELECT *, CAST({value} AS DOUBLE) AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])

    scaled_exprs = [
        f"ifnull(({name} - {mean or 0}D) / {stddev or 1}D, 0D)"
        for name, (mean, stddev) in zip(numeric_cols, column_stats)
    ]
    encoder = SQLTransformer(statement=_build_features_sql(scaled_exprs, text_cols))
    estimator = {"gaussian": LinearRegression, "binomial": LogisticRegression}[family](
        labelCol=label_col,
        regParam=l2_penalty / num_rows,
        standardization=False,
        maxIter=60,
    )
    encoded = (
        encoder.transform(train_df).select("features", label_col).hint("rebalance")
    )
    return PipelineModel([encoder, estimator.fit(materialize(encoded, "examples"))])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score `df` with a `fit_linear_model` model. `prediction` holds the value or probability."""
    scored = model.transform(df)
    if "probability" in scored.columns:
        return scored.withColumn("prediction", vector_to_array("probability")[1])
    return scored
