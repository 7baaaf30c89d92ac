"""Time-based holdout helpers: train on earlier dates and score the latest ones."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.session import materialize

SCORED_DAYS = 3


def split_by_date(
    examples: DataFrame, holdout_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set and a holdout of the latest ``holdout_days`` dates.

    Only dates that have examples are counted.
    """
    examples = materialize(examples, "examples")
    dates_desc = examples.select("trade_date").distinct().orderBy(F.desc("trade_date"))
    is_holdout = F.col("trade_date").isin(
        [row[0] for row in dates_desc.take(holdout_days)]
    )
    return examples.where(~is_holdout), examples.where(is_holdout)


def fit_and_save(stages: list, train_df: DataFrame, model_dir: str) -> PipelineModel:
    """Fit the pipeline stages, save the model to a new directory, and return the reloaded model."""
    Pipeline(stages=stages).fit(train_df).save(model_dir)
    return PipelineModel.load(model_dir)
