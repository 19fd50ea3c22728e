"""Feature screening, training and scoring jobs for any flat table with a binary target.

``table`` names a table in the data directory. Rows whose ``target`` equals ``positive`` form the positive
class, and all other rows with a non-null target are negative. The defaults predict order line returns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segscore.functions.features import named
from segscore.operators.cleaning import fit_cleaner, with_binary_label
from segscore.operators.evaluation import evaluate
from segscore.operators.information import screen_features
from segscore.operators.thresholds import BEST_F1, CONFUSION_COLUMNS, METRICS, Policy
from segscore.operators.two_stage import fit_two_stage
from segscore.plans import BY_SEGMENT, job
from segscore.sources.model_store import load_model, build_model_tables
from segscore.sources.output import Output
from segscore.sources.tables import read_table, require_columns

ORDER_LINE_FEATURES = (
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
    "l_linenumber",
    "l_linestatus",
)
_LABEL = "_is_positive"


@job
def screen_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    target: str = "l_returnflag",
    positive: str = "R",
    features: Sequence[str] = ORDER_LINE_FEATURES,
) -> DataFrame:
    """Infer feature types, bin continuous features and compute each feature's Information Value."""
    screened_df = screen_features(
        read_table(spark, data_dir, table), target, positive, features
    )
    return screened_df.select("feature", "cut_points", "n_levels", "iv")


@job
def train_on_any_table(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    table: str = "lineitem",
    target: str = "l_returnflag",
    positive: str = "R",
    features: Sequence[str] = ORDER_LINE_FEATURES,
) -> DataFrame:
    """Train a two-stage model on a table, publish it to ``model_dir`` and evaluate it on the training data.

    The model stores the medians and modes used to impute the training data and reuses them at scoring time.
    """
    df = read_table(spark, data_dir, table)
    require_columns(df, [target, *features])
    labelled_df = with_binary_label(df, target, positive, _LABEL).select(
        _LABEL, *map(named, features)
    )
    cleaner = fit_cleaner(labelled_df, features, _LABEL)
    cleaned_df = cleaner.apply(labelled_df)
    model, scores = fit_two_stage(
        cleaned_df,
        features,
        _LABEL,
        cleaner.fills,
        cleaner.counts,
        cleaner.label_counts(),
    )
    evaluation = evaluate(scores, BY_SEGMENT).select(
        "segment",
        "threshold_type",
        "threshold",
        "n_rows",
        "n_positive",
        "auc",
        *METRICS,
        *CONFUSION_COLUMNS
    )
    return (
        Output(spark, model_dir)
        .publish(**build_model_tables(spark, model), evaluation=evaluation)
        .read("evaluation")
    )


@job
def score_any_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    table: str = "lineitem",
    policy: Policy = BEST_F1,
    threshold_dir: str | None = None,
) -> DataFrame:
    """Score a table with a saved model and write it with the segment, probabilities and prediction appended."""
    model = load_model(spark, model_dir or data_dir, threshold_folder=threshold_dir)
    text_features = [
        name for name, fill_value in model.fills.items() if isinstance(fill_value, str)
    ]
    scored_df = model.predict(
        read_table(spark, data_dir, table, text_columns=text_features), policy
    )
    return Output(spark, output).publish(predictions=scored_df).read("predictions")
