"""Generate a Markdown management report with key metrics from each pipeline stage."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from segscore.functions.metrics import auc_band
from segscore.operators.evaluation import (
    ALL,
    SINGLE_MODEL,
    compare_approaches,
    recommend_approach,
)
from segscore.operators.logistic import get_top_variables
from segscore.operators.thresholds import BEST_F1, THRESHOLD_TYPES, display_name
from segscore.operators.tree import SEGMENTS
from segscore.plans import BY_SEGMENT, job
from segscore.plans.counselling import N_STRONGEST_FACTORS, RECOVERY_RATE, cohort_facts
from segscore.plans.evaluation import read_scores_by_scope
from segscore.plans.information import early_warning_indicators
from segscore.session import materialize, run_concurrently
from segscore.sources.model_store import read_model_table
from segscore.sources.output import Output, Version
from segscore.sources.tables import find_table, local_table

REPORT_FILE = "insight_report.md"
_SUMMARY_SCHEMA = (
    "segment string, n_rows bigint, completion_rate double, resource_share double, "
    "top_features array<string>, top_variables array<string>, "
    "auc double, auc_band string, best_f1_threshold double, recommended string"
)


class Findings(NamedTuple):
    """Report data collected to the driver. Each list holds at most five rows per segment."""

    segments: list[Row]
    indicators: list[Row]
    factors: list[Row]
    quality: list[Row]
    verdict: Row | None
    tree: Row | None


def collect_findings(
    segment_stats: DataFrame,
    indicators: DataFrame,
    weights: DataFrame,
    comparison: DataFrame | None,
    tree_summary: DataFrame | None = None,
) -> Findings:
    """Collect segment stats, warning indicators, top factors and the optional comparison and tree summary."""
    factors = get_top_variables(
        weights.filter(F.col("segment").isin(*SEGMENTS)),
        BY_SEGMENT,
        N_STRONGEST_FACTORS,
    )
    collectors = [
        segment_stats.collect,
        indicators.collect,
        factors.collect,
        list,
        list,
    ]
    if comparison is not None:
        display_columns = {
            "auc_band": auc_band(F.col("auc")),
            "display_name": display_name(F.col("threshold_type")),
            "n_predicted_complete": F.col("tp") + F.col("fp"),
            "n_predicted_quit": F.col("tn") + F.col("fn"),
        }
        collectors[-2:] = (
            comparison.withColumns(display_columns).collect,
            recommend_approach(comparison).collect,
        )
    segment_rows, indicator_rows, factor_rows, quality_rows, recommendations = (
        run_concurrently(segment_stats.sparkSession, *collectors)
    )
    return Findings(
        sorted(segment_rows, key=lambda row: row.segment),
        sorted(indicator_rows, key=lambda row: (row.segment, row.place)),
        sorted(factor_rows, key=lambda row: (row.segment, row.place)),
        sorted(
            quality_rows,
            key=lambda row: (row.scope, THRESHOLD_TYPES.index(row.threshold_type)),
        ),
        recommendations[0] if quality_rows else None,
        None if tree_summary is None else tree_summary.first(),
    )


def _format_cell(value: object, format_spec: str) -> str:
    if value is None:
        return "–"
    if isinstance(value, list):
        return "; ".join(_format_cell(item, format_spec) for item in value)
    return " ".join(format(value, format_spec).replace("|", "\\|").splitlines())


def _table(rows: Sequence[Row], columns: Mapping[str, str]) -> str:
    """Render rows as a Markdown table. ``columns`` maps headings to ``name`` or ``name:format``."""
    fields = [entry.partition(":") for entry in columns.values()]
    body = [
        [_format_cell(row[name], format_spec) for name, _, format_spec in fields]
        for row in rows
    ]
    return "\n".join(
        f"| {' | '.join(cells)} |" for cells in (columns, ["---"] * len(columns), *body)
    )


def _render_segment_section(findings: Findings) -> list[str]:
    columns = {
        "Segment": "segment",
        "Students": "n_rows:,",
        "Share": "row_share:.1%",
        "Completion rate": "completion_rate:.1%",
        "Gap": "rate_gap:.1%",
        "At risk": "n_at_risk:,",
        "Share of counselling": "resource_share:.1%",
        "Could be won back": "recoverable:,.0f",
    }
    return [
        "## Segments",
        f"{sum(row.n_rows for row in findings.segments):,} students are split by their chance of completing. "
        "Counselling is shared in proportion to those at risk, and is assumed to win back "
        f"{RECOVERY_RATE:.0%} of them in the Low segment.",
        _table(findings.segments, columns),
    ]


def _render_indicator_section(findings: Findings) -> list[str]:
    columns = {
        "Segment": "segment",
        "Place": "place",
        "Feature": "feature",
        "Stands for": "theme",
        "Information Value": "iv:.4f",
        "Strength": "strength",
        "Cut points": "cut_points:,.2f",
    }
    intro = "The features that best tell completers from quitters within each segment."
    return ["## Early warning indicators", intro, _table(findings.indicators, columns)]


def _render_factor_section(findings: Findings) -> list[str]:
    columns = {
        "Segment": "segment",
        "Place": "place",
        "Variable": "variable_name",
        "Coefficient": "coefficient:.4f",
        "Kind": "factor_kind",
    }
    intro = "Protective factors raise the odds of completing and risk factors lower them, all else being equal."
    return ["## Strongest factors", intro, _table(findings.factors, columns)]


def _render_quality_section(findings: Findings) -> list[str]:
    columns = {
        "Segment": "scope",
        "AUC": "auc:.4f",
        "Grade": "auc_band",
        "Policy": "display_name",
        "Threshold": "threshold:.2f",
        "Accuracy": "accuracy:.3f",
        "Precision": "precision_score:.3f",
        "Recall": "recall_score:.3f",
        "F1": "f1_score:.3f",
        "F2": "f2_score:.3f",
    }
    intro = "Completion is the positive class. Best F1 balances precision and recall; Best F2 favours recall."
    return [
        "## Model quality",
        intro,
        _table([row for row in findings.quality if row.scope != ALL], columns),
    ]


def _render_workload_section(findings: Findings) -> list[str]:
    columns = {
        "Segment": "scope",
        "Policy": "display_name",
        "Predicted to complete": "n_predicted_complete:,",
        "Predicted to quit": "n_predicted_quit:,",
        "Quitters caught": "tn:,",
        "Quitters missed": "fp:,",
    }
    intro = "Counsellors see those predicted to quit. A lower threshold shortens their list and misses more quitters."
    return [
        "## What each policy means",
        intro,
        _table([row for row in findings.quality if row.scope != ALL], columns),
    ]


def _render_approach_section(findings: Findings) -> list[str]:
    columns = {
        "Approach": "approach",
        "Scope": "scope",
        "Students": "n_rows:,",
        "Completion rate": "positive_rate:.1%",
        "AUC": "auc:.4f",
        "Best F1": "f1_score:.3f",
        "Precision": "precision_score:.3f",
        "Recall": "recall_score:.3f",
    }
    verdict = findings.verdict
    return [
        "## Two stages or one model",
        _table(
            [row for row in findings.quality if row.threshold_type == BEST_F1], columns
        ),
        f"Recommended: **{verdict.recommended}**. Two stages are worth their upkeep only if the segments' mean "
        f"AUC ({_format_cell(verdict.two_stage_auc, '.4f')}) and mean F1 ({_format_cell(verdict.two_stage_f1, '.3f')}) "
        "both exceed the single model's.",
    ]


def _render_method_section(findings: Findings) -> list[str]:
    tree = findings.tree
    return [
        "## How the model was built",
        f"A tree of depth {tree.tree_depth} with {tree.n_leaves:,} leaves gives every student a first probability "
        f"and classes {_format_cell(tree.accuracy, '.1%')} of them rightly. Students from {_format_cell(tree.threshold, '.4f')} "
        "upwards, the mean, are High. Each segment then has its own bins and its own logistic regression. "
        "All figures above come from the training rows, so they flatter the model somewhat.",
    ]


def write_report(findings: Findings, out: Version) -> None:
    """Write the Markdown report, skipping optional sections that have no data."""
    renderers: list[Callable] = [
        _render_segment_section,
        _render_indicator_section,
        _render_factor_section,
    ]
    if findings.quality:
        renderers += [
            _render_quality_section,
            _render_workload_section,
            _render_approach_section,
        ]
    if findings.tree:
        renderers.append(_render_method_section)
    paragraphs = [
        "# Course completion: insight report",
        f"Made on {datetime.now(UTC):%Y-%m-%d at %H:%M} UTC.",
    ]
    for render in renderers:
        paragraphs += render(findings)
    out.write_text(REPORT_FILE, "\n\n".join(paragraphs) + "\n")


def _build_summary_table(spark: SparkSession, findings: Findings) -> DataFrame:
    best_f1_metrics = {
        row.scope: (row.auc, row.auc_band, row.threshold)
        for row in findings.quality
        if row.threshold_type == BEST_F1
    }
    records = [
        (
            stats.segment,
            stats.n_rows,
            stats.completion_rate,
            stats.resource_share,
            [
                row.feature
                for row in findings.indicators
                if row.segment == stats.segment
            ],
            [
                row.variable_name
                for row in findings.factors
                if row.segment == stats.segment
            ],
            *best_f1_metrics.get(stats.segment, (None, None, None)),
            findings.verdict.recommended if findings.verdict else SINGLE_MODEL,
        )
        for stats in findings.segments
    ]
    return local_table(spark, records, _SUMMARY_SCHEMA)


@job
def insight_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the management report and return its summary metrics, one row per segment."""

    def build_comparison() -> DataFrame | None:
        if find_table(spark, data_dir, "past_scores") is None:
            return None
        return materialize(compare_approaches(read_scores_by_scope(spark, data_dir)))

    segment_stats, indicators, comparison = run_concurrently(
        spark,
        lambda: cohort_facts(spark, data_dir),
        lambda: early_warning_indicators(spark, data_dir),
        build_comparison,
    )
    weights = read_model_table(spark, model_dir or data_dir, "model_weights")
    findings = collect_findings(segment_stats, indicators, weights, comparison)
    with Output(spark, output).new_version() as out:
        write_report(findings, out)
    return _build_summary_table(spark, findings)
