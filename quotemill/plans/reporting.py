"""Writers for a run's four reports. Each function writes one report and returns its data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.config import DEFAULT_SPEC, MetricSpec
from quotemill.operators import narrative, performance, quality
from quotemill.sources.files import write_csv_report, write_text_report
from quotemill.sources.scratch import checkpoint


def write_quality_report(report: DataFrame, output_dir: str) -> DataFrame:
    return write_csv_report(report, output_dir, "data_quality_report")


def write_gap_report(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write the number of missing calendar days per asset, in descending order."""
    gaps = checkpoint(quality.missing_days(raw))
    sorted_gaps = gaps.orderBy(F.desc("missing_days"), "asset_symbol")
    write_csv_report(sorted_gaps, output_dir, "missing_days_by_asset")
    return gaps


def write_summary(
    metrics: DataFrame, output_dir: str, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write the best and worst performers relative to the benchmark, longest horizon first."""
    summary = checkpoint(performance.find_best_and_worst_performers(metrics, spec))
    write_csv_report(summary, output_dir, "summary_metrics")
    return summary


def write_analysis(
    prices: DataFrame,
    summary: DataFrame,
    latest_metrics: DataFrame,
    output_dir: str,
    spec: MetricSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the Markdown analysis and return the figures it reports."""
    lines = checkpoint(
        narrative.build_analysis_lines(prices, summary, latest_metrics, spec)
    )
    write_text_report(lines, output_dir, "written_analysis", order=["section", "place"])
    return narrative.extract_analysis_figures(lines)
