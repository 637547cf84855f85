"""Build the analysis report as a DataFrame of Markdown lines and their underlying figures.

Each row has the sort keys ``section`` and ``place``, the ``line`` text and a list of ``figures``.
The appendix has one line per asset, so the report stays distributed until it is written.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.config import DEFAULT_SPEC, FIAT_CURRENCIES, MetricSpec
from quotemill.functions.numbers import relative_change
from quotemill.operators import risk, scenarios
from quotemill.operators.metrics import latest_date
from quotemill.operators.performance import window_order
from quotemill.operators.scenarios import (
    HOLDING_AMOUNT,
    LUMP_AMOUNT,
    MONTHLY_AMOUNT,
    YEAR_DAYS,
)

FIGURES_TYPE = (
    "array<struct<subject: string, figure: string, label: string, value: double>>"
)
MISSING_VALUE_TEXT = "n/a"

# Number formats for currency amounts, relative returns and all other fractional values.
MONEY_FORMAT = "$#,##0.00"
RELATIVE_RETURN_FORMAT = "0.0000"
FRACTION_FORMAT = "0.000000"


def build_analysis_lines(
    prices: DataFrame,
    summary: DataFrame,
    latest_metrics: DataFrame,
    spec: MetricSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build the report lines from the best/worst performer ``summary`` and ``latest_metrics``."""
    benchmark_prices = prices.where(F.col("asset_symbol") == spec.benchmark)
    sections = [
        _build_heading_lines(summary, spec),
        _build_top_performer_lines(summary, spec),
        _build_one_year_holding_lines(benchmark_prices, latest_metrics, spec),
        _build_dca_lines(benchmark_prices, spec),
        _build_volatility_lines(latest_metrics, spec),
        _build_correlation_lines(latest_metrics, spec),
    ]
    return reduce(DataFrame.unionByName, sections)


def extract_analysis_figures(lines: DataFrame) -> DataFrame:
    """Return one row per reported figure, with its unrounded value and the line it appears in."""
    return lines.select("section", F.inline("figures"), "line")


def _build_heading_lines(summary: DataFrame, spec: MetricSpec) -> DataFrame:
    name = spec.benchmark_name
    titles = [
        f"1. Best and worst assets against {name}",
        f"2. One year of holding {name}",
        "3. Monthly buying against a lump sum",
        f"4. Volatility of {name} and of fiat currencies",
        f"Appendix: correlation with {name} on the latest date",
    ]
    lines = [_line_struct(0, 0, F.lit("# Price analysis"))]
    for section, title in enumerate(titles, start=1):
        lines.append(_line_struct(section, 0, F.lit(f"\n## {title}\n")))
    fallback = F.when(
        F.col("windows") == 0, "No window has enough prices for a comparison yet."
    )
    window_count = summary.agg(F.count("*").alias("windows"))
    return _explode_lines(window_count, *lines, _line_struct(1, 1, fallback)).where(
        F.col("line").isNotNull()
    )


def _build_top_performer_lines(summary: DataFrame, spec: MetricSpec) -> DataFrame:
    window = F.col("window")
    cols_by_side = {
        side: (f"{side}_asset", f"{side}_rel_vs_{spec.tag}")
        for side in ("best", "worst")
    }
    formatted = [
        F.format_string(
            "**%s** (%s)",
            _escape_markdown(asset),
            _format_number(value, RELATIVE_RETURN_FORMAT),
        )
        for asset, value in cols_by_side.values()
    ]
    text = F.format_string("- **%s**: best %s, worst %s", window, *formatted)
    figures = [
        _figure_struct(window, side, value, label=asset)
        for side, (asset, value) in cols_by_side.items()
    ]
    return _explode_lines(summary, _line_struct(1, window_order(spec), text, *figures))


def _build_one_year_holding_lines(
    benchmark_prices: DataFrame, latest_metrics: DataFrame, spec: MetricSpec
) -> DataFrame:
    year_ago = F.date_sub(latest_date(latest_metrics), YEAR_DAYS)
    holding = _ensure_single_row(
        scenarios.buy_and_hold(benchmark_prices, HOLDING_AMOUNT, start=year_ago)
    )
    text = F.format_string(
        f"- ${HOLDING_AMOUNT:,.2f} invested on %s was worth **%s** on %s.",
        _day("buy_date"),
        _format_number("final_value", MONEY_FORMAT),
        _day("sell_date"),
    )
    return _explode_lines(
        holding,
        _line_struct(2, 1, text, *_benchmark_figure_structs(spec, "final_value")),
    )


def _build_dca_lines(benchmark_prices: DataFrame, spec: MetricSpec) -> DataFrame:
    comparison = _ensure_single_row(
        scenarios.compare_dca_to_lump_sum(benchmark_prices)
    ).fillna({"months": 0})
    dca_text = F.format_string(
        f"- ${MONTHLY_AMOUNT:,.2f} a month for **%d** months bought **%s** units, worth **%s**.",
        "months",
        _format_number("units", FRACTION_FORMAT),
        _format_number("dca_value", MONEY_FORMAT),
    )
    lump_sum_text = F.format_string(
        f"- ${LUMP_AMOUNT:,.2f} at the first price is now worth **%s**.",
        _format_number("lump_value", MONEY_FORMAT),
    )
    dca_return = relative_change("dca_value", "invested")
    return_diff = F.round(dca_return - (F.col("lump_value") / LUMP_AMOUNT - 1), 9)
    conclusion = (
        F.when(
            return_diff > 0,
            "- For each dollar paid in, **monthly buying** came out ahead.",
        )
        .when(
            return_diff < 0,
            "- For each dollar paid in, **the lump sum** came out ahead.",
        )
        .when(return_diff == 0, "- For each dollar paid in, both came out the same.")
        .otherwise("- Without prices, neither can be said to be ahead.")
    )
    return _explode_lines(
        comparison,
        _line_struct(
            3,
            1,
            dca_text,
            *_benchmark_figure_structs(spec, "months", "units", "dca_value"),
        ),
        _line_struct(
            3, 2, lump_sum_text, *_benchmark_figure_structs(spec, "lump_value")
        ),
        _line_struct(3, 3, conclusion),
    )


def _build_volatility_lines(latest_metrics: DataFrame, spec: MetricSpec) -> DataFrame:
    comparison = risk.compare_benchmark_to_fiat_volatility(latest_metrics, spec)
    _, benchmark_col, fiat_col, _ = comparison.columns
    comparison_text = F.format_string(
        f"- Over {spec.frames[0]} days to %s: %s **%s**, mean of %s **%s**.",
        _day("date"),
        F.lit(spec.benchmark),
        _format_number(benchmark_col, FRACTION_FORMAT),
        F.lit(", ".join(FIAT_CURRENCIES)),
        _format_number(fiat_col, FRACTION_FORMAT),
    )
    conclusion = F.format_string("- More volatile: **%s**", "verdict")
    return _explode_lines(
        comparison,
        _line_struct(
            4,
            1,
            comparison_text,
            *_benchmark_figure_structs(spec, benchmark_col, fiat_col),
        ),
        _line_struct(
            4,
            2,
            conclusion,
            _figure_struct(F.lit(spec.benchmark), "verdict", None, label="verdict"),
        ),
    )


def _build_correlation_lines(latest_metrics: DataFrame, spec: MetricSpec) -> DataFrame:
    template = "- %s: " + ", ".join(f"%s over {frame} days" for frame in spec.frames)
    formatted = [_format_number(name, FRACTION_FORMAT) for name in spec.correlations]
    text = F.format_string(template, _escape_markdown("asset_symbol"), *formatted)
    figures = [
        _figure_struct(F.col("asset_symbol"), name, name) for name in spec.correlations
    ]
    ranking = risk.rank_by_correlation(latest_metrics, spec)
    return _explode_lines(ranking, _line_struct(5, F.col("rank_no"), text, *figures))


def _ensure_single_row(df: DataFrame) -> DataFrame:
    """Return the row in ``df``, which must have at most one, or a row of nulls if it is empty.

    This lets a section render even when there are no benchmark prices.
    """
    return df.agg(*[F.max(name).alias(name) for name in df.columns])


def _explode_lines(df: DataFrame, *lines: Column) -> DataFrame:
    return df.select(F.inline(F.array(*lines)))


def _line_struct(
    section: int, position: Column | int, text: Column, *figures: Column
) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(position).cast("long").alias("place"),
        text.alias("line"),
        F.array(*figures).cast(FIGURES_TYPE).alias("figures"),
    )


def _figure_struct(
    subject: Column, name: str, value: str | None, label: str | None = None
) -> Column:
    return F.struct(
        subject.alias("subject"),
        F.lit(name).alias("figure"),
        (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
        (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
    )


def _benchmark_figure_structs(spec: MetricSpec, *columns: str) -> list[Column]:
    return [_figure_struct(F.lit(spec.benchmark), name, name) for name in columns]


def _format_number(column: str, pattern: str) -> Column:
    formatted = F.call_function("format_number", F.col(column), F.lit(pattern))
    return F.coalesce(formatted, F.lit(MISSING_VALUE_TEXT))


def _day(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(MISSING_VALUE_TEXT))


def _escape_markdown(column: str) -> Column:
    """Replace line breaks with spaces and escape Markdown special characters."""
    return F.regexp_replace(
        F.regexp_replace(column, r"\R", " "), r"([\\`*_\[\]<>])", r"\\$1"
    )
