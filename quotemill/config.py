"""Job configuration: metric definitions, date ranges and storage locations."""

from __future__ import annotations

import re
import tomllib
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Symbols with special handling in metrics and reports.
BENCHMARK = "BTC"
BASE_CURRENCY = "USD"
FIAT_CURRENCIES = ("USD", "EUR", "GBP")

# Display labels for reports. Unlisted benchmarks and horizons fall back to the symbol or row count.
BENCHMARK_NAMES = {"BTC": "Bitcoin"}
HORIZON_LABELS = {7: "7D", 30: "1M", 90: "3M", 180: "6M", 365: "1Y"}


@dataclass(frozen=True)
class MetricSpec:
    """Benchmark, return horizons and rolling window frames for volatility and correlation.

    Horizons and frames are measured in rows per asset, not calendar days: ``r30d`` spans 30 days
    for a cryptocurrency and about six weeks for a stock. The spec also derives the column names.
    """

    benchmark: str = BENCHMARK
    horizons: tuple[int, ...] = (7, 30, 90, 180, 365)
    frames: tuple[int, ...] = (30, 90, 365)

    def __post_init__(self) -> None:
        for name in ("horizons", "frames"):
            lengths = tuple(sorted(set(getattr(self, name))))
            if not lengths or not all(isinstance(n, int) and n > 0 for n in lengths):
                raise ValueError(
                    f"{name} must be one or more positive integers, got {lengths}"
                )
            object.__setattr__(self, name, lengths)

    @staticmethod
    def min_values(window_size: int) -> int:
        """Return the minimum number of observations required to report a rolling statistic."""
        return max(5, window_size // 6)

    @staticmethod
    def label(horizon: int) -> str:
        return HORIZON_LABELS.get(horizon, f"{horizon}D")

    @staticmethod
    def return_column(horizon: int) -> str:
        return f"r{horizon}d"

    @staticmethod
    def relative_column(horizon: int) -> str:
        return f"rel_r{horizon}d"

    @staticmethod
    def volatility_column(window_size: int) -> str:
        return f"vol_{window_size}d"

    def correlation_column(self, window_size: int) -> str:
        return f"corr_{self.tag}_{window_size}d"

    @property
    def tag(self) -> str:
        """The benchmark symbol, normalized for use in column names."""
        return re.sub(r"[^a-z0-9]", "_", self.benchmark.lower())

    @property
    def benchmark_name(self) -> str:
        return BENCHMARK_NAMES.get(self.benchmark, self.benchmark)

    @property
    def benchmark_return(self) -> str:
        return f"{self.tag}_return"

    @property
    def returns(self) -> list[str]:
        return [self.return_column(n) for n in self.horizons]

    @property
    def relative_returns(self) -> list[str]:
        return [self.relative_column(n) for n in self.horizons]

    @property
    def volatilities(self) -> list[str]:
        return [self.volatility_column(n) for n in self.frames]

    @property
    def correlations(self) -> list[str]:
        return [self.correlation_column(n) for n in self.frames]

    @property
    def measures(self) -> list[str]:
        """The measure columns of the metrics fact table, in schema order."""
        risk_cols = self.volatilities + self.correlations
        return ["daily_return", *risk_cols, *self.returns, *self.relative_returns]


DEFAULT_SPEC = MetricSpec()


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. Empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def trailing(cls, days: int, end: date | None = None) -> DateRange:
        """Return the range of ``days`` days ending on ``end`` (default: today in UTC)."""
        end_date = end or datetime.now(UTC).date()
        return cls(end_date - timedelta(days=days - 1), end_date)

    def contains(self, column: str = "date") -> Column:
        return F.col(column).between(self.start, self.end)

    def __str__(self) -> str:
        return f"{self.start}_{self.end}"


@dataclass(frozen=True)
class Storage:
    """A job's output directories, on any file system accessible to Spark."""

    raw_dir: str
    processed_dir: str
    warehouse_dir: str
    output_dir: str
    quarantine_dir: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> Storage:
        """Build the default directory layout under ``root``, applying any path ``overrides``."""
        default_dirs = {
            f.name: f"{root}/{f.name.removesuffix('_dir')}" for f in fields(cls)
        }
        return cls(**(default_dirs | overrides))


@dataclass(frozen=True)
class JobConfig:
    """Configuration for daily runs and backfills.

    ``input_dir`` contains the input tables and ``days`` is the length of the default date range. In
    ``strict`` mode, any request that ultimately failed aborts the run before anything is written.
    ``partition_by`` is the fact tables' partition granularity: ``day``, ``month`` or ``year``.
    """

    input_dir: str
    storage: Storage
    days: int = 365
    strict: bool = False
    partition_by: str = "month"
    metrics: MetricSpec = DEFAULT_SPEC

    def date_range(
        self,
        start: date | None = None,
        end: date | None = None,
        today: date | None = None,
    ) -> DateRange:
        """Return the range ``start`` to ``end``, or the trailing range if either is missing."""
        if start and end:
            return DateRange(start, end)
        return DateRange.trailing(self.days, today)


def load_config(path: str) -> JobConfig:
    """Read a TOML file with the tables ``job``, ``storage`` and, optionally, ``metrics``."""
    with open(path, "rb") as file:
        settings = tomllib.load(file)
    return JobConfig(
        storage=Storage.under(**settings["storage"]),
        metrics=MetricSpec(**settings.get("metrics", {})),
        **settings["job"],
    )
