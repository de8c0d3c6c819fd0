"""Specifications of the columns and headers in date-pivoted reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from snapgrid.operators.periods import DATE_COLUMN


@dataclass(frozen=True)
class ReportSpec:
    """The layout of a report with one row per entity and a group of metric columns per date.

    Attributes:
        entity_keys: Columns that together identify a report row. Comparison is null-safe.
        metrics: Columns repeated for every date, in order. Missing columns are skipped.
        labels: Display headers for keys and metrics. Each defaults to the column name.
        latest_columns: Columns shown once at the end, taken from the latest selected row.
        latest_keys: The entity keys to group by when finding the latest row.
        date_column: The snapshot date column.
        period_header: Header of a leading column that lists the dates, or ``None`` to omit it.
    """

    entity_keys: Sequence[str]
    metrics: Sequence[str]
    labels: Mapping[str, str] = field(default_factory=dict)
    latest_columns: Sequence[str] = ()
    latest_keys: Sequence[str] = ()
    date_column: str = DATE_COLUMN
    period_header: str | None = None

    def __post_init__(self) -> None:
        labels = [self.label(metric).lower() for metric in self.metrics]
        if len(set(labels)) < len(labels):
            raise ValueError("Metrics must have different labels")
        if self.latest_columns and not set() < set(self.latest_keys) <= set(
            self.entity_keys
        ):
            raise ValueError(
                "latest_keys must name at least one of the entity keys, and no others"
            )

    def label(self, name: str) -> str:
        """Return the display header for a key or metric."""
        return self.labels.get(name, name)

    @property
    def key_headers(self) -> list[str]:
        """The entity key headers, which are also the report's sort columns."""
        return [self.label(key) for key in self.entity_keys]

    @property
    def leading_headers(self) -> list[str]:
        """The headers that precede the per-date metric columns."""
        return ([self.period_header] if self.period_header else []) + self.key_headers

    @property
    def fixed_width(self) -> int:
        """The number of columns, excluding the per-date metric columns."""
        return len(self.leading_headers) + len(self.latest_columns)

    @property
    def required_columns(self) -> list[str]:
        """The columns that a long table must have. Metrics are optional."""
        return [self.date_column, *self.entity_keys, *self.latest_columns]


ENTITY_KEYS = ("code", "name", "sector")
REPORT_URL_COLUMNS = ("ref_url_1", "ref_url_2", "ref_url_3")

# The Japanese headers that stock report consumers expect. Metrics are listed in report order.
_PERIOD_HEADER = "日付"
_KEY_LABELS = {"code": "コード", "name": "企業名", "sector": "セクター"}
_METRIC_LABELS = {
    "price": "株価",
    "per": "予想PER",
    "yield_rate": "予想配当利回り",
    "pbr": "PBR（実績）",
    "roe_n": "ROE（予想）",
    "earning_yield": "株式益回り（予想）",
    "rating": "レーティング",
    "sales": "売上高予想",
    "profit": "経常利益予想",
    "scale": "規模",
    "cheap": "割安度",
    "growth": "成長",
    "profitab": "収益性",
    "safety": "安全性",
    "risk": "リスク",
    "return_rate": "リターン",
    "liquidity": "流動性",
    "trend": "トレンド",
    "forex": "為替",
    "technical": "テクニカル",
}

STOCK_REPORT = ReportSpec(
    entity_keys=ENTITY_KEYS,
    metrics=tuple(_METRIC_LABELS),
    labels={**_KEY_LABELS, **_METRIC_LABELS},
    latest_columns=REPORT_URL_COLUMNS,
    latest_keys=("code",),
    period_header=_PERIOD_HEADER,
)
