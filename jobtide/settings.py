"""Job settings, validated on construction so that errors surface before any data is written."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Phrases that identify a bot challenge page, in reporting order.
BLOCK_MARKERS = (
    "just a moment",
    "security verification",
    "checking your browser",
    "enable javascript",
    "cf-browser-verification",
    "challenge-platform",
    "ray id",
)


class SettingError(ValueError):
    """Raised when a setting is missing or invalid."""


@dataclass(frozen=True)
class CrawlSettings:
    """Settings for filtering job board captures and resolving relative URLs."""

    base_url: str
    max_pages: int = 1
    max_attempts: int = 3
    max_age_days: int = 7
    block_markers: tuple[str, ...] = BLOCK_MARKERS

    def __post_init__(self) -> None:
        if not self.base_url:
            raise SettingError("the board's base address is not set")
        if self.max_pages < 1 or self.max_attempts < 1:
            raise SettingError("the limits on pages and attempts must be at least 1")
        if self.max_age_days < 0:
            raise SettingError("the age limit cannot be negative")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise SettingError(
                f"the date range starts on {self.start}, after its end {self.end}"
            )

    @classmethod
    def ending(cls, end: date, lookback_days: int = 90) -> DateRange:
        """Create a range that starts `lookback_days` days before `end`."""
        return cls(end - timedelta(days=lookback_days), end)
