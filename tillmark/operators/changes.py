"""Change detection using bounded watermark windows.

Only timestamps are compared. A row with a timestamp inside its window counts as changed even if its values are the
same, and a late-arriving row with a timestamp at or before the window start is missed.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillmark.errors import WatermarkError
from tillmark.functions import utc
from tillmark.sources.schemas import UPDATED_AT_COLUMN, Source


@dataclass(frozen=True)
class ChangeWindow:
    """A time range from ``start`` (exclusive) to ``end`` (inclusive). Timezone-naive bounds are treated as UTC."""

    start: datetime
    end: datetime

    def __init__(self, start: datetime | str, end: datetime | str):
        if start is None or end is None:
            raise WatermarkError("a window needs both a start and an end")
        object.__setattr__(self, "start", utc.instant(start))
        object.__setattr__(self, "end", utc.instant(end))
        if self.end < self.start:
            raise WatermarkError(
                f"a window cannot end at {self.end}, before its start at {self.start}"
            )

    def contains(self, timestamp_column: str = UPDATED_AT_COLUMN) -> Column:
        """Return a timestamp predicate that can be pushed down to a Parquet scan. Null timestamps are excluded."""
        return (col(timestamp_column) > utc.literal(self.start)) & (
            col(timestamp_column) <= utc.literal(self.end)
        )


# Change windows keyed by source name.
Windows = Mapping[str, ChangeWindow]


def require_windows(windows: Windows | None, sources: Iterable[Source]) -> Windows:
    """Return each source's window for an incremental run, raising ``WatermarkError`` if any is missing."""
    names = sorted(source.name for source in sources)
    if missing := [name for name in names if name not in (windows or ())]:
        raise WatermarkError(
            f"an incremental run needs a window start and end for: {', '.join(missing)}"
        )
    return {name: windows[name] for name in names}


def serialize_windows(windows: Windows) -> dict[str, str]:
    """Serialize windows to UTC strings under keys like ``sales_watermark_start``, for passing between tasks."""
    return {
        f"{name}_watermark_{side}": utc.iso_text(bound)
        for name, window in sorted(windows.items())
        for side, bound in (("start", window.start), ("end", window.end))
    }


def parse_windows(values: Mapping[str, str]) -> Windows:
    """Parse the output of :func:`serialize_windows` back into windows."""
    names = {key.rpartition("_watermark_")[0] for key in values}
    return {
        n: ChangeWindow(
            values.get(f"{n}_watermark_start"), values.get(f"{n}_watermark_end")
        )
        for n in names
    }


def get_changed_keys(df: DataFrame, key: str, window: ChangeWindow) -> DataFrame:
    """Return the keys of rows whose update timestamp falls inside the window."""
    return df.filter(window.contains()).select(key)
