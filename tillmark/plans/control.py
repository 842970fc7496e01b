"""The control table that stores the watermark for each pipeline and source."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from tillmark.errors import WatermarkError
from tillmark.functions import utc
from tillmark.operators import watermarks
from tillmark.operators.changes import ChangeWindow, Windows, require_windows
from tillmark.operators.frames import from_records
from tillmark.plans.snapshot import Snapshot
from tillmark.sources.schemas import MUTABLE_SOURCES
from tillmark.sources.warehouse import CONTROL_LAYER, Warehouse

_REJECTION_REASONS = {
    "missing": "has no control row",
    "duplicate": "has several control rows",
    "null_watermark": "has a null watermark",
    "backwards": "has a watermark later than its newest row",
}


@dataclass(frozen=True)
class WindowProposal:
    """The proposed next change window for a source. Valid only if the status is ``ok``."""

    status: str
    start: datetime | None = None
    end: datetime | None = None


def pipeline_name(name: str) -> str:
    """Trim and validate a user-supplied pipeline name."""
    if not re.fullmatch(watermarks.PIPELINE_NAME, name.strip()):
        raise WatermarkError(
            f"bad pipeline name {name!r}: it must match {watermarks.PIPELINE_NAME}"
        )
    return name.strip()


def validate_proposals(
    proposals: Mapping[str, WindowProposal],
) -> dict[str, ChangeWindow]:
    """Return the proposed windows, or raise a ``WatermarkError`` listing every rejection reason."""
    if errors := [
        f"{name} {_REJECTION_REASONS[p.status]}"
        for name, p in proposals.items()
        if p.status != "ok"
    ]:
        raise WatermarkError(f"cannot capture windows: {'; '.join(errors)}")
    return {
        name: ChangeWindow(proposal.start, proposal.end)
        for name, proposal in proposals.items()
    }


class ControlTable:
    """Stores one row per pipeline and source. Each change is a single write, so watermarks update atomically."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            CONTROL_LAYER,
            "source_watermarks",
            description="How far each pipeline has got.",
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def watermarks(self, pipeline: str) -> dict[str, datetime | None]:
        """Return the pipeline's stored watermark for each source that has a control row."""
        pipeline_df = self.read().filter(
            col("pipeline_name") == pipeline_name(pipeline)
        )
        watermark_rows = pipeline_df.select(
            "source_name", unix_micros(watermarks.WATERMARK)
        ).collect()
        return {name: utc.from_micros(micros) for name, micros in watermark_rows}

    def bootstrap(self, pipeline: str, snapshot: Snapshot) -> DataFrame:
        """Set the pipeline's watermarks to the latest timestamps in the snapshot processed by the initial build."""
        pipeline = pipeline_name(pipeline)
        sources = snapshot.watermarked()
        initial_df = watermarks.get_latest_timestamps(sources).select(
            lit(pipeline).alias("pipeline_name"),
            "source_name",
            col("latest_stamp").alias(watermarks.WATERMARK),
        )
        if not self.table.exists():
            return self.table.replace(initial_df)
        is_replaced = col("pipeline_name").eqNullSafe(pipeline) & col(
            "source_name"
        ).isin(*sources).eqNullSafe(True)
        return self.table.update(
            lambda control_df: control_df.filter(~is_replaced).unionByName(initial_df)
        )

    def propose(self, pipeline: str, snapshot: Snapshot) -> dict[str, WindowProposal]:
        """Return the pipeline's next window for each source, valid or not, without modifying the table."""
        sources = snapshot.watermarked()
        pipeline_df = self.read().filter(
            col("pipeline_name") == pipeline_name(pipeline)
        )
        proposals_df = watermarks.propose_windows(pipeline_df, sources).select(
            "source_name",
            "status",
            unix_micros("watermark_start"),
            unix_micros("watermark_end"),
        )
        proposals = {
            name: WindowProposal(status, utc.from_micros(start), utc.from_micros(end))
            for name, status, start, end in proposals_df.collect()
        }
        return {
            name: proposals.get(name, WindowProposal("missing")) for name in sources
        }

    def capture(self, pipeline: str, snapshot: Snapshot) -> dict[str, ChangeWindow]:
        """Validate the pipeline's control rows and return its next change windows."""
        return validate_proposals(self.propose(pipeline, snapshot))

    def advance(self, pipeline: str, windows: Windows) -> DataFrame:
        """Advance watermarks to the captured window ends. Sources are not re-read, as they may have newer rows."""
        require_windows(windows, MUTABLE_SOURCES)
        pipeline = pipeline_name(pipeline)
        records = (
            {
                "pipeline_name": pipeline,
                "source_name": name,
                "watermark_start": w.start,
                "watermark_end": w.end,
            }
            for name, w in windows.items()
        )
        schema = "pipeline_name string, source_name string, watermark_start timestamp, watermark_end timestamp"
        return self.advance_all(from_records(self.table.spark, records, schema))

    def advance_all(self, captured_df: DataFrame) -> DataFrame:
        """Like :meth:`advance`, for the captured windows of multiple pipelines. This operation is idempotent."""

        def advance_watermarks(control_df: DataFrame) -> DataFrame:
            if conflict := watermarks.find_watermark_conflicts(
                control_df, captured_df
            ).first():
                raise WatermarkError(
                    f"the control row of {conflict.pipeline_name}.{conflict.source_name} has changed since the capture"
                )
            return watermarks.advance(control_df, captured_df)

        return self.table.update(advance_watermarks)


def publish_all_windows(
    control_df: DataFrame, snapshot: Snapshot, warehouse: Warehouse
) -> DataFrame:
    """Capture the windows of every pipeline that passes validation and store them for downstream tasks."""
    table = warehouse.table(
        CONTROL_LAYER,
        "captured_windows",
        description="The windows fixed by the latest capture.",
    )
    return table.replace(
        watermarks.filter_accepted_windows(
            watermarks.propose_windows(control_df, snapshot.watermarked())
        )
    )
