"""Storage paths and catalog names for the tables of one environment."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillmark.sources.names import quote_identifier
from tillmark.sources.tables import Table

CONTROL_LAYER = "control"

# Operators expect to find the control tables of all targets in this shared schema.
CONTROL_SCHEMA_NAME = "etl"


@dataclass(frozen=True)
class Warehouse:
    """The layers of one target, such as ``dev`` or ``prod``, stored at ``<root>/<target>_<layer>``.

    If ``in_catalog`` is set, each published table is also registered under its :meth:`catalog_name`.
    """

    spark: SparkSession
    root: str
    target: str
    in_catalog: bool = False

    def schema_name(self, layer: str | None) -> str:
        """Return the schema name of a layer, or the target name if ``layer`` is None."""
        return self.target if layer is None else f"{self.target}_{layer.strip()}"

    def layer_path(self, layer: str | None) -> str:
        return f"{self.root.rstrip('/')}/{self.schema_name(layer)}"

    def catalog_name(self, layer: str | None, name: str) -> str:
        """Return ``<target>_<layer>.<name>``, or ``etl.<target>_<name>`` for a control table."""
        if layer == CONTROL_LAYER:
            return quote_identifier(CONTROL_SCHEMA_NAME, f"{self.target}_{name}")
        return quote_identifier(self.schema_name(layer), name)

    def table(
        self,
        layer: str | None,
        name: str,
        key: str | None = None,
        description: str | None = None,
    ) -> Table:
        catalog_name = self.catalog_name(layer, name) if self.in_catalog else None
        return Table(
            self.spark,
            f"{self.layer_path(layer)}/{name}",
            key,
            description,
            catalog_name,
        )
