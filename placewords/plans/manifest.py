"""Keep a cell store in sync with a corpus as files are added and removed.

The store's manifest lists the source files of its cells and the extent of each. It also records
each file's footprint: for every cell fitted from the file, the position of one document with terms.
This lets the cells of a removed file be invalidated without reading it, and only added files are
read to find the cells they affect. A rewritten file is treated as a removal plus an addition.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placewords.functions.grid import Grid
from placewords.functions.rectangles import BOUNDS_SCHEMA, Area
from placewords.operators.cells import assign_cells
from placewords.plans.topic_store import TopicStore
from placewords.sources.commits import CommitLogTable
from placewords.sources.corpus_area import AreaRead, read_corpus_area
from placewords.storage import exists, list_files

# A file's bounds are populated on first read. They stay null if it has no documents.
_FILES_SCHEMA = (
    f"file_id bigint, path string, n_bytes bigint, was_read boolean, {BOUNDS_SCHEMA}"
)
_FOOTPRINTS_SCHEMA = "file_id bigint, x double, y double"


def _may_intersect(file: dict, area: Area) -> bool:
    if not file.get("was_read"):
        return True
    if file.get("tlx") is None:
        return False
    overlaps_x = file["tlx"] <= area.brx and area.tlx <= file["brx"]
    return overlaps_x and file["bry"] <= area.tly and area.bry <= file["tly"]


class TrackedCorpus:
    """The corpus at `path`, tracked by a store's manifest. Malformed lines go to `quarantine`.

    The driver holds one small metadata entry per file, as it does for any scan of those files.
    """

    def __init__(
        self, store: TopicStore, path: str, quarantine: str, multiline: bool = False
    ) -> None:
        self.store = store
        self.path = path
        self.quarantine = quarantine
        self.multiline = multiline
        self.manifest = CommitLogTable(
            store.spark, f"{store.folder}/files", _FILES_SCHEMA
        )
        self.footprints = CommitLogTable(
            store.spark, f"{store.folder}/footprints", _FOOTPRINTS_SCHEMA
        )
        self._saved = {
            row.file_id: row.asDict() for row in self.manifest.read().collect()
        }
        self._files = dict(self._saved)

    @property
    def n_bytes(self) -> int:
        return sum(file["n_bytes"] for file in self._files.values())

    def is_present(self) -> bool:
        return exists(self.store.spark, self.path)

    def catch_up(self) -> bool:
        """Detect file changes and invalidate the affected cells. Return True if any were affected.

        Cells are invalidated before the manifest is saved, so an interrupted run just repeats this.
        """
        if not self.is_present():
            raise FileNotFoundError(
                f"The corpus {self.path} is needed and is not there"
            )
        current_files = {
            row.file_id: row
            for row in list_files(self.store.spark, self.path).collect()
        }
        added_ids = current_files.keys() - self._files.keys()
        removed_ids = self._files.keys() - current_files.keys()
        self._files = {
            file_id: self._files.get(file_id) or row.asDict()
            for file_id, row in current_files.items()
        }
        if (
            not (added_ids or removed_ids)
            or (stored_area := self.store.extent()) is None
        ):
            return False
        removed_ids_sql = ", ".join(f"{file_id}L" for file_id in removed_ids) or "NULL"
        removed_footprints = self.footprints.read().where(
            f"file_id IN ({removed_ids_sql})"
        )
        added_documents = self._with_terms(self._read(stored_area, added_ids).documents)
        return self.store.forget_cells_at(
            removed_footprints.select("x", "y").union(added_documents.select("x", "y"))
        )

    def read(self, area: Area) -> AreaRead:
        """Read an area, pruning files that are known not to intersect it."""
        candidate_ids = {
            file_id
            for file_id, file in self._files.items()
            if _may_intersect(file, area)
        }
        return self._read(area, candidate_ids)

    def save(self) -> None:
        """Write the manifest if it has changed."""
        if self._files != self._saved:
            schema = StructType.fromDDL(_FILES_SCHEMA)
            files = pa.Table.from_pylist(
                list(self._files.values()), to_arrow_schema(schema)
            )
            self.manifest.replace(
                self.store.spark.createDataFrame(files, schema).coalesce(1)
            )
            self._saved = dict(self._files)

    def save_footprints(self, documents: DataFrame, grid: Grid) -> None:
        """Record which source files contribute to each grid cell. Call before saving the cells."""
        by_file_and_cell = assign_cells(self._with_terms(documents), grid).groupBy(
            "file_id", "cell_id"
        )
        points = by_file_and_cell.agg(
            F.expr("min(x) AS x"), F.expr("min_by(y, x) AS y")
        )
        self.footprints.append(points)

    def _with_terms(self, documents: DataFrame) -> DataFrame:
        return documents.where(self.store.settings.tokenizer.has_terms())

    def _read(self, area: Area, file_ids: set[int]) -> AreaRead:
        spark = self.store.spark
        result = read_corpus_area(
            spark, self.path, area, self.quarantine, self.multiline, file_ids
        )
        if unread_ids := [
            file_id for file_id in file_ids if not self._files[file_id].get("was_read")
        ]:
            extents = {row.file_id: row.asDict() for row in result.extents.collect()}
            for file_id in unread_ids:
                self._files[file_id] = (
                    self._files[file_id] | extents.get(file_id, {}) | {"was_read": True}
                )
        return result
