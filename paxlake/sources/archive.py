"""Restore deliveries that were archived as tables of lines to files for ingestion."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxlake.sources.filesystem import Folder
from paxlake.sources.scratch import new_scratch_uri


class LandingFolder:
    """A new scratch folder where archived booking files are restored under their original names.

    Lines are range-partitioned evenly across tasks, so a large file is written as several consecutive parts,
    each in its own subfolder. ``uri`` is a glob pattern that matches those subfolders.
    """

    def __init__(self, spark: SparkSession):
        self._root = new_scratch_uri(spark, "landing")
        self._folder = Folder(spark, self._root)
        self._folder.create("landed-0")
        self._pieces: dict[str, int] = {}
        self.uri = f"{self._root}/landed-*"

    def land(self, lines: DataFrame) -> None:
        """Recreate the source files from ``lines`` (``file_name``, ``line_id``, ``line_text``)."""
        sorted_df = lines.repartitionByRange(
            "file_name", "line_id"
        ).sortWithinPartitions("file_name", "line_id")
        writer = sorted_df.select("file_name", "line_text").write.partitionBy(
            "file_name"
        )
        writer.mode("append").text(f"{self._root}/staged")
        target_paths = {}
        for staged_path in self._folder.glob("staged/file_name=*/part-*"):
            file_name = unquote(staged_path.split("/")[1].removeprefix("file_name="))
            part_index = self._pieces[file_name] = self._pieces.get(file_name, -1) + 1
            target_paths[staged_path] = f"landed-{part_index}/{file_name}"
        self._folder.rename_all(target_paths)


def restore_booking_files(lines: DataFrame) -> str:
    """Restore all archived booking lines to a new landing folder and return the URI to read them from."""
    landing = LandingFolder(lines.sparkSession)
    landing.land(lines)
    return landing.uri


def split_by_file(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split archived booking lines into two batches by file name hash, keeping each file intact."""
    in_first_batch = F.xxhash64("file_name") < 0
    return lines.filter(in_first_batch), lines.filter(~in_first_batch)


def split_at_file(
    lines: DataFrame, boundary_file_name: str
) -> tuple[DataFrame, DataFrame]:
    """Split archived booking lines into two batches: files that sort before ``boundary_file_name``, and the rest."""
    in_first_batch = F.col("file_name") < boundary_file_name
    return lines.filter(in_first_batch), lines.filter(~in_first_batch)


def restore_text_file(lines: DataFrame) -> str:
    """Write ``line_text``, ordered by ``line_number``, to scratch space and return the URI."""
    uri = new_scratch_uri(lines.sparkSession, "text")
    lines.orderBy("line_number").select("line_text").write.text(uri)
    return uri
