"""Parquet file discovery and corrupt file detection for a topic's landing area."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.session import run_in_parallel
from coursepulse.sources.folders import SUCCESS_MARKER, Folder

READ_ERRORS = (Py4JJavaError, PySparkException)

# A landing folder is either an hourly partition or a run subpartition within one.
_HOURS = "date=*/hour=*"
_RUNS = "date=*/hour=*/run=*"


def collect_source_files(df: DataFrame) -> set[str]:
    """Collect the distinct, URL-decoded `source_file` paths to the driver."""
    return {unquote(name) for (name,) in df.select("source_file").distinct().collect()}


@dataclass(frozen=True)
class LandedFiles:
    """Lists, reads and validates landed files. File and folder paths are relative to `area`."""

    area: Folder
    schema: str

    def folders(self) -> dict[str, bool]:
        """Map each landing folder to whether it has a `_SUCCESS` marker."""
        run_folders = self.area.find(_RUNS)
        complete = self._complete_folders()
        hour_folders = set(self.area.find(_HOURS)) - set(map(_parent, run_folders))
        return {name: name in complete for name in (*hour_folders, *run_folders)}

    def ready(self) -> set[str]:
        """Return the Parquet files in folders that have a `_SUCCESS` marker."""
        complete = self._complete_folders()
        return {
            name
            for name in self._in_folders("[^_.]*.parquet")
            if _parent(name) in complete
        }

    def read(self, files: Collection[str], lenient: bool = False) -> DataFrame:
        """Read the files, adding each row's URL-encoded relative file path as `source_file`."""
        paths = [(self.area / name).literal for name in sorted(files)]
        reader = self.area.spark.read.schema(self.schema).option(
            "ignoreCorruptFiles", lenient
        )
        name = F.concat(
            F.lit("date="), F.substring_index("_metadata.file_path", "/date=", -1)
        )
        return reader.parquet(*paths).withColumn("source_file", name)

    def unopenable(self, files: set[str]) -> set[str]:
        """Return the files that cannot be opened as Parquet.

        A single job reads all footers. Files with no first row are either empty or invalid, so
        they are rechecked individually.
        """
        first_rows_df = self.read(files, lenient=True).where("_metadata.row_index = 0")
        return self._failing(files - collect_source_files(first_rows_df))

    def damaged_inside(self, files: set[str]) -> set[str]:
        """Return corrupt files that yield fewer rows than their footer reports (full scan)."""
        actual = self._row_counts(files, F.max(F.xxhash64("*")))
        expected = self._row_counts(files)
        return self._failing(
            {name for name in files if actual.get(name) != expected.get(name)}
        )

    def _in_folders(self, pattern: str) -> list[str]:
        return [
            name
            for base in (_HOURS, _RUNS)
            for name in self.area.find(f"{base}/{pattern}")
        ]

    def _complete_folders(self) -> set[str]:
        return set(map(_parent, self._in_folders(SUCCESS_MARKER)))

    def _row_counts(self, files: Collection[str], *aggs: Column) -> dict[str, int]:
        """Count each file's rows up to its first read error; `aggs` force column decoding."""
        counts_df = (
            self.read(files, lenient=True)
            .groupBy("source_file")
            .agg(F.count("*"), *aggs)
        )
        return {unquote(row[0]): row[1] for row in counts_df.collect()}

    def _failing(self, candidates: set[str]) -> set[str]:
        names = sorted(candidates)
        results = run_in_parallel(
            self.area.spark, [partial(self._fails, name) for name in names]
        )
        return {name for name, failed in zip(names, results) if failed}

    def _fails(self, name: str) -> bool:
        # Spark skips zero-byte files without opening them.
        if (self.area / name).size_in_bytes() == 0:
            return True
        try:
            self.read([name]).write.format("noop").mode("append").save()
        except READ_ERRORS:
            return True
        return False


def _parent(name: str) -> str:
    return name.rpartition("/")[0]
