"""Directory layout of the data lake maintained by the batch jobs."""

from coursepulse.sources.folders import Folder
from coursepulse.sources.offsets import OffsetStore
from coursepulse.sources.tables import Tables


class Lake:
    """The data lake layers under one root. Only one batch run may write at a time."""

    def __init__(self, root: Folder):
        self.spark = root.spark
        self.offsets = OffsetStore(root / "offsets")
        self.landing = root / "landing"
        self.quarantine = root / "quarantine"
        self.archive = root / "archive"
        self.load_log = root / "load_log"
        self.raw = Tables(root.spark, (root / "raw").path)
        self.staging = root / "staging"
        self.marts = root / "marts"
        self.change_log = root / "change_log"


def find_lake(raw_tables: Tables) -> Lake | None:
    """Return the lake containing these tables, or None if they are not in a `raw` folder."""
    root, _, name = raw_tables.folder.path.rpartition("/")
    return Lake(Folder(raw_tables.spark, f"{root}/")) if name == "raw" else None
