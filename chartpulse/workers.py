"""Distribution of this package to executors so that their Python workers can import it."""

import io
import zipfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from chartpulse.sources.folders import Folder
from chartpulse.sources.workspace import shared_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to all current and future executors, once per application.

    Call this before building a plan that runs the package's functions on executors.
    """
    sc = spark.sparkContext
    # A package loaded from an archive came from --py-files, which already ships it to executors.
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, shared_folder(spark))
    zip_name = f"chartpulse-{uuid4().hex}.zip"
    folder.write_new(zip_name, zip_buffer.getvalue())
    sc.addPyFile(folder.path_of(zip_name))
    _shipped_app_ids.add(sc.applicationId)
