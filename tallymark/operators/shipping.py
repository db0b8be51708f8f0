"""Distribute this package so that its Python UDFs run on executors that don't have it installed."""

import io
import zipfile
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession

import tallymark
from tallymark.operators.staging import get_application_folder
from tallymark.sources.filesystem import write_file


def distribute_package(spark: SparkSession) -> None:
    """Add the package to the import path of all current and future executors. Call this before creating a UDF."""
    _add_package_archive(spark.sparkContext, get_application_folder(spark))


@cache
def _add_package_archive(context: SparkContext, folder: str) -> None:
    package_dir = Path(tallymark.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive, so --py-files has already distributed it.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = f"{folder}/tallymark-{uuid4().hex}.zip"
    write_file(context, archive_path, buffer.getvalue())
    context.addPyFile(archive_path)
