"""Python functions on the executors, which need this package there."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_shipped: set[str] = set()
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Spark serves the archive from the driver, so nothing has to be installed on the machines but
    the packages from outside.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent.parent
    archive = Path(tempfile.mkdtemp(prefix="mrrkit-package-")) / "mrrkit_package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def arrow_udf(returns: str) -> Callable:
    """:func:`pyspark.sql.functions.arrow_udf` for functions that use this package and take whole texts.

    Texts can be long, so a session with Spark's own batch size gets batches of fewer rows.
    """
    spark = SparkSession.active()
    ship_package(spark)
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "500")
    return F.arrow_udf(returns)
