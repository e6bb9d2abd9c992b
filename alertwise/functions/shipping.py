"""Make the package importable by Python workers before executor-side Python runs."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set = set()


def ensure_on_executors(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext with addPyFile.

    Jobs deployed with the package installed on every node do not need it;
    it makes grouped-map and stream helpers work from a plain checkout.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(pkg)
    out = os.path.join(tempfile.mkdtemp(prefix="alertwise-pkg-"), "alertwise.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(key)
