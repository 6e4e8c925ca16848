"""Scans of image files.

Spark's image source decodes common formats into the same struct the landed
tables use (``origin, height, width, nChannels, mode, data`` with 8-bit
pixels row by row in BGR order), so every image operator in this package
works on freshly scanned files as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_images(spark: SparkSession, path: str, glob: str = "*.jpg",
                column: str = "photo") -> DataFrame:
    """Decodes the images under ``path`` whose names match ``glob``; returns
    ``filename`` (the base name) and the image struct as ``column``.
    Files that cannot be decoded are dropped."""
    images = (spark.read.format("image").option("pathGlobFilter", glob)
              .option("dropInvalid", True).load(path))
    return images.select(F.element_at(F.split(F.col("image.origin"), "/"), -1).alias("filename"),
                         F.col("image").alias(column))


def attach_attributes(images: DataFrame, attributes: DataFrame,
                      key: str = "filename") -> DataFrame:
    """Joins per-image attributes (labels, splits) to scanned images by file
    name; images without attributes are kept with nulls."""
    return images.join(attributes, key, "left")
