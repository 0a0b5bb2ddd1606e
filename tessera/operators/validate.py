"""Validation of decoded image rows against the data set's rules.

A row is valid when its image is non-null, has exactly 3,072 elements, none null,
all in 0-255; its fine label is in 0-99, its coarse label in 0-19, and the coarse
label is the parent of the fine label in the class hierarchy.  The reason for an
invalid row is the first rule it breaks, in that order.

Rows sharing an id are copies, identical in every column.  Whole images are never
shuffled to find them (see ``copies``); where only narrow columns are left,
``distinct()`` over them does the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.copies import without_copies
from tessera.schema import COARSE_CLASSES, FINE_CLASSES, PIXELS

REASONS = (
    "null_image",
    "width",
    "null_pixel",
    "pixel_range",
    "null_fine",
    "fine_range",
    "null_coarse",
    "coarse_range",
    "coarse_mismatch",
)


def image_fault(image: str = "image", width: int = PIXELS) -> F.Column:
    """The first image rule broken (null when the image is well formed)."""
    img = F.col(image)
    return (
        F.when(img.isNull(), F.lit("null_image"))
        .when(F.size(img) != width, F.lit("width"))
        .when(F.exists(img, lambda x: x.isNull()), F.lit("null_pixel"))
        .when(F.exists(img, lambda x: (x < 0) | (x > 255)), F.lit("pixel_range"))
    )


def label_in_range(label: str, classes: int) -> F.Column:
    c = F.col(label)
    return c.isNotNull() & (c >= 0) & (c < classes)


def well_formed(image: str = "image") -> F.Column:
    """True when the image passes every image rule."""
    return image_fault(image).isNull()


def with_reason(rows: DataFrame, class_map: DataFrame) -> DataFrame:
    """Add ``reason`` (first rule broken, null when valid) and ``valid``.

    ``class_map`` is joined on the fine label; it has one row per class, so the
    planner broadcasts it by size.
    """
    parents = class_map.select(F.col("fine_label").alias("_fine"), F.col("coarse_label").alias("_parent"))
    joined = rows.join(parents, rows["fine_label"] == parents["_fine"], "left")
    fine = F.col("fine_label")
    coarse = F.col("coarse_label")
    reason = (
        F.when(image_fault().isNotNull(), image_fault())
        .when(fine.isNull(), F.lit("null_fine"))
        .when((fine < 0) | (fine >= FINE_CLASSES), F.lit("fine_range"))
        .when(coarse.isNull(), F.lit("null_coarse"))
        .when((coarse < 0) | (coarse >= COARSE_CLASSES), F.lit("coarse_range"))
        .when(F.col("_parent").isNull() | (coarse != F.col("_parent")), F.lit("coarse_mismatch"))
    )
    return (
        joined.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("_fine", "_parent")
    )


def validation_report(image_rows: DataFrame, class_map: DataFrame) -> DataFrame:
    """One row per id: id, split, valid, reason.

    The rules are checked on every row before de-duplication, so only the narrow
    result columns are shuffled; copies of an id are identical and give one row.
    """
    checked = with_reason(image_rows, class_map).select("id", "split", "valid", "reason")
    return checked.distinct()


def valid_rows(image_rows: DataFrame, class_map: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid rows, one per id, with the columns of ``image_rows`` (or ``columns``)."""
    return valid_copies(without_copies(image_rows, "id"), class_map, columns or image_rows.columns)


def valid_copies(image_rows: DataFrame, class_map: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid rows with their copies still in: for jobs that need only a few ids
    and de-duplicate after picking them, instead of shuffling every row."""
    cols = columns or image_rows.columns
    return with_reason(image_rows, class_map).where(F.col("valid")).select(*cols)


def usable_copies(image_rows: DataFrame, label: str = "fine_label", classes: int = FINE_CLASSES, columns: list[str] | None = None) -> DataFrame:
    """Rows with a well-formed image and ``label`` in range, with their copies still in."""
    return image_rows.where(well_formed() & label_in_range(label, classes)).select(*(columns or image_rows.columns))


def usable_rows(image_rows: DataFrame, label: str = "fine_label", classes: int = FINE_CLASSES, columns: list[str] | None = None) -> DataFrame:
    """Rows with a well-formed image and ``label`` in range, one per id.

    This is the looser rule of the writers, which do not consult the hierarchy.
    """
    return usable_copies(without_copies(image_rows, "id"), label, classes, columns)


def one_per_id(image_rows: DataFrame) -> DataFrame:
    """Rows sharing an id are copies; keep one of each."""
    return without_copies(image_rows, "id")
