"""Shapes, class counts and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

HEIGHT = 32
WIDTH = 32
CHANNELS = 3
PLANE = HEIGHT * WIDTH  # values per colour plane
PIXELS = PLANE * CHANNELS  # values per image
FINE_CLASSES = 100
COARSE_CLASSES = 20
CHANNEL_NAMES = ("red", "green", "blue")

# Field directory names of an exported data set, in the order they are written.
FIELDS = ("images", "coarseLabels", "fineLabels")

IMAGE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("batch_file", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("image", T.ArrayType(T.IntegerType())),
        T.StructField("coarse_label", T.IntegerType()),
        T.StructField("fine_label", T.IntegerType()),
    ]
)

DECODED_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("image", T.ArrayType(T.IntegerType())),
        T.StructField("coarse_label", T.IntegerType()),
        T.StructField("fine_label", T.IntegerType()),
    ]
)
