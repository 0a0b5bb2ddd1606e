"""The classifier as one unit: preprocessing, network, weights and class names.

``ImageLabeler`` turns raw pixel vectors into named classes.  It is saved and loaded as
a whole through pyspark.ml's writer and reader, so whoever loads it needs to know
neither how pixels were scaled in training nor what the class numbers mean.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.ml import Transformer
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.model import scoring
from tessera.model.store import load_model, save_model
from tessera.session import path_exists, publish_text, read_text, ship_package

CLASSES = "fine_label int, fine_name string, coarse_name string"


@dataclass
class Preprocessing:
    """How an image is read before it reaches the network: its width, its range, and the order of its values."""

    width: int = 3072
    lowest: int = 0
    highest: int = 255
    layout: str = "hwc"


class ImageLabeler(Transformer, MLWritable, MLReadable):
    """Adds ``prediction``, ``fine_name`` and ``coarse_name`` to rows with an ``image``.

    Images that are null or not as ``preprocessing`` asks get null in all three.
    ``model`` is the path of a saved model, ``classes`` the rows of the class table.
    """

    def __init__(self, model: str, classes: list[tuple[int, str, str]], preprocessing: Preprocessing | None = None):
        super().__init__()
        self.model, self.classes, self.preprocessing = model, classes, preprocessing or Preprocessing()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark, p, image = dataset.sparkSession, self.preprocessing, F.col("image")
        ship_package(spark)
        whole = (F.size(image) == p.width) & F.forall(image, lambda x: x.isNotNull() & x.between(p.lowest, p.highest))
        good = F.coalesce(whole, F.lit(False))
        others = [c for c in dataset.columns if c != "image"]
        rows = dataset.withColumn("_place", F.xxhash64(*others) if others else F.lit(0))
        scored = scoring.score(spark, self.model, rows.where(good), others, p.layout, key="_place").drop("logits")
        rest = dataset.where(~good).select(*others, F.lit(None).cast("int").alias("prediction"))
        names = spark.createDataFrame(self.classes, CLASSES).withColumnRenamed("fine_label", "_class")
        return scored.unionByName(rest).join(F.broadcast(names), F.col("prediction") == F.col("_class"), "left").drop("_class")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, labeler: ImageLabeler):
        super().__init__()
        self.labeler = labeler

    def saveImpl(self, path: str) -> None:
        """Weights first and settings last: without settings, there is nothing to load."""
        spark = self.sparkSession
        if path_exists(spark, f"{path}/labeler.json"):
            raise FileExistsError(f"{path} holds a labeler already")
        name = f"model-{uuid.uuid4().hex[:8]}"
        save_model(spark, load_model(spark, self.labeler.model, weights_only=True), f"{path}/{name}")
        settings = {"model": name, "classes": self.labeler.classes, "preprocessing": asdict(self.labeler.preprocessing)}
        publish_text(spark, f"{path}/labeler.json", json.dumps(settings))


class _Reader(MLReader):
    def load(self, path: str) -> ImageLabeler:
        settings = json.loads(read_text(self.sparkSession, f"{path}/labeler.json"))
        classes = [tuple(c) for c in settings["classes"]]
        return ImageLabeler(f"{path}/{settings['model']}", classes, Preprocessing(**settings["preprocessing"]))


def class_names(class_map: DataFrame) -> list[tuple[int, str, str]]:
    """The class table as plain rows; it has one per class."""
    return sorted(map(tuple, class_map.select("fine_label", "fine_name", "coarse_name").collect()))


def load_in_new_session(spark: SparkSession, path: str) -> ImageLabeler:
    """The saved labeler as another session of the same application sees it."""
    return ImageLabeler.read().session(spark.newSession()).load(path)
