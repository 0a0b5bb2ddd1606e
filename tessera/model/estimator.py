"""The classifier as a pyspark.ml ``Estimator`` and ``Model``.

``ConvClassifier(...).fit(rows)`` runs data-parallel training on rows with an
id, an image and a label column and returns a ``ConvClassifierModel`` backed by
the saved model table; ``model.transform(rows)`` adds logits and the predicted
class.  Both fit into ``pyspark.ml.Pipeline`` like any MLlib stage.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasSeed
from pyspark.sql import DataFrame

from tessera.model import scoring
from tessera.model.network import NetworkSpec
from tessera.model.training import TrainConfig, Trainer, new_model
from tessera.session import new_work_dir, ship_package


class _ClassifierParams(HasLabelCol, HasPredictionCol, HasSeed):
    idCol = Param(Params._dummy(), "idCol", "key column", typeConverter=TypeConverters.toString)
    imageCol = Param(Params._dummy(), "imageCol", "pixel vector column", typeConverter=TypeConverters.toString)
    batchSize = Param(Params._dummy(), "batchSize", "rows per step", typeConverter=TypeConverters.toInt)
    epochs = Param(Params._dummy(), "epochs", "passes over the data", typeConverter=TypeConverters.toInt)
    maxSteps = Param(Params._dummy(), "maxSteps", "step budget", typeConverter=TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam rate", typeConverter=TypeConverters.toFloat)
    numClasses = Param(Params._dummy(), "numClasses", "output classes", typeConverter=TypeConverters.toInt)
    layout = Param(Params._dummy(), "layout", "hwc (as stored) or chw (channel planes)", typeConverter=TypeConverters.toString)

    def _defaults(self):
        self._setDefault(labelCol="fine_label", predictionCol="prediction", seed=0, idCol="id", imageCol="image",
                         batchSize=100, epochs=1, maxSteps=1000, learningRate=1e-4, numClasses=100, layout="hwc")


class ConvClassifier(Estimator, _ClassifierParams):
    """Trains the convolutional classifier; ``spec`` overrides layer sizes."""

    def __init__(self, spec: NetworkSpec | None = None, workDir: str | None = None, **params):
        super().__init__()
        self._defaults()
        self._set(**params)
        self.spec = spec
        self.workDir = workDir

    def _fit(self, dataset: DataFrame) -> "ConvClassifierModel":
        spark = dataset.sparkSession
        ship_package(spark)
        g = self.getOrDefault
        spec = self.spec or NetworkSpec(classes=g(self.numClasses))
        config = TrainConfig(batch_size=g(self.batchSize), epochs=g(self.epochs), max_steps=g(self.maxSteps),
                             learning_rate=g(self.learningRate), seed=g(self.seed), layout=g(self.layout),
                             metrics=False, eval_every=10**9)
        trainer = Trainer(spark, spec, config, self.workDir or new_work_dir(spark, "fit"))
        rows = dataset.select(g(self.idCol), g(self.imageCol), g(self.labelCol)).toDF("id", "image", g(self.labelCol))
        trainer.prepare(rows, g(self.labelCol))
        trainer.run(new_model(spec, g(self.seed)))
        model = ConvClassifierModel(trainer.model_path)
        return self._copyValues(model)


class ConvClassifierModel(Model, _ClassifierParams):
    """Scores rows with a saved model table: adds ``logits`` and the prediction."""

    def __init__(self, modelPath: str):
        super().__init__()
        self._defaults()
        self.modelPath = modelPath

    def _transform(self, dataset: DataFrame) -> DataFrame:
        g = self.getOrDefault
        keep = [c for c in dataset.columns if c != g(self.imageCol)]
        rows = dataset.withColumnRenamed(g(self.imageCol), "image") if g(self.imageCol) != "image" else dataset
        scored = scoring.score(dataset.sparkSession, self.modelPath, rows, keep, layout=g(self.layout))
        return scored.withColumnRenamed("prediction", g(self.predictionCol))
