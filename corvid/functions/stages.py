"""Pipeline stages written as DataFrame functions or fitted in this library.

Both can be saved inside a pipeline and loaded in another session that has the
library installed.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from importlib import import_module

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _find(name: str) -> Callable[..., DataFrame]:
    module, _, function = name.partition(":")
    return getattr(import_module(module), function)


class _FunctionWriter(MLWriter):
    def __init__(self, stage: FunctionStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        name = f"{self.stage.fn.__module__}:{self.stage.fn.__qualname__}"
        try:
            found = _find(name)
        except (AttributeError, ImportError):
            found = None
        if found is not self.stage.fn:
            raise ValueError(f"{name} cannot be found by name, so this stage cannot be saved")
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession,
                                         {"function": name, "arguments": json.dumps(self.stage.arguments)})


class _FunctionReader(MLReader):
    def load(self, path: str) -> FunctionStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = FunctionStage(_find(metadata["function"]), **json.loads(metadata["arguments"]))
        stage._resetUid(metadata["uid"])
        return stage


class FunctionStage(Transformer, MLWritable, MLReadable):
    """A stateless stage that applies ``fn`` to the DataFrame.

    Lets feature steps written as DataFrame functions (image kernels, text
    cleaning) sit in a ``Pipeline`` next to fitted stages, so training and
    scoring run the same transformation.  A stage is saved as the name of its
    function and its ``arguments``, so only functions at the top of a module,
    with arguments that JSON can hold, can be saved.
    """

    def __init__(self, fn: Callable[..., DataFrame], **arguments):
        super().__init__()
        self.fn, self.arguments = fn, arguments

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fn(dataset, **self.arguments)

    def write(self) -> MLWriter:
        return _FunctionWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FunctionReader()


class _ProjectionWriter(MLWriter):
    def __init__(self, stage: Projection):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        s = self.stage
        DefaultParamsWriter.saveMetadata(s, path, self.sparkSession,
                                         {"columns": [s.source, s.target], "offset": s.offset.tolist()})
        rows = pd.DataFrame({"feature": range(len(s.loadings)), "loadings": s.loadings.tolist()})
        self.sparkSession.createDataFrame(rows, "feature long, loadings array<double>").write.parquet(f"{path}/loadings")


class _ProjectionReader(MLReader):
    def load(self, path: str) -> Projection:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = self.sparkSession.read.parquet(f"{path}/loadings").orderBy("feature").collect()
        offset = np.array(metadata["offset"], float)
        stage = Projection(*metadata["columns"], np.array([r["loadings"] for r in rows]).reshape(-1, len(offset)), offset)
        stage._resetUid(metadata["uid"])
        return stage


class Projection(Transformer, MLWritable, MLReadable):
    """Maps a sparse vector column to ``x @ loadings - offset``.

    ``loadings`` has a row per feature and a column per output value, so its
    size depends on the vocabulary and not on the rows.
    """

    def __init__(self, source: str, target: str, loadings: np.ndarray, offset: np.ndarray):
        super().__init__()
        self.source, self.target, self.loadings, self.offset = source, target, loadings, offset

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = dataset.sparkSession.sparkContext.broadcast((self.loadings, self.offset))

        @F.pandas_udf("array<double>")
        def project(indices: pd.Series, values: pd.Series) -> pd.Series:
            loadings, offset = shared.value
            return pd.Series([v @ loadings[i] - offset for i, v in zip(indices, values)])

        vector = F.unwrap_udt(self.source)
        # a dense vector has no indices: its values stand in order
        indices = F.coalesce(vector["indices"], F.transform(vector["values"], lambda _, i: i))
        return dataset.withColumn(self.target, array_to_vector(project(indices, vector["values"])))

    def write(self) -> MLWriter:
        return _ProjectionWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ProjectionReader()


class _VoteWriter(MLWriter):
    def __init__(self, stage: MajorityVote):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.forest.write().save(f"{path}/forest")


class _VoteReader(MLReader):
    def load(self, path: str) -> MajorityVote:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = MajorityVote(RandomForestClassificationModel.load(f"{path}/forest"))
        stage._resetUid(metadata["uid"])
        return stage


class MajorityVote(Transformer, MLWritable, MLReadable):
    """Predicts the class that most trees of a two-class forest predict, where the
    forest itself would average the trees' probabilities.  Each tree's class stays
    in a column ``__tree<number>``."""

    def __init__(self, forest: RandomForestClassificationModel):
        super().__init__()
        self.forest = forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        votes = F.lit(0.0)
        for i, tree in enumerate(self.forest.trees):
            name = f"__tree{i}"
            dataset = tree.setPredictionCol(name).setRawPredictionCol("").setProbabilityCol("").transform(dataset)
            votes = votes + F.col(name)
        return dataset.withColumn("prediction", (votes > self.forest.getNumTrees / 2).cast("double"))

    def write(self) -> MLWriter:
        return _VoteWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _VoteReader()
