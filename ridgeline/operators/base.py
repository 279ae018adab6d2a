"""Fitted models as ``pyspark.ml`` transformers.

A fitted model here is small (coefficients, statistics, centres, layer weights); its
state is held as a JSON string parameter, so every model can sit in a
``PipelineModel`` and be saved and loaded with the standard ML persistence, which writes
to the same shared storage as the data.
"""

from __future__ import annotations

import json

from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame


class StateModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class: a transformer whose fitted values live in the ``state`` parameter."""

    state = Param(Params._dummy(), "state", "fitted values as JSON",
                  typeConverter=TypeConverters.toString)

    def __init__(self, state: dict | None = None):
        super().__init__()
        self._setDefault(state="{}")
        if state is not None:
            self._set(state=json.dumps(state))

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.apply(dataset)

    def apply(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError
