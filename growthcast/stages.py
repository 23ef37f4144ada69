"""Base class and persistence helpers for the library's `pyspark.ml` stages."""

import json
from collections.abc import Iterable, Iterator
from pkgutil import resolve_name
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import SparkSession

from growthcast.frames import create_local_df

_STAGES_SCHEMA = "place INT, class_name STRING, settings STRING"


def param(name: str, doc: str) -> Param:
    """Declare a parameter on a stage class."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that stores all state in its parameters, so a pipeline can save and load it."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def get(self, name: str) -> Any:
        """Return a parameter's value, or its default if unset."""
        return self.getOrDefault(name)

    def to_json(self) -> str:
        return json.dumps(
            {key.name: value for key, value in self.extractParamMap().items()}
        )

    @classmethod
    def from_json(cls, params_json: str) -> "Stage":
        return cls()._set(**json.loads(params_json))


def _flatten_stages(stages: Iterable[Transformer]) -> Iterator[Transformer]:
    for stage in stages:
        yield from (
            _flatten_stages(stage.stages)
            if isinstance(stage, PipelineModel)
            else [stage]
        )


def save_stages(spark: SparkSession, stages: Iterable[Transformer], path: str) -> None:
    """Save this library's stages to one JSON table, and other stages with their own writers.

    This avoids `PipelineModel.save`, which would run one Python task per cluster core,
    sequentially, for each Python stage.
    """
    rows = []
    for index, stage in enumerate(_flatten_stages(stages)):
        params_json = stage.to_json() if isinstance(stage, Stage) else None
        if params_json is None:
            stage.save(f"{path}/stage-{index}")
        rows.append(
            (index, f"{type(stage).__module__}:{type(stage).__qualname__}", params_json)
        )
    create_local_df(spark, rows, _STAGES_SCHEMA).coalesce(1).write.json(
        f"{path}/stages"
    )


def load_stages(spark: SparkSession, path: str) -> list[Transformer]:
    """Load the stages written by `save_stages`, in order and with nested pipelines flattened."""
    return [
        (
            resolve_name(class_name).load(f"{path}/stage-{index}")
            if params_json is None
            else resolve_name(class_name).from_json(params_json)
        )
        for index, class_name, params_json in sorted(
            spark.read.json(f"{path}/stages", _STAGES_SCHEMA).collect()
        )
    ]
