"""Shared `pyspark.ml` base classes and persistence for this package's estimators and models."""

import json
from types import SimpleNamespace
from typing import Any

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from cartloom.functions.rows import create_small_dataframe


class Setting(Param):
    """A `Param` that has a default value and takes its name from the attribute it is assigned to."""

    def __init__(self, doc: str, default: Any = None):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, DefaultParamsReadable, MLWritable):
    """A pipeline stage that takes its `Setting`s as keyword arguments, and can be saved and loaded."""

    def __init__(self, **settings: Any):
        super().__init__()
        self._setDefault(**{param.name: param.default for param in self.params})
        self._set(**settings)

    @property
    def settings(self) -> SimpleNamespace:
        """The current value of every setting."""
        return SimpleNamespace(
            **{param.name: self.getOrDefault(param) for param in self.params}
        )

    def write(self) -> MLWriter:
        return _SettingsWriter(self)


class TableStage(Stage):
    """A stage whose fitted state is too large for params, so it is held in `table` and saved as Parquet."""

    def __init__(self, table: DataFrame | None = None, **settings: Any):
        super().__init__(**settings)
        self.table = table

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _SettingsWriter(MLWriter):
    """Writes standard `pyspark.ml` metadata, avoiding the default writer's one Python call per cluster core."""

    def __init__(self, instance: Stage):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        stage_class = type(self.instance)
        metadata = {
            "class": f"{stage_class.__module__}.{stage_class.__name__}",
            "sparkVersion": self.sparkSession.version,
            "uid": self.instance.uid,
            "paramMap": vars(self.instance.settings),
            "defaultParamMap": {},
        }
        create_small_dataframe(
            self.sparkSession, [[json.dumps(metadata)]], "value string"
        ).write.text(f"{path}/metadata")


class _TableWriter(_SettingsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/data")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableStage:
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/data")
        return stage
