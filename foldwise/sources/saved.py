"""Persistence for pipeline stages defined as dataclasses.

Parameters are stored as JSON, weights in one NumPy archive and DataFrames as Parquet. Nothing is
pickled. The layout follows ``pyspark.ml``, so these stages can also be saved in a ``PipelineModel``.
"""

import dataclasses
import importlib
import io
import json
from typing import Any

import numpy as np
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foldwise.sources import files


def _qualified_name(obj: Any) -> str:
    name = getattr(obj, "__qualname__", "<unnamed>")
    if not name.isidentifier():
        raise TypeError(f"cannot save {obj!r}: define it at the top level of a module")
    return f"{obj.__module__}.{name}"


def _import_by_name(name: str) -> Any:
    module, _, attribute = name.rpartition(".")
    return getattr(importlib.import_module(module), attribute)


class _Writer(MLWriter):
    def __init__(self, instance: "Saveable"):
        super().__init__()
        self.instance = instance
        self.arrays: list[np.ndarray] = []
        self.parts: list[DataFrame | MLWritable] = []

    def saveImpl(self, path: str) -> None:
        self.arrays, self.parts = [], []
        metadata = json.dumps(self._encode(self.instance))
        for index, part in enumerate(self.parts):
            save = part.write.parquet if isinstance(part, DataFrame) else part.save
            save(f"{path}/parts/{index}")
        if self.arrays:
            archive = io.BytesIO()
            np.savez_compressed(archive, *self.arrays)
            files.write_bytes(
                self.sparkSession, f"{path}/arrays.npz", archive.getvalue()
            )
        files.write_bytes(
            self.sparkSession, f"{path}/metadata/part-00000", metadata.encode()
        )

    def _encode(self, value: Any) -> Any:
        if isinstance(value, np.generic):
            return value.item()
        if value is None or isinstance(value, (str, int, float)):
            return value
        if isinstance(value, (list, tuple, range)):
            return [self._encode(item) for item in value]
        if isinstance(value, dict):
            return {"pairs": self._encode(list(value.items()))}
        if isinstance(value, np.ndarray):
            self.arrays.append(value)
            return {"array": len(self.arrays) - 1}
        if dataclasses.is_dataclass(value):
            fields = {f.name: getattr(value, f.name) for f in dataclasses.fields(value)}
            return {
                "class": _qualified_name(type(value)),
                "fields": {name: self._encode(item) for name, item in fields.items()},
            }
        if isinstance(value, DataFrame):
            self.parts.append(value)
            return {"table": len(self.parts) - 1, "schema": value.schema.jsonValue()}
        if isinstance(value, MLWritable):
            self.parts.append(value)
            return {"stage": len(self.parts) - 1}
        return {"function": _qualified_name(value)}


class _Reader(MLReader):
    def __init__(self, expected_type: type):
        super().__init__()
        self.expected = expected_type
        self.arrays = None

    def load(self, path: str) -> Any:
        self.arrays = None
        metadata = files.read_bytes(self.sparkSession, f"{path}/metadata/part-00000")
        instance = self._decode(json.loads(metadata), path)
        if not isinstance(instance, self.expected):
            actual_name = type(instance).__name__
            expected_name = self.expected.__name__
            raise TypeError(f"{path} holds a {actual_name}, not a {expected_name}")
        return instance

    def _decode(self, value: Any, path: str) -> Any:
        spark = self.sparkSession
        match value:
            case list():
                return [self._decode(item, path) for item in value]
            case {"pairs": pairs}:
                return dict(self._decode(pairs, path))
            case {"array": index}:
                if self.arrays is None:
                    self.arrays = np.load(
                        io.BytesIO(files.read_bytes(spark, f"{path}/arrays.npz"))
                    )
                return self.arrays[f"arr_{index}"]
            case {"class": name, "fields": fields}:
                cls = _import_by_name(name)
                if not dataclasses.is_dataclass(cls):
                    raise TypeError(
                        f"{path} names {name}, which is not a saveable class"
                    )
                return cls(
                    **{key: self._decode(item, path) for key, item in fields.items()}
                )
            case {"table": index, "schema": schema}:
                reader = spark.read.schema(StructType.fromJson(schema))
                return reader.parquet(f"{path}/parts/{index}")
            case {"stage": index}:
                return DefaultParamsReader.loadParamsInstance(
                    f"{path}/parts/{index}", spark
                )
            case {"function": name}:
                return _import_by_name(name)
        return value


class Saveable(MLWritable, MLReadable):
    """Mixin that adds ``save(path)`` and ``load(path)`` to a dataclass."""

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)
