"""Building blocks for preprocessing pipelines: stages, learners and chains.

All are ``pyspark.ml`` transformers or estimators, so they can be combined with MLlib stages.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from foldwise.functions.checks import require_columns
from foldwise.session import run_concurrently, case_sensitive_if_needed
from foldwise.sources.saved import Saveable


@dataclass
class Stage(Saveable, Transformer):
    """Base transformer. Columns that a stage does not modify are passed through unchanged."""

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    def transform(self, dataset: DataFrame, params: dict | None = None) -> DataFrame:
        require_columns(dataset, [], type(self).__name__)
        with case_sensitive_if_needed(dataset):
            return super().transform(dataset, params)


@dataclass
class Learner(Saveable, Estimator):
    """Base estimator. Fitting returns a transformer that can be applied to other DataFrames."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)

    def fit(self, dataset: DataFrame, params: dict | None = None) -> Transformer:
        require_columns(dataset, [], type(self).__name__)
        with case_sensitive_if_needed(dataset):
            return super().fit(dataset, params)

    def fit_transform(self, frame: DataFrame) -> DataFrame:
        return self.fit(frame).transform(frame)


@dataclass
class FunctionStage(Stage):
    """Wrap a DataFrame function as a stage. Saving requires a function importable by name."""

    function: Callable[[DataFrame], DataFrame]

    def _transform(self, frame: DataFrame) -> DataFrame:
        result = self.function(frame)
        if not isinstance(result, DataFrame):
            raise TypeError(
                f"FunctionStage: {self.function!r} did not return a DataFrame"
            )
        return result


@contextmanager
def _prefix_errors(step: str) -> Iterator[None]:
    """Re-raise a TypeError or ValueError with the step name prefixed to its message."""
    try:
        yield
    except (TypeError, ValueError) as error:
        error_type = TypeError if isinstance(error, TypeError) else ValueError
        raise error_type(f"step {step!r}: {error}") from error


@dataclass
class FittedChain(Stage):
    """A fitted pipeline of named stages, applied in order. ``chain[name]`` returns a stage."""

    steps: Sequence[tuple[str, Transformer]]

    def __getitem__(self, name: str) -> Transformer:
        return dict(self.steps)[name]

    def _transform(self, frame: DataFrame) -> DataFrame:
        for name, stage in self.steps:
            with _prefix_errors(name):
                frame = stage.transform(frame)
        return frame


@dataclass
class Chain(Learner):
    """A pipeline of named steps. Each estimator is fitted on the output of the preceding steps."""

    steps: Sequence[tuple[str, Transformer | Estimator]]

    def __post_init__(self) -> None:
        super().__post_init__()
        if len(dict(self.steps)) < len(self.steps):
            raise ValueError("Chain: step names must differ")
        for name, step in self.steps:
            if not isinstance(step, (Transformer, Estimator)):
                raise TypeError(
                    f"Chain: step {name!r} is neither a transformer nor an estimator"
                )

    def _fit(self, frame: DataFrame) -> FittedChain:
        fitted, n_applied = [], 0
        for name, step in self.steps:
            if isinstance(step, Estimator):
                frame = FittedChain(fitted[n_applied:]).transform(frame)
                n_applied = len(fitted)
            fitted.append(_fit_step(frame, (name, step)))
        return FittedChain(fitted)


@dataclass
class ParallelSteps(Chain):
    """Named steps that are fitted concurrently. They must modify disjoint sets of columns."""

    def _fit(self, frame: DataFrame) -> FittedChain:
        return FittedChain(
            run_concurrently(frame.sparkSession, partial(_fit_step, frame), self.steps)
        )


def _fit_step(frame: DataFrame, named: tuple[str, Transformer | Estimator]) -> tuple:
    name, step = named
    with _prefix_errors(name):
        return name, step.fit(frame) if isinstance(step, Estimator) else step
