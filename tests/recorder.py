"""Record the physical plan of every query a job runs, including intermediate queries."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import physical_plan

_RECORDING_PROPERTY = "tests.recording"


class PlanRecorder:
    """Patch DataFrame actions to record plans. Each job is identified by a Spark local property its threads inherit."""

    def __init__(self, spark: SparkSession, monkeypatch: pytest.MonkeyPatch):
        self._context = spark.sparkContext
        self._plans: dict[str, list[str]] = {}
        df_class = type(spark.range(0))
        for action in ("collect", "count", "isEmpty", "toArrow"):
            monkeypatch.setattr(
                df_class, action, self._recorded(getattr(df_class, action))
            )
        monkeypatch.setattr(
            df_class, "write", property(self._recorded(df_class.write.fget))
        )

    @contextmanager
    def recording(self, enabled: bool) -> Iterator[list[str]]:
        """Yield a list that collects the plans executed inside the block if `enabled` is true."""
        recording_id = uuid.uuid4().hex
        self._context.setLocalProperty(
            _RECORDING_PROPERTY, recording_id if enabled else None
        )
        try:
            yield self._plans.setdefault(recording_id, [])
        finally:
            self._context.setLocalProperty(_RECORDING_PROPERTY, None)

    def _recorded(self, action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            if recording_id := self._context.getLocalProperty(_RECORDING_PROPERTY):
                self._plans[recording_id].append(physical_plan(df))
            return action(df)

        return wrapper
