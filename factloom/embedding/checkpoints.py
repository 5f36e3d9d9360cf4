"""Save and restore model checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from factloom.embedding.models import Model, Parameter, built_in_model
from factloom.embedding.parameters import Parameters
from factloom.session import run_concurrently
from factloom.storage import files
from factloom.storage.versions import CommitLog


@dataclass(frozen=True)
class Checkpoint:
    """Model parameters and any optimizer moments after ``step`` updates.

    ``recipe`` is the training config: the model name and hyperparameters. It and ``notes`` must be JSON-serializable.
    """

    parameters: Parameters
    step: int = 0
    notes: dict[str, Any] = field(default_factory=dict)
    recipe: dict[str, Any] = field(default_factory=dict)

    def following(self, config: dict[str, Any]) -> "Checkpoint":
        """Return a copy with ``config`` merged into ``recipe``. Raise ``ValueError`` if any values conflict."""
        conflicting_keys = [
            key for key, value in config.items() if self.recipe.get(key, value) != value
        ]
        if conflicting_keys:
            details = ", ".join(
                f"{key} {self.recipe[key]}, not {config[key]}"
                for key in conflicting_keys
            )
            raise ValueError(f"the saved model was trained with {details}")
        return replace(self, recipe=self.recipe | config)

    def model(self) -> Model:
        """Return the built-in model specified by the training config."""
        if not {"model", "norm"} <= self.recipe.keys():
            raise ValueError(
                "the checkpoint does not say which model and norm it is for"
            )
        return built_in_model(
            self.recipe["model"], self.recipe["norm"], self.parameters.specs[0].length
        )


class ModelStore:
    """A checkpoint directory backed by a commit log. The latest commit points to the latest complete checkpoint.

    If ``keep`` is set, checkpoints saved by this instance are deleted once that many newer ones exist.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        self._log = CommitLog(spark, folder, keep)

    def save(self, checkpoint: Checkpoint) -> Checkpoint:
        """Write a checkpoint, commit it as the latest, and return it reloaded from storage."""
        parameters = checkpoint.parameters
        part = self._log.new_part()
        folder = f"{self._log.data}/{part}"
        writes = [
            partial(table.write.parquet, f"{folder}/{owner}")
            for owner, table in parameters.tables.items()
        ]
        run_concurrently(self._log.spark, *writes)
        record = {
            "part": part,
            "step": checkpoint.step,
            "notes": checkpoint.notes,
            "recipe": checkpoint.recipe,
            "parameters": parameters.specs,
            "by": parameters.by,
            "flawless": parameters.flawless,
            "schemas": {
                owner: table.schema.jsonValue()
                for owner, table in parameters.tables.items()
            },
        }
        self._log.commit(record)
        self._log.release_all_but([part])
        return self._open(record)

    def latest(self) -> Checkpoint | None:
        """Return the latest complete checkpoint, or None if there is none."""
        record = self._log.record()
        return self._open(record) if record else None

    def resume(
        self, config: dict[str, Any], init_fn: Callable[[], Parameters]
    ) -> Checkpoint:
        """Return the latest checkpoint, validated against ``config``, or initialize a new one with ``init_fn``."""
        return (self.latest() or Checkpoint(init_fn())).following(config)

    def restore(self) -> Checkpoint:
        """Return the latest complete checkpoint. Raise ``FileNotFoundError`` if there is none."""
        checkpoint = self.latest()
        if checkpoint is None:
            raise FileNotFoundError(f"no complete checkpoint in {self._log.folder}")
        return checkpoint

    def history(self) -> list[Checkpoint]:
        """Return all complete checkpoints still retained, oldest first. Their ``notes`` contain the recorded losses."""
        spark = self._log.spark
        records = map(self._log.record, self._log.versions())
        return [
            self._open(record)
            for record in records
            if files.exists(spark, f"{self._log.data}/{record['part']}")
        ]

    def notes(self) -> list[dict[str, Any]]:
        """Return the ``notes`` metadata of every checkpoint, including deleted ones, oldest first."""
        return [self._log.record(version)["notes"] for version in self._log.versions()]

    def _open(self, record: dict[str, Any]) -> Checkpoint:
        folder = f"{self._log.data}/{record['part']}"
        tables = {
            owner: self._log.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{folder}/{owner}"
            )
            for owner, schema in record["schemas"].items()
        }
        specs = tuple(
            Parameter(name, owner, tuple(shape))
            for name, owner, shape in record["parameters"]
        )
        parameters = Parameters(specs, tables, tuple(record["by"]), record["flawless"])
        return Checkpoint(
            parameters, record["step"], record["notes"], record.get("recipe", {})
        )
