"""Training loops for randomly sampled epochs and for logged batches. Both resume from the latest checkpoint."""

import logging
import math
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, stddev_pop

from factloom.embedding.checkpoints import Checkpoint, ModelStore
from factloom.embedding.descent import Batches, BatchLoss, run_gradient_descent
from factloom.embedding.models import DIMENSION, Model, built_in_model
from factloom.embedding.objective import MARGIN, MarginLoss, Objective
from factloom.embedding.optimizers import RATE, Adam, GradientDescent, Optimizer
from factloom.embedding.parameters import Parameters
from factloom.embedding.scoring import Scorer
from factloom.operators.sampling import PairSampler
from factloom.storage.scratch import (
    process_in_chunks,
    materialize_steps,
    temporary_tables,
)

logger = logging.getLogger(__name__)

BATCHES_PER_EPOCH = 100
MAX_EPOCHS = 3000
# An epoch has diverged once a batch's mean loss reaches this multiple of max(first batch's mean loss, 1).
DIVERGENCE_FACTOR = 100


class LossTargetNotMetError(ArithmeticError):
    """Raised when training ends without reaching its loss target. Completed epochs are already checkpointed."""


@dataclass(frozen=True)
class LossTarget:
    """Early stopping: train for ``min_epochs``, then until the mean loss on fresh negatives is safely below ``mean``.

    The target must hold for every ``by`` group with at least ``min_rows`` facts; smaller groups are ignored.
    If ``patience`` is set, training stops after that many consecutive epochs without improvement.
    """

    mean: float
    by: tuple[str, ...] = ()
    min_rows: int = 1
    min_epochs: int = 1
    patience: int | None = None

    def measure(
        self,
        sampler: PairSampler,
        parameters: Parameters,
        objective: MarginLoss,
        epoch: int,
    ) -> float | None:
        """Return the worst eligible group's mean loss plus four standard errors, to allow for sampling noise."""
        scorer = Scorer(parameters, {"loss": objective.model})
        pairs = materialize_steps(
            sampler.odds.sparkSession, lambda: sampler.every_row(f"check {epoch}")
        )

        def compute_hinge_loss(chunk: DataFrame) -> DataFrame:
            return scorer.hinge(chunk, ["pair_id", *self.by], objective.margin)

        # For both triples in a pair, the head entity's arrays are shuffled to join with the tail entity's.
        row_bytes = 8 * scorer.entity_packing.width
        byte_sizes = (
            2 * sampler.urn.size * row_bytes,
            scorer.entities.count() * row_bytes,
        )
        hinge_losses = process_in_chunks(
            compute_hinge_loss, [pairs], col("pair_id"), *byte_sizes
        )
        group_stats = hinge_losses.groupBy(*self.by).agg(
            count("loss").alias("rows"),
            avg("loss").alias("mean"),
            stddev_pop("loss").alias("spread"),
        )
        upper_bound = col("mean") + 4 * col("spread") / sqrt("rows")
        return (
            group_stats.filter(col("rows") >= self.min_rows)
            .agg(F.max(upper_bound))
            .first()[0]
        )

    def is_met(self, history: list[float | None]) -> bool:
        """Return whether all eligible groups now meet the target, given the ``measure`` result of each epoch."""
        return bool(history) and (history[-1] is None or history[-1] < self.mean)

    def ends_training(self, history: list[float | None]) -> bool:
        """Return whether training should stop because the target is met or the loss has stopped improving."""
        if self.is_met(history):
            return len(history) >= self.min_epochs
        return (
            bool(self.patience and history)
            and len(history) - history.index(min(history)) > self.patience
        )


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters. ``model`` is a built-in model name, or a ``Model`` with its own norm and dimensions.

    An epoch runs ``batches`` steps and samples about as many facts as the training set contains. If ``adam`` is
    unset, the matrix model uses Adam and all other models use plain gradient descent.

    The loss is a sum, so plain gradient descent updates grow with the batch size until training diverges. If
    ``max_stride`` is set, a diverged epoch is retried, and from then on each id's update is clipped to that size.
    The limit is recorded in the checkpoints.
    """

    model: str | Model = "translation"
    dimension: int = DIMENSION
    norm: str = "l1"
    margin: float = MARGIN
    batches: int = BATCHES_PER_EPOCH
    epochs: int = 1
    rate: float = RATE
    seed: int = 0
    adam: bool | None = None
    target: LossTarget | None = None
    max_stride: float | None = None

    def __post_init__(self) -> None:
        if min(self.dimension, self.batches, self.epochs) < 1 or self.rate <= 0:
            raise ValueError("dimension, batches, epochs and rate must be positive")

    def changed(self, **overrides: Any) -> "Settings":
        """Return a copy with ``overrides`` applied. Overriding ``epochs`` clears the target unless one is passed."""
        return replace(
            self, **({"target": None} if "epochs" in overrides else {}) | overrides
        )

    def objective(self) -> MarginLoss:
        model = (
            self.model
            if isinstance(self.model, Model)
            else built_in_model(self.model, self.norm, self.dimension)
        )
        return MarginLoss(model, self.margin)

    def optimizer(self) -> Optimizer:
        use_adam = self.model == "matrix" if self.adam is None else self.adam
        return Adam(self.rate) if use_adam else GradientDescent(self.rate)

    def recipe(self, objective: Objective | None = None) -> dict[str, Any]:
        """Return the config that checkpoints store and resumed runs must match. Stopping criteria are excluded."""
        sampling_config = {
            "dimension": self.dimension,
            "batches": self.batches,
            "seed": self.seed,
        }
        return (
            _build_training_config(objective or self.objective(), self.optimizer())
            | sampling_config
        )


def _build_training_config(
    objective: Objective, optimizer: Optimizer
) -> dict[str, Any]:
    return objective.recipe() | {
        "optimizer": type(optimizer).__name__,
        "rate": optimizer.rate,
    }


def _is_diverging(losses: list[BatchLoss]) -> bool:
    mean_losses = [sum(batch.losses) / batch.pairs for batch in losses]
    return not all(
        mean < DIVERGENCE_FACTOR * max(mean_losses[0], 1) for mean in mean_losses
    )


def _descend_with_clipping_fallback(
    state: Checkpoint, batches: Batches, objective: Objective, settings: Settings
) -> tuple[Checkpoint, list[BatchLoss], dict[str, float]]:
    """Call ``run_gradient_descent`` and return its results, plus the clipping limit if clipping was needed."""
    optimizer = settings.optimizer()
    clip_config = {"max_stride": settings.max_stride}
    if not settings.max_stride or isinstance(optimizer, Adam):
        return *run_gradient_descent(state, batches, objective, optimizer), {}
    if "max_stride" not in state.notes:
        trained, losses = run_gradient_descent(
            state, batches, objective, optimizer, give_up=_is_diverging
        )
        if not _is_diverging(losses):
            return trained, losses, {}
        logger.warning(
            "plain descent diverged; taking the epoch again with strides of at most %s",
            settings.max_stride,
        )
    return (
        *run_gradient_descent(
            state, batches, objective, optimizer._replace(**clip_config)
        ),
        clip_config,
    )


def _train_epoch(
    state: Checkpoint,
    epoch: int,
    sampler: PairSampler,
    objective: Objective,
    settings: Settings,
) -> Checkpoint:
    batches = Batches.drawn(sampler, epoch, settings.batches)
    trained, losses, clip_config = _descend_with_clipping_fallback(
        state, batches, objective, settings
    )
    total_losses = [
        sum(batch.losses[index] for batch in losses)
        for index in range(objective.model_count)
    ]
    if not all(map(math.isfinite, total_losses)):
        raise ArithmeticError(
            f"training diverged in epoch {epoch + 1}; lower the rate or use more batches"
        )
    metadata = {
        "epoch": epoch + 1,
        "pairs": sum(batch.pairs for batch in losses),
        "loss": total_losses,
        **clip_config,
    }
    if settings.target:
        eval_loss = settings.target.measure(
            sampler, trained.parameters, objective, epoch
        )
        metadata["fresh_loss"] = [*state.notes.get("fresh_loss", []), eval_loss]
    logger.info(
        "epoch %d: summed loss %s over %d pairs",
        epoch + 1,
        total_losses,
        metadata["pairs"],
    )
    return replace(trained, notes=metadata)


def train_epochs(
    initial_state: Checkpoint,
    sampler: PairSampler,
    objective: Objective,
    settings: Settings,
    store: ModelStore,
) -> Checkpoint:
    """Train from ``initial_state`` up to a total of ``settings.epochs`` epochs, or until early stopping.

    Each epoch is checkpointed with the metadata ``epoch``, ``pairs`` and ``loss`` (the summed loss per model).
    Raises ``LossTargetNotMetError`` if a loss target is set and not reached.
    """
    state, target = initial_state, settings.target
    for epoch in range(initial_state.notes.get("epoch", 0), settings.epochs):
        if target and target.ends_training(state.notes.get("fresh_loss", [])):
            break
        with temporary_tables():
            state = store.save(_train_epoch(state, epoch, sampler, objective, settings))
    if target:
        epochs = state.notes["epoch"]
        history = state.notes.get("fresh_loss") or [
            target.measure(sampler, state.parameters, objective, epochs)
        ]
        if not target.is_met(history):
            raise LossTargetNotMetError(
                f"after {epochs} epochs the loss is {history[-1]:.3f}, not below {target.mean}"
            )
    return state


def train_on_log(
    initial_params: Parameters,
    batches: Batches,
    objective: MarginLoss,
    optimizer: Optimizer,
    store: ModelStore,
    save_every: int = 10,
    max_steps: int | None = None,
) -> Checkpoint:
    """Run one step per unprocessed logged batch, resuming from ``store`` or starting from ``initial_params``.

    If ``max_steps`` is set, the run stops after that many steps and the next run resumes there. Each checkpoint records
    its ``last_batch``, the ``batch_losses`` since the previous checkpoint and the cumulative ``total_loss``.
    """
    state = store.resume(
        _build_training_config(objective, optimizer),
        lambda: initial_params.only(objective.parameters),
    )
    pending = [
        batch_no
        for batch_no in sorted(batches.sizes)
        if batch_no > state.notes.get("last_batch", -math.inf)
    ][:max_steps]
    for offset in range(0, len(pending), save_every):
        batch_numbers = pending[offset : offset + save_every]
        with temporary_tables():
            trained, losses = run_gradient_descent(
                state, batches.only(batch_numbers), objective, optimizer
            )
            metadata = {
                "last_batch": batch_numbers[-1],
                "batch_losses": [[batch.batch_no, batch.losses[0]] for batch in losses],
                "total_loss": state.notes.get("total_loss", 0.0)
                + sum(batch.losses[0] for batch in losses),
            }
            state = store.save(replace(trained, notes=metadata))
    return state
