"""Online training of a ranking model from a stream of preference pairs."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.learning.svm import ROWS_PER_PAIR, FitSpec, training_set
from skiprank.model import RankModel
from skiprank.operators.clicks import count_votes
from skiprank.operators.differences import FeatureLookup
from skiprank.schemas import LONG, PAIRS, PREFERENCE_COLUMNS, require_columns
from skiprank.sources.snapshots import publish_snapshot, snapshots

# Maximum gap between the mean hinge loss and its lower bound before the model is refitted.
MAX_EXCESS_LOSS = 0.02

# Weight of the mean hinge loss relative to the L2 penalty |w|^2/2, which only keeps weights finite.
_LOSS_WEIGHT = 1e7


@dataclass(frozen=True)
class _TrainingState:
    """Pair count so far, the model's total hinge loss, and a lower bound on the optimal loss."""

    pairs: int = 0
    loss: float = 0.0
    loss_floor: float = 0.0


class OnlineRanker:
    """Saves a model after every batch that is provably near-optimal for all pairs seen so far.

    New pairs can only increase the optimal loss, so the lower bound from the last fit stays valid.
    While the model's loss is near that bound, an update needs only one pass over the batch.
    Otherwise the model is refitted on the stored feature differences, warm-started from its current
    weights. A refit requires the data to grow by a fixed fraction, so total work stays linear in
    the length of the stream.
    """

    input_schema = PAIRS

    def __init__(
        self, spark: SparkSession, folder: str, features: DataFrame, start: RankModel
    ):
        self.folder = folder
        require_columns(features, start.features, "the feature input")
        self._spark = spark
        self._features = features
        self._start = start
        self._models = f"{folder}/model"
        self._history = f"{folder}/differences"

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if any(
            snapshot.number >= batch_id
            for snapshot in snapshots(self._spark, self._models)
        ):
            return
        model, state = self._load()
        history_paths = self._record(batch_df, batch_id)
        hinge_loss = F.col("votes") * F.greatest(1.0 - model.margin(), F.lit(0.0))
        differences_df = self._spark.read.parquet(history_paths[-1])
        pair_count, batch_loss = differences_df.agg(
            F.sum("votes"), F.sum(hinge_loss)
        ).first()
        if pair_count:
            state = replace(
                state, pairs=state.pairs + pair_count, loss=state.loss + batch_loss
            )
        if state.loss - state.loss_floor > MAX_EXCESS_LOSS * state.pairs:
            model, state = _refit(
                model, self._spark.read.parquet(*history_paths), state.pairs
            )
        model_df = model.to_frame(self._spark)
        model_df = model_df.withColumns(
            {name: F.lit(value) for name, value in asdict(state).items()}
        )
        publish_snapshot(
            self._spark, self._models, model_df.write.parquet, number=batch_id
        )

    def result(self) -> DataFrame:
        model, state = self._load()
        pair_count = F.lit(state.pairs).cast(LONG)
        mean_hinge = F.try_divide(F.lit(state.loss), pair_count)
        return model.to_frame(self._spark).select(
            "feature",
            "scale",
            pair_count.alias("pairs"),
            "weight",
            mean_hinge.alias("mean_hinge"),
        )

    def _load(self) -> tuple[RankModel, _TrainingState]:
        model_snapshots = snapshots(self._spark, self._models)
        if not model_snapshots:
            return self._start, _TrainingState()
        rows = self._spark.read.parquet(model_snapshots[-1].path).collect()
        state = _TrainingState(rows[0].pairs, rows[0].loss, rows[0].loss_floor)
        return RankModel.from_rows(rows, f"model {model_snapshots[-1].path}"), state

    def _record(self, batch_df: DataFrame, batch_id: int) -> list[str]:
        """Write the batch's feature differences idempotently and return all batch paths in order."""
        history_snapshots = snapshots(self._spark, self._history)
        paths = [snapshot.path for snapshot in history_snapshots]
        if not history_snapshots or history_snapshots[-1].number < batch_id:
            lookup = FeatureLookup.for_batch(
                self._features, self._start.features, batch_df
            )
            writer = (
                lookup.differences(count_votes(batch_df))
                .drop(*PREFERENCE_COLUMNS)
                .write
            )
            paths.append(
                publish_snapshot(
                    self._spark, self._history, writer.parquet, number=batch_id
                )
            )
        return paths


def _refit(
    model: RankModel, differences_df: DataFrame, pair_count: int
) -> tuple[RankModel, _TrainingState]:
    spec = FitSpec(c=_LOSS_WEIGHT / (ROWS_PER_PAIR * pair_count))
    with training_set(
        model.scaler.scale_differences(differences_df), model.features
    ) as dataset:
        (fit,) = dataset.fit([spec], start=model.weights)
    l2_penalty = sum(weight * weight for weight in fit.weights) / 2
    loss_scale = pair_count / _LOSS_WEIGHT
    loss = max(0.0, fit.objective - l2_penalty) * loss_scale
    return replace(model, weights=fit.weights), _TrainingState(
        pair_count, loss, fit.lower_bound * loss_scale
    )
