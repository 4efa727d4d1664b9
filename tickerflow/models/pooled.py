"""Data-parallel training of one model for all tickers, with parameter averaging after each epoch.

Rows are hash-partitioned into shards of a fixed expected size, so more data only adds shards.
Rows stay on the executors and only weight vectors are exchanged. Each completed epoch is
checkpointed, so interrupted training can resume. Follows McDonald, Hall and Mann (2010).
"""

import hashlib
import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tickerflow.functions.numeric import all_of, is_finite
from tickerflow.models import adam, lstm
from tickerflow.sources.parquet import ParquetTable
from tickerflow.workspace import materialize

EPOCH_SCHEMA = "run_id string, epoch int, hidden int, weights array<double>"

_EXAMPLE_COLUMNS = ["date_z", "open_z", "close_scaled"]


@dataclass(frozen=True)
class PooledTrainingConfig:
    """Training hyperparameters. Each learning rate is used for one epoch, decaying to zero over it.

    In each epoch, a shard runs ``updates`` mini-batches of ``batch_rows`` rows, cycling through its
    data. Larger shards run extra updates so that every row is used.
    """

    rates: tuple[float, ...] = (0.03, 0.01, 0.003)
    hidden: int = lstm.HIDDEN
    seed: int = 0
    updates: int = 300
    batch_rows: int = 64
    shard_rows: int = 16_384


def fit_pooled_model(
    scaled_df: DataFrame, checkpoints: ParquetTable, config: PooledTrainingConfig
) -> np.ndarray:
    """Train on scaled rows and return the weights, appending each epoch to ``checkpoints``.

    A checkpoint's ``run_id`` is a hash of the data and the config up to that epoch. It is reused
    only if the hash matches, so changing either triggers retraining.
    """
    row_hash = xxhash64(
        lit(config.seed), "ticker", "pos", "date_numeric", "open", "close"
    )
    # Drop non-finite rows so a ticker whose statistics overflow cannot corrupt the shared model.
    valid_df = scaled_df.where(all_of(map(is_finite, _EXAMPLE_COLUMNS)))
    train_df = materialize(
        valid_df.select(row_hash.alias("draw"), *_EXAMPLE_COLUMNS), "examples"
    )
    row_count, checksum = train_df.agg(count("*"), bit_xor("draw")).first()
    shard_id = pmod("draw", lit(math.ceil(row_count / config.shard_rows)))
    shards = train_df.withColumn("shard", shard_id).groupBy("shard")
    weights = lstm.initial_weights(config.hidden, config.seed)
    for epoch, lr in enumerate(config.rates if row_count else ()):
        epoch_config = replace(config, rates=tuple(config.rates[: epoch + 1]))
        run_id = hashlib.sha256(
            repr((row_count, checksum, epoch_config)).encode()
        ).hexdigest()
        checkpoint = checkpoints.read_or_empty().where(col("run_id") == run_id).first()
        if checkpoint is None:
            averaged_df = _average_weights(
                _train_shards(shards, weights, config, lr), epoch, config.hidden
            )
            checkpoint = checkpoints.append(
                averaged_df.withColumn("run_id", lit(run_id))
            ).first()
        weights = np.array(checkpoint.weights)
    return weights


def score_pooled(scaled_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the pooled model's ``output`` to scaled rows without a shuffle."""

    @pandas_udf("double")
    def predict(date_z: pd.Series, open_z: pd.Series) -> pd.Series:
        return pd.Series(lstm.score_rows(weights, np.column_stack([date_z, open_z])))

    return scaled_df.withColumn("output", predict("date_z", "open_z"))


def _train_shards(
    shards: GroupedData, weights: np.ndarray, config: PooledTrainingConfig, lr: float
) -> DataFrame:
    def train(shard_pdf: pd.DataFrame) -> pd.DataFrame:
        return _train_shard(weights, config, lr, shard_pdf)

    return shards.applyInPandas(train, "index int, weight double, row_count bigint")


def _train_shard(
    weights: np.ndarray,
    config: PooledTrainingConfig,
    lr: float,
    shard_pdf: pd.DataFrame,
) -> pd.DataFrame:
    """Run one epoch of mini-batch Adam on a single shard."""
    examples = shard_pdf.sort_values("draw")[_EXAMPLE_COLUMNS].to_numpy()
    num_steps = max(config.updates, math.ceil(len(examples) / config.batch_rows))
    batches = np.resize(
        examples, (num_steps, 1, 1, config.batch_rows, len(_EXAMPLE_COLUMNS))
    )
    opt_state = adam.at_rest(weights[None])
    updater = adam.Updater(opt_state)
    for step, batch in enumerate(batches):
        networks = lstm.NetworkStack(opt_state[0], batch=config.batch_rows)
        gradient = networks.gradient(
            batch[..., :-1], batch[..., -1], 1 / config.batch_rows
        )
        updater.apply(gradient, *adam.corrected(step + 1, lr * (1 - step / num_steps)))
    indexes = np.arange(len(weights), dtype=np.int32)
    return pd.DataFrame(
        {"index": indexes, "weight": opt_state[0, 0], "row_count": len(examples)}
    )


def _average_weights(shard_weights_df: DataFrame, epoch: int, hidden: int) -> DataFrame:
    # Sum as decimal so that the result does not depend on shard order.
    weighted_sum = F.sum(
        (col("weight") * col("row_count")).cast("decimal(38, 15)")
    ).cast("double")
    means_df = shard_weights_df.groupBy("index").agg(
        (weighted_sum / F.sum("row_count")).alias("weight")
    )
    weights = sort_array(collect_list(struct("index", "weight")))["weight"]
    return means_df.agg(
        lit(epoch).alias("epoch"), lit(hidden).alias("hidden"), weights.alias("weights")
    )
