"""Build model features from price history: order, split and scale each ticker's series.

``keys`` identify a series: the ticker, plus a column such as the fold if a ticker has several.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from tickerflow.functions.numeric import is_finite, integer_divide
from tickerflow.functions.scaling import fit_scaler, scale_close, scale_date, scale_open
from tickerflow.operators.history import SERIES_ORDER
from tickerflow.operators.ordering import (
    OrderedGroups,
    max_group_rows,
    over_ordered_groups,
)

TEST_SIZE = 0.3
TICKER = ("ticker",)

_ALL_SHORT_METADATA_KEY = "all_series_short"


def is_train() -> Column:
    """Return a predicate matching rows in the train split."""
    return col("split") == "train"


def is_usable() -> Column:
    """Return a predicate matching rows with a finite open and close, as training requires."""
    return is_finite("open") & is_finite("close")


def select_features(history: DataFrame) -> DataFrame:
    """Select the identifiers, features (date and open) and target (close) of usable rows."""
    return history.filter(is_usable()).select(
        "row_id", "ticker", "date_numeric", "open", "close"
    )


def order_series(
    df: DataFrame, order_by: Sequence[str] = tuple(SERIES_ORDER)
) -> DataFrame:
    """Add each row's zero-based ``pos`` in its ticker's series and the length ``series_rows``.

    A ``salt`` column mitigates skew from very long series in downstream joins. If there are none,
    it is a constant that the optimizer removes, so those joins reuse the partitioning by ticker.
    """
    chunked_flags = []

    def add_positions(rows: DataFrame, groups: OrderedGroups) -> DataFrame:
        chunked_flags.append(groups.are_cut)
        salt = integer_divide("pos", max_group_rows(df)) if groups.are_cut else lit(0)
        indexed = groups.scan(rows, {"pos": lit(1)}).withColumnRenamed(
            "pos_total", "series_rows"
        )
        return indexed.withColumns({"pos": col("pos") - 1, "salt": salt.cast("long")})

    ordered_df = over_ordered_groups(df, TICKER, order_by, add_positions)
    return ordered_df if any(chunked_flags) else mark_series_short(ordered_df)


def mark_series_short(ordered_df: DataFrame) -> DataFrame:
    """Flag in ``pos`` metadata that each series fits in one task, so later steps skip the check."""
    return ordered_df.withMetadata("pos", {_ALL_SHORT_METADATA_KEY: True})


def are_series_short(ordered_df: DataFrame) -> bool:
    """Return whether the ``pos`` metadata marks every series as fitting in one task."""
    return ordered_df.schema["pos"].metadata.get(_ALL_SHORT_METADATA_KEY, False)


def chronological_split(
    ordered_df: DataFrame, test_size: float = TEST_SIZE
) -> DataFrame:
    """Add ``split``: the last ``ceil(test_size * n)`` rows of a series are test, the rest train."""
    return split_after(ordered_df, train_row_count(col("series_rows"), test_size))


def train_row_count(series_rows: Column, test_size: float) -> Column:
    """Return the number of train rows in a series of length ``series_rows``."""
    if not 0 < test_size < 1:
        raise ValueError("The test size must lie strictly between 0 and 1.")
    return series_rows - ceil(series_rows * test_size)


def split_after(ordered_df: DataFrame, train_rows: Column) -> DataFrame:
    """Add ``train_rows`` and ``split``, labelling each series' first ``train_rows`` as train."""
    split_label = when(col("pos") < col("train_rows"), "train").otherwise("test")
    return ordered_df.withColumn("train_rows", train_rows).withColumn(
        "split", split_label
    )


def split_history(history: DataFrame, test_size: float = TEST_SIZE) -> DataFrame:
    """Order the usable history rows and split them chronologically into train and test."""
    return chronological_split(order_series(select_features(history)), test_size)


def split_counts(
    df: DataFrame, keys: Sequence[str] = TICKER, *aggregates: Column
) -> DataFrame:
    """Compute ``train_rows``, ``test_rows`` and any additional aggregates per series."""
    return df.groupBy(*keys).agg(
        count_if(is_train()).alias("train_rows"),
        count_if(~is_train()).alias("test_rows"),
        *aggregates,
    )


def fit_scalers(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``scaler`` (feature means, stddevs and close range) per group."""
    row_count = count("*").alias("row_count")
    return summarize_series(split_df, keys, row_count, fit_scaler().alias("scaler"))


def summarize_series(
    ordered_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ordered rows into a summary that ``join_summary`` can join back to them."""
    return ordered_df.groupBy(*keys).agg(
        F.max("series_rows").alias("series_rows"), *aggregates
    )


def join_summary(ordered_df: DataFrame, summary: DataFrame) -> DataFrame:
    """Join rows to their ticker's summary, replicating it for each salt value in the series."""
    salts = sequence(lit(0), integer_divide("series_rows", max_group_rows(ordered_df)))
    salted = summary.withColumn("salt", explode(salts)).drop("series_rows")
    return ordered_df.join(salted, ["ticker", "salt"])


def apply_scalers(split_df: DataFrame, scalers: DataFrame) -> DataFrame:
    """Add ``date_z``, ``open_z`` and ``close_scaled``. Tickers without a scaler are dropped."""
    return _with_scaled_columns(join_summary(split_df, scalers.drop("row_count")))


def scale_on_train(split_df: DataFrame) -> DataFrame:
    """Scale both splits using only train statistics to avoid data leakage."""
    return apply_scalers(split_df, fit_scalers(split_df.filter(is_train()), TICKER))


def scale_per_split(split_df: DataFrame) -> DataFrame:
    """Scale each split using its own statistics. This leaks test prices into the test inputs."""
    scalers = fit_scaler(is_train()).alias("on_train"), fit_scaler(~is_train()).alias(
        "on_test"
    )
    joined = join_summary(split_df, summarize_series(split_df, TICKER, *scalers))
    scaler = when(is_train(), col("on_train")).otherwise(col("on_test"))
    return _with_scaled_columns(
        joined.withColumn("scaler", scaler).drop("on_train", "on_test")
    )


def _with_scaled_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"date_z": scale_date(), "open_z": scale_open(), "close_scaled": scale_close()}
    )
