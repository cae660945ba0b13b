"""Prepare the smaller side of a join so that key skew on the larger side cannot cause stragglers.

Adaptive query execution splits a skewed join only if both sides read directly from a shuffle. A
side that was just aggregated by the join key does not, which leaves the hot key in a single task.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedock.session import checkpoint

BROADCAST_CONFIG_KEY = "spark.pricedock.broadcastMaxBytes"
_BROADCAST_MAX_BYTES = 64 << 20
# Maximum number of keys to inline in a filter, which can be pushed down to skip row groups.
MAX_LITERAL_KEYS = 1000


@dataclass(frozen=True)
class JoinSide:
    """A join input with a known maximum size: broadcast if small, otherwise sort-merge joined.

    Without a hint, Spark determines the size only after it has also shuffled the larger side.
    """

    rows: DataFrame
    max_bytes: int
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame) -> "JoinSide":
        """Checkpoint ``df``, count its rows and measure its size as uncompressed JSON."""
        df = checkpoint(df)
        stats_df = df.selectExpr("sum(octet_length(to_json(struct(*))))", "count(*)")
        n_bytes, n_rows = stats_df.first()
        return cls(df, n_bytes or 0, n_rows)

    def reduced_to(self, df: DataFrame) -> "JoinSide":
        """Wrap a filter, projection or aggregate of these rows, reusing the size bounds."""
        return JoinSide(df, self.max_bytes, self.n_rows)

    def where(self, condition: Column | str) -> "JoinSide":
        return self.reduced_to(self.rows.where(condition))

    @property
    def is_small(self) -> bool:
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_CONFIG_KEY, str(_BROADCAST_MAX_BYTES)
        )
        return self.max_bytes <= int(threshold)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a broadcast or merge hint, ready to pass to ``join``."""
        return self.rows.hint("broadcast" if self.is_small else "merge")

    def prefilter(self, key: str) -> Callable[[DataFrame], DataFrame]:
        """Return a transformation that drops rows whose ``key`` has no match on this side.

        A run or micro-batch has few enough files to push their keys down to the scan and skip row
        groups. A shuffle join is used only when the key set is too large to broadcast.
        """
        keys_df = self.rows.select(key)
        if not self.is_small:
            return lambda df: df.join(keys_df.hint("merge"), key, "left_semi")
        if self.n_rows > MAX_LITERAL_KEYS:
            return lambda df: df.join(F.broadcast(keys_df), key, "left_semi")
        predicate = is_in(key, (value for (value,) in keys_df.collect()))
        return lambda df: df.where(predicate)


def is_in(key: str, values: Iterable[str | int | None]) -> Column:
    """Like ``isin``, but built in one call to Spark instead of one for each value."""
    literals_sql = ", ".join(map(_to_sql_literal, sorted(set(values) - {None})))
    return F.expr(f"{key} IN ({literals_sql})" if literals_sql else "false")


def make_splittable(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate for a skew-safe join on its grouping key, without measuring it."""
    return aggregated_df.hint("rebalance")


def _to_sql_literal(value: str | int) -> str:
    if not isinstance(value, str):
        return f"{value:d}L"
    is_safe_literal = re.fullmatch(r"[\w .-]*", value)
    return f"'{value}'" if is_safe_literal else f"string(X'{value.encode().hex()}')"
