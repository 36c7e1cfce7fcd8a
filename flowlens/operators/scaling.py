"""Min-max scaling, so that no feature dominates distances because of its units."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.sql import double_literal, quoted
from flowlens.runtime import create_local_dataframe


@dataclass(frozen=True)
class MinMax:
    """Per-feature min and max over `n_rows` rows; both are None if there are no non-null values."""

    bounds: dict[str, tuple[float | None, float | None]]
    n_rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "MinMax":
        bounds_exprs = [
            f"array(min(double({c})), max(double({c})))" for c in map(quoted, features)
        ]
        n_rows, *bounds = train_df.selectExpr("count(*)", *bounds_exprs).first()
        return cls(dict(zip(features, map(tuple, bounds), strict=True)), n_rows)

    def scale(self, df: DataFrame) -> DataFrame:
        """Map the fitted range to [0, 1] without clipping; a constant feature is only shifted."""
        return df.selectExpr(*(f"{self._scaled(c)} AS {quoted(c)}" for c in df.columns))

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, low, high, self.n_rows) for name, (low, high) in self.bounds.items()
        ]
        schema = "feature string, min_value double, max_value double, n_train bigint"
        return create_local_dataframe(spark, rows, schema)

    def _scaled(self, name: str) -> str:
        if name not in self.bounds:
            return quoted(name)
        low, high = self.bounds[name]
        if low is None:
            return "double(NULL)"
        return f"({quoted(name)} - {double_literal(low)}) / {double_literal(high - low or 1)}"
