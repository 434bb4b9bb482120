"""Feature view definitions."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.operators.pick import last_by


@dataclass(frozen=True)
class FeatureView:
    """A source table's entity key, feature and timestamp columns, with a time to live (TTL)."""

    key: str
    features: tuple[str, ...]
    event_time: str
    created_time: str
    ttl: timedelta
    tie_breakers: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names of the serving snapshot."""
        return [self.key, *self.features, self.event_time, self.created_time]

    @property
    def recency(self) -> list[str]:
        """The sort columns that order rows oldest to latest. Tied rows have identical features."""
        return [self.event_time, self.created_time, *self.tie_breakers, *self.features]

    def rows(self, source_df: DataFrame) -> DataFrame:
        """Validate the schema and select the view's columns, dropping null keys and event times."""
        dtypes = dict(source_df.dtypes)
        missing_cols = [
            name for name in (self.key, *self.recency) if name not in dtypes
        ]
        if missing_cols:
            raise ValueError(f"the feature source lacks the columns {missing_cols}")
        for name in (self.event_time, self.created_time):
            if dtypes[name] != "timestamp":
                raise ValueError(
                    f"the feature source's {name} is {dtypes[name]}, not timestamp"
                )
        is_valid = F.col(self.key).isNotNull() & F.col(self.event_time).isNotNull()
        return source_df.filter(is_valid).select(self.key, *self.recency)

    def latest(self, source_df: DataFrame) -> DataFrame:
        """Return the latest row for each entity. All values come from that row, including nulls."""
        return last_by(self.rows(source_df), [self.key], self.recency).select(
            *self.columns
        )


USER_ACTIVITY = FeatureView(
    key="user_id",
    features=("event_type", "timestamp_ms"),
    event_time="event_time",
    created_time="ingestion_timestamp",
    ttl=timedelta(days=1),
    tie_breakers=("event_id",),
)
