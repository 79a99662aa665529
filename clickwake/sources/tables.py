"""The shop's raw feeds and their declared schemas.

All timestamps are epoch milliseconds. ``ts_ms`` comes from the sender's clock and
``received_ms`` from the collector's. *Arrival order* is defined by ``received_ms``, then id.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Feed:
    """A named input dataset with a fixed schema, stored as Parquet."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return the path of the feed's historical data under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or folder with this feed's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed's historical data from ``data_dir``, which contains one table per feed."""
        return self.read(spark, self.path_in(data_dir))


_LINE_SCHEMA = "line_id bigint, received_ms bigint, line string"

PAGE_VIEWS = Feed(
    "page_views",
    "view_id bigint, received_ms bigint, user_id string, url string, ts_ms bigint",
)
CLICK_LINES = Feed(
    "click_lines", "line_id bigint, received_ms bigint, feed string, line string"
)
TOPIC_RECORDS = Feed(
    "topic_records",
    "topic string, shard_no bigint, record_offset bigint, received_ms bigint, payload binary",
)
LOGIN_EVENTS = Feed(
    "login_events",
    "login_id bigint, received_ms bigint, user_id string, ip_address string, "
    "event_type string, ts_ms bigint",
)
ORDER_EVENTS = Feed(
    "order_events",
    "event_id bigint, received_ms bigint, user_id string, order_id string, "
    "event_type string, ts_ms bigint",
)
APP_PAYMENT_LINES = Feed("app_payment_lines", _LINE_SCHEMA)
PROVIDER_PAYMENT_LINES = Feed("provider_payment_lines", _LINE_SCHEMA)
USER_ACTIONS = Feed(
    "user_actions",
    "action_id bigint, received_ms bigint, user_id string, action_name string",
)
ACTION_RULES = Feed(
    "action_rules", "rule_id bigint, received_ms bigint, action1 string, action2 string"
)
STATE_TRANSITIONS = Feed(
    "state_transitions",
    "transition_id bigint, machine string, from_state string, action_name string, to_state string",
)
COUNTER_UPDATES = Feed(
    "counter_updates",
    "update_id bigint, received_ms bigint, counter_key string, amount int",
)
TEXT_LINES = Feed("text_lines", _LINE_SCHEMA)

# Sort keys that define each feed's arrival order.
VIEW_ARRIVAL_ORDER = ("received_ms", "view_id")
LINE_ARRIVAL_ORDER = ("received_ms", "line_id")
LOGIN_ARRIVAL_ORDER = ("received_ms", "login_id")
ACTION_ARRIVAL_ORDER = ("received_ms", "action_id")
UPDATE_ARRIVAL_ORDER = ("received_ms", "update_id")

# The account shared by all signed-out visitors, and the synthetic monitoring account.
GUEST, MONITOR = "guest", "monitor"
