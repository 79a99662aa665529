"""Custom processing with keyed state shared by two inputs."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import MINUTE_MS
from clickwake.operators.keyed import KeyState, coprocess_keyed
from clickwake.sources.tables import LOGIN_EVENTS, PAGE_VIEWS


@dataclass(frozen=True)
class CurrentLoginProcessor:
    """Stores a user's latest successful login until it expires, and enriches views with it."""

    lifetime_ms: int
    schema = "view_id bigint, user_id string, login_id bigint, ip_address string, view_no bigint"

    def on_login(self, login: tuple, state: KeyState) -> None:
        if login.event_type == "success":
            state.clear()
            state.values.update(
                login_id=login.login_id, ip_address=login.ip_address, view_no=0
            )
            state.set_timer(login.ts_ms + self.lifetime_ms)

    def on_view(self, view: tuple, state: KeyState) -> Iterator[tuple]:
        login = state.values
        if login:
            login["view_no"] += view.view_count
        login_fields = (
            login.get("login_id"),
            login.get("ip_address"),
            login.get("view_no"),
        )
        yield view.view_id, view.user_id, *login_fields

    def on_lapse(self, time_ms: int, state: KeyState) -> None:
        state.clear()

    def shortcut(self, rows: Iterator[tuple]) -> list[tuple]:
        """Compact rows to what affects state: the last successful login and later view count."""
        login, view, view_count = None, None, 0
        for row in rows:
            if row.view_count:
                view, view_count = row, view_count + row.view_count
            elif row.event_type == "success":
                login, view, view_count = row, None, 0
        return [
            row for row in (login, view and view._replace(view_count=view_count)) if row
        ]


def enrich_views_with_login(
    views: DataFrame, logins: DataFrame, lifetime_ms: int
) -> DataFrame:
    """Enrich each view with its user's active login and its sequence number since that login."""
    processor = CurrentLoginProcessor(lifetime_ms)
    required_cols = ["user_id", "ts_ms"]
    views = views.select("view_id", *required_cols, F.lit(1).alias("view_count"))
    return coprocess_keyed(
        [
            (
                logins.where(all_not_null(*required_cols)).drop("received_ms"),
                processor.on_login,
            ),
            (views.where(all_not_null(*required_cols)), processor.on_view),
        ],
        keys=["user_id"],
        order=["ts_ms", "login_id", "view_id"],
        on_timer=processor.on_lapse,
        schema=processor.schema,
        shortcut=processor.shortcut,
    )


def custom_keyed_coprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view with the login active at the time. Logins expire after 15 minutes."""
    views = PAGE_VIEWS.load(spark, data_dir)
    logins = LOGIN_EVENTS.load(spark, data_dir)
    return enrich_views_with_login(views, logins, 15 * MINUTE_MS)
