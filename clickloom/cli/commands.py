"""Command registry. Each command function's keyword parameters define its CLI options."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from clickloom.cli import batch, streams
from clickloom.workspace import freeing_intermediates

Options = dict[str, inspect.Parameter]

_EXCLUDED_PARAMS = ("spark", "run", "start", "rules")


@dataclass(frozen=True)
class Command:
    """A batch command whose intermediate tables are cleaned up when it finishes."""

    function: Callable

    def description(self) -> str:
        """Return the ``--help`` text. The first line is used as the summary."""
        return inspect.getdoc(self.function)

    def options(self) -> Options:
        """Return the parameters that can be set by flags or the configuration file."""
        return _get_options(self.function)

    def __call__(self, spark: SparkSession, **options: object) -> None:
        with freeing_intermediates(spark):
            self.function(spark, **options)


class StreamCommand(Command):
    """A command that starts streaming queries and also accepts the ``run_stream`` options."""

    def description(self) -> str:
        return f"{super().description()}\n\n{inspect.getdoc(streams.run_stream)}"

    def options(self) -> Options:
        return super().options() | _get_options(streams.run_stream)

    def __call__(self, spark: SparkSession, **options: object) -> None:
        run_options = {
            key: options.pop(key)
            for key in options.keys() & _get_options(streams.run_stream)
        }
        streams.run_stream(
            spark, partial(self.function, spark, **options), **run_options
        )


def _get_options(function: Callable) -> Options:
    parameters = inspect.signature(function).parameters
    return {
        key: option for key, option in parameters.items() if key not in _EXCLUDED_PARAMS
    }


COMMANDS = {
    "session-report": Command(batch.session_report),
    "check-click-files": Command(batch.check_click_files),
    "export-clicks": Command(batch.export_clicks),
    "merge-sessions": Command(batch.merge_sessions),
    "load-event-files": Command(batch.load_event_files),
    "publish-events": Command(batch.publish_events),
    "probe": Command(batch.probe),
    "replay-dead-letters": Command(batch.replay_dead_letters),
    "backfill-alerts": Command(batch.backfill_alerts),
    "upsert-alerts": Command(batch.upsert_alerts),
    "expire-alerts": Command(batch.expire_alerts),
    "queue-for-review": Command(batch.queue_for_review),
    "train-bot-model": Command(batch.train_bot_model),
    "score-bots": Command(batch.score_bots),
    "read-table": Command(batch.read_table),
    "query": Command(batch.query),
    "forward-files": StreamCommand(streams.forward_files),
    "files-to-alerts": StreamCommand(streams.files_to_alerts),
    "relay-to-kafka": StreamCommand(streams.relay_to_kafka),
    "count-messages": StreamCommand(streams.count_messages),
    "archive-messages": StreamCommand(streams.archive_messages),
    "event-time-alerts": StreamCommand(streams.event_time_alerts),
    "arrival-time-alerts": StreamCommand(streams.arrival_time_alerts),
    "redelivery-safe-alerts": StreamCommand(streams.redelivery_safe_alerts),
    "sliding-alerts": StreamCommand(streams.sliding_alerts),
    "early-alerts": StreamCommand(streams.early_alerts),
    "blocklist": StreamCommand(streams.blocklist),
    "unexplained-clicks": StreamCommand(streams.unexplained_clicks),
    "window-counts": StreamCommand(streams.window_counts),
    "running-totals": StreamCommand(streams.running_totals),
    "offender-traffic": StreamCommand(streams.offender_traffic),
    "live-bot-scores": StreamCommand(streams.live_bot_scores),
    "gap-sessions": StreamCommand(streams.gap_sessions),
    "anchored-sessions": StreamCommand(streams.anchored_sessions),
    "product-dwell": StreamCommand(streams.product_dwell),
    "session-funnel": StreamCommand(streams.session_funnel),
}
