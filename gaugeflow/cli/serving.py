"""Run streaming jobs from the command line until they are stopped or have caught up."""

import logging
import signal
import threading
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace

from pyspark.sql.streaming import StreamingQuery

from gaugeflow.sources.logs import EARLIEST, LATEST
from gaugeflow.streaming.control import StreamOptions, await_all

logger = logging.getLogger(__name__)

StreamStarter = Callable[[StreamOptions], Collection[StreamingQuery]]


@dataclass
class PeriodicTask:
    """A task that the driver runs at a fixed interval alongside its streaming queries."""

    work: Callable[[], None]
    minutes: float
    last_done: float = field(default_factory=time.monotonic)

    def do_if_due(self) -> None:
        if time.monotonic() - self.last_done >= 60 * self.minutes:
            self.work()
            self.last_done = time.monotonic()


def add_stream_options(
    command: ArgumentParser, trigger_interval: str | None = None
) -> None:
    command.add_argument(
        "--checkpoint", metavar="LOCATION", help="default: the deployment's"
    )
    command.add_argument(
        "--starting-position", choices=[EARLIEST, LATEST], default=LATEST
    )
    command.add_argument(
        "--trigger-interval", default=trigger_interval, help="like '30 seconds'"
    )
    command.add_argument(
        "--until-caught-up", action="store_true", help="stop at the log's end"
    )


def stream_options(arguments: Namespace, job: str | None = None) -> StreamOptions:
    """Build stream options, defaulting to the job's checkpoint directory in the deployment."""
    checkpoint = arguments.checkpoint or arguments.checkpoints
    if not checkpoint:
        raise SystemExit("give --checkpoint, or a deployment with checkpoints")
    trigger_options = (arguments.trigger_interval, arguments.until_caught_up)
    options = StreamOptions(checkpoint, arguments.starting_position, *trigger_options)
    return options.for_job(job) if job and not arguments.checkpoint else options


def serve(
    start: StreamStarter, options: StreamOptions, tasks: Collection[PeriodicTask] = ()
) -> None:
    """Run a job until signaled to stop, then drain records received since its last trigger."""
    if not options.stop_when_caught_up:
        queries = start(options)
        try:
            wait_for_signal(queries, tasks)
        finally:
            for query in queries:
                query.stop()
    queries = start(replace(options, stop_when_caught_up=True))
    await_all(*queries)
    _log_new_batches(queries, logged={})


def wait_for_signal(
    queries: Collection[StreamingQuery], tasks: Collection[PeriodicTask] = ()
) -> None:
    """Block until SIGINT or SIGTERM. Re-raise query failures so the process exits with an error."""
    stop_event, logged = threading.Event(), {}
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    ]
    try:
        while not stop_event.wait(1):
            _log_new_batches(queries, logged)
            for query in queries:
                if error := query.exception():
                    raise error
            for task in tasks:
                task.do_if_due()
    finally:
        for signum, handler in zip(signals, previous_handlers):
            signal.signal(signum, handler)


def _log_new_batches(
    queries: Collection[StreamingQuery], logged: dict[str, int]
) -> None:
    """Log each query's latest batch if it is non-empty and its id is not already in ``logged``."""
    for query in queries:
        progress = query.lastProgress
        if (
            progress
            and progress.numInputRows
            and logged.get(query.id) != progress.batchId
        ):
            logged[query.id] = progress.batchId
            log_args = (
                query.id,
                progress.batchId,
                progress.numInputRows,
                progress.batchDuration,
            )
            logger.info("query %s, batch %d: %d records in %d ms", *log_args)
            logger.debug("%s", progress.json)
