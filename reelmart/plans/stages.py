"""Checkpointed stage execution, so a build can resume after any interruption."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from reelmart.sources.journal import Journal

log = logging.getLogger(__name__)

Listener = Callable[[str, str], None]


def log_outcome(stage: str, outcome: str) -> None:
    """Log a stage's outcome. Override this default listener in `RunPolicy` to send alerts."""
    log.info("stage %s: %s", stage, outcome)


@dataclass(frozen=True)
class Stage:
    """A build stage.

    `run` writes and registers a new output folder; `register` only registers a completed one.
    """

    name: str
    run: Callable[[str], object]
    register: Callable[[str], object]


@dataclass(frozen=True)
class RunPolicy:
    """Retry and notification settings for build stages.

    `listener` is called with the stage name and 'finished', 'skipped', 'retrying' or 'failed'.
    """

    retries: int = 1
    retry_delay_seconds: float = 0.0
    listener: Listener = log_outcome


class StageFailed(RuntimeError):
    """Raised when a stage exhausts its retries. Downstream stages have not run."""


def run_stage(stage: Stage, journal: Journal, policy: RunPolicy) -> None:
    """Run a stage unless the journal marks it complete. Each attempt writes to a new folder."""
    if entry := journal.find(stage.name):
        stage.register(entry.folder)
        policy.listener(stage.name, "skipped")
        return
    for retries_left in range(policy.retries, -1, -1):
        folder = journal.fresh_folder(stage.name)
        try:
            stage.run(folder)
            break
        except Exception as error:
            if not retries_left:
                policy.listener(stage.name, "failed")
                raise StageFailed(f"stage {stage.name} failed") from error
            log.warning("stage %s will be tried again", stage.name, exc_info=True)
            policy.listener(stage.name, "retrying")
            time.sleep(policy.retry_delay_seconds)
    journal.record(stage.name, folder)
    policy.listener(stage.name, "finished")
