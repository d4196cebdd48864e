"""Logging and error reporting for named job steps."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StepFailedError(Exception):
    """Raised when a named job step fails. The original exception is chained as its cause."""

    def __init__(self, name: str):
        super().__init__(f"step failed: {name}")
        self.name = name


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the start of a step, and wrap any exception it raises in a `StepFailedError`."""
    log.info("Starting: %s", name)
    try:
        yield
    except Exception as error:
        raise StepFailedError(name) from error
