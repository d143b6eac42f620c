"""Job exceptions and step logging."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger("panelmill")


def enable_progress_logging() -> None:
    """Log each step's outcome to the console, for applications that don't configure logging themselves."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)


class HeaderError(ValueError):
    """A required input column is missing or duplicated."""


class CheckFailed(RuntimeError):
    """Stored tables failed a data quality check."""


class StepFailed(RuntimeError):
    """A named job step failed; the original exception is chained as the cause."""

    def __init__(self, step: str, reason: str):
        super().__init__(f"{step} failed: {reason}")
        self.step = step


@contextmanager
def reported(step: str) -> Iterator[None]:
    """Log a step's outcome and wrap errors with the innermost step's name. Java stack traces stay in the cause."""
    try:
        yield
    except StepFailed:
        raise
    except Exception as error:
        step_error = StepFailed(step, reason=str(error).partition("\n\tat ")[0])
        log.error("%s", step_error)
        raise step_error from error
    log.info("%s succeeded", step)
