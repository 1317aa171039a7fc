"""License plate recognizers: picklable callables that map image bytes to a JSON report and raise on failure.

See ``functions.reports`` for the report format. A recognizer that needs a model should load it lazily
and cache it, since one instance handles all the photos in a task.

An exception fails only the current photo, unless it is one of ``SETUP_ERRORS``. Those mean the recognizer
is unusable, and they abort the job before any photo is marked as processed.
"""

import subprocess
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from citeplate.photos.jpeg import COMMENT, find_first_segment

Recognizer = Callable[[bytes], str]

# Exit codes returned by a shell or the loader when it can't launch a program.
LAUNCH_FAILURE_EXIT_CODES = (126, 127)


class RecognizerUnavailable(RuntimeError):
    """The recogniser can't be started, whatever the photo."""


# Photos are passed as bytes, so missing file and permission errors can only concern the recognizer's own files.
SETUP_ERRORS = (RecognizerUnavailable, ImportError, FileNotFoundError, PermissionError)


@dataclass(frozen=True)
class CommandRecognizer:
    """Runs an external command that reads the image from stdin. It must be installed on every executor.

    A photo fails if the command runs longer than ``timeout_seconds``. Set it to 0 to disable the timeout.
    """

    command: Sequence[str]
    timeout_seconds: float = 60.0

    def __call__(self, content: bytes) -> str:
        try:
            result = subprocess.run(
                self.command,
                input=content,
                capture_output=True,
                timeout=self.timeout_seconds or None,
            )
        except OSError as error:
            raise RecognizerUnavailable(
                f"{self.command[0]} can't be started: {error}"
            ) from error
        if result.returncode:
            error_cls = (
                RecognizerUnavailable
                if result.returncode in LAUNCH_FAILURE_EXIT_CODES
                else RuntimeError
            )
            raise error_cls(
                f"exit status {result.returncode}: {result.stderr.decode(errors='replace').strip()}"
            )
        return result.stdout.decode()


# OpenALPR, configured to read the image from stdin and print a JSON report.
DEFAULT_RECOGNIZER = CommandRecognizer(("alpr", "--json", "-"))


def embedded_report(content: bytes) -> str:
    """Return the report that a camera or test embedded in a JPEG's first comment segment.

    This is a stub for a real recognizer: it doesn't inspect pixels, so it gives no indication of accuracy.
    """
    if not content.startswith(b"\xff\xd8"):
        raise ValueError("only a JPEG can hold a report")
    comment = find_first_segment(content, COMMENT)
    if comment is None:
        raise ValueError("the photo has no comment segment")
    return comment.decode()
