"""Label samples with a model client. The client only receives redacted prompts, and every attempt is logged."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame

from leaksieve.remote.calling import (
    CallFailed,
    CallLimits,
    StopMark,
    call_per_row,
    is_instance_by_name,
)
from leaksieve.session import new_scratch_dir, ship_with_tasks

ship_with_tasks(__name__)

OUT_OF_CREDIT = 402

_CALL_ATTEMPT_SCHEMA = (
    "sample_id bigint, called_at timestamp, http_status int, response string, total_tokens int,"
    " failure string, request_digest string"
)


class Answer(NamedTuple):
    """A model's raw response and its token usage, if the service reports it."""

    text: str | None
    total_tokens: int | None = None


class MissingApiKey(Exception):
    """Raised when a client has no API key, so no request can succeed."""


# Takes a system prompt and a user prompt and returns a response. Only a transient CallFailed is retried.
ModelClient = Callable[[str, str], str | Answer]


def ask(
    prompts: DataFrame,
    system_prompt: str,
    client: ModelClient,
    limits: CallLimits,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Call ``client`` for each ``sample_id, prompt, request_digest`` row and return one row per attempt.

    ``failure`` holds the exception name on the final attempt of a failed prompt. All tasks stop making
    calls after a missing-key or out-of-credit error, or after any failed prompt with ``stop_on_failure``.
    Responses already received are still returned.
    """
    stop_marker = StopMark(new_scratch_dir(prompts.sparkSession))
    return call_per_row(
        prompts.select("sample_id", "prompt", "request_digest"),
        lambda: _Caller(system_prompt, client, limits, stop_on_failure, stop_marker),
        _CALL_ATTEMPT_SCHEMA,
        limits.concurrency,
    )


class _Caller:
    def __init__(
        self,
        system_prompt: str,
        client: ModelClient,
        limits: CallLimits,
        stop_on_failure: bool,
        stop_marker: StopMark,
    ) -> None:
        self._system_prompt = system_prompt
        self._client = client
        self._limits = limits
        self._stop_on_failure = stop_on_failure
        self._stop = stop_marker

    def __call__(self, request: dict) -> list[dict]:
        if self._stop.is_set():
            return []
        attempt_log = []
        for _ in self._limits.tries():
            entry, error = self._try(request)
            attempt_log.append(entry)
            if not (is_instance_by_name(error, CallFailed) and error.is_transient):
                break
        if error is not None:
            # Log only the exception type, since the message may contain the prompt or an API key.
            entry["failure"] = type(error).__name__
            is_fatal = (
                is_instance_by_name(error, MissingApiKey)
                or entry.get("http_status") == OUT_OF_CREDIT
            )
            if is_fatal or self._stop_on_failure:
                self._stop.set()
        return attempt_log

    def _try(self, request: dict) -> tuple[dict, Exception | None]:
        entry = {name: request[name] for name in ("sample_id", "request_digest")}
        entry["called_at"] = datetime.now(timezone.utc)
        try:
            return (
                entry
                | _to_log_fields(self._client(self._system_prompt, request["prompt"])),
                None,
            )
        except Exception as error:
            return (
                entry
                | {
                    "http_status": (
                        error.status if is_instance_by_name(error, CallFailed) else None
                    )
                },
                error,
            )


def _to_log_fields(response: str | Answer) -> dict:
    """Convert ``response`` to log fields. An invalid type raises here instead of failing the whole task."""
    text, tokens = response if isinstance(response, tuple) else Answer(response)
    return {
        "http_status": 200,
        "response": None if text is None else text.encode(errors="replace").decode(),
        "total_tokens": None if tokens is None else int(tokens),
    }
