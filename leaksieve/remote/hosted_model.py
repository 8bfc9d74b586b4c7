"""A model client for hosted services that implement the standard chat completions API."""

from __future__ import annotations

import json
import os
import urllib.request
from dataclasses import dataclass

from leaksieve.remote.calling import Transport, send_over_http
from leaksieve.remote.model_client import Answer, MissingApiKey
from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)


@dataclass(frozen=True)
class HostedModel:
    """Requests a JSON object from ``model`` at ``base_url``.

    The API key is read on the executor from the environment variable named by ``key_variable``, so it
    never appears in a query plan, serialised task or log. Pass None if the service requires no key.
    """

    base_url: str
    model: str
    key_variable: str | None = "LEAKSIEVE_API_KEY"
    temperature: float = 0.0
    timeout: float = 30.0
    transport: Transport = send_over_http

    def __post_init__(self) -> None:
        if not self.model:
            raise ValueError("name the model to ask")
        if not self.temperature >= 0:
            raise ValueError(
                f"temperature must not be negative, got {self.temperature}"
            )
        if not self.timeout > 0:
            raise ValueError(f"timeout must be positive, got {self.timeout}")

    def __call__(self, system_prompt: str, user_prompt: str) -> Answer:
        payload = {
            "model": self.model,
            "temperature": self.temperature,
            "response_format": {"type": "json_object"},
            "messages": [
                {"role": "system", "content": system_prompt},
                {"role": "user", "content": user_prompt},
            ],
        }
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/chat/completions",
            data=json.dumps(payload).encode(),
            headers={"Content-Type": "application/json"},
        )
        if self.key_variable:
            if not os.environ.get(self.key_variable):
                raise MissingApiKey(self.key_variable)
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        response = json.loads(self.transport(request, self.timeout))
        usage = response.get("usage") or {}
        return Answer(
            response["choices"][0]["message"]["content"], usage.get("total_tokens")
        )
